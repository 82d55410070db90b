"""Detect and remove training documents contaminated with benchmark text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from legwork.llm.frames import filter_by_ids
from legwork.llm.phrase_index import build_index, find_matches, get_indexed_documents
from legwork.sources.folders import temporary_folder


def contamination_report(
    index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `contaminated` for each indexed row.

    `n_hit` is the number of words covered by matches from `find_matches`, with overlaps counted
    once. `item_ids` holds the sorted, distinct ids of the matched items. Items with a NULL id count
    towards `n_hit` but are not listed. Rows with the same `doc_id` report the same hits.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    hits_df = (
        find_matches(index, items, window, slop)
        .withColumn(
            "new", greatest(col("end") - greatest("start", prev_max_end), lit(0))
        )
        .groupBy("doc_id")
        .agg(
            F.sum("new").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        get_indexed_documents(index)
        .join(hits_df, "doc_id", "left")
        .withColumns(
            {
                "n_hit": coalesce("n_hit", lit(0)),
                "item_ids": coalesce("item_ids", array()),
                "contaminated": col("n_hit").isNotNull(),
            }
        )
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows of `docs` that match a word window of any item. Rows with a NULL id are kept."""
    with temporary_folder(docs.sparkSession, "phrase-index") as temp_dir:
        matches_df = find_matches(
            build_index(docs, f"{temp_dir}/segments"), items, window, slop
        )
    return filter_by_ids(docs, matches_df.select("doc_id").distinct(), "anti")
