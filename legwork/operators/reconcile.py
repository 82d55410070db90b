"""Row count reconciliation, to verify that a step neither dropped nor added rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from legwork.operators.sets import union_summaries, union_with_source


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with a row count column per table, using one job that reads no columns."""
    tagged_df = union_with_source(
        {name: df.select() for name, df in tables.items()}, "table"
    )
    return tagged_df.agg(
        *[count_if(col("table") == name).alias(name) for name in tables]
    )


def reconcile_row_counts(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return one row with `source_rows`, `target_rows` and their `difference` (expected: 0)."""
    counts_df = count_table_rows({"source_rows": source_df, "target_rows": target_df})
    return counts_df.withColumn("difference", col("source_rows") - col("target_rows"))


def reconcile_union(
    sources: Mapping[str, DataFrame], target_df: DataFrame
) -> DataFrame:
    """Compare the combined row count of the sources with the target's.

    Returns one row: each source's count, their sum (`source_rows`), `target_rows` and `difference`.
    """
    source_total = sum(col(name) for name in sources)
    return count_table_rows({**sources, "target_rows": target_df}).select(
        *sources,
        source_total.alias("source_rows"),
        "target_rows",
        (source_total - col("target_rows")).alias("difference"),
    )


def reconcile_tables(
    pairs: Mapping[str, tuple[DataFrame, DataFrame]], label_col: str
) -> DataFrame:
    """Run `reconcile_row_counts` on each named (source, target) pair and union the results."""
    return union_summaries(
        {name: reconcile_row_counts(*pair) for name, pair in pairs.items()}, label_col
    )
