"""Helpers for unioning and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, lit, struct

from legwork.operators.dedupe import distinct_keys


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(sources: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the sources, appending a `label_col` column with each source's name."""
    return union_all(
        df.withColumn(label_col, lit(name)) for name, df in sources.items()
    )


def union_summaries(summaries: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union summaries that share a schema, prepending a `label_col` column with their names."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in summaries.items()
    )


def cross_join_summaries(summaries: Iterable[DataFrame]) -> DataFrame:
    """Combine single-row summaries with different columns into one row."""
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    return union_df.agg(*[F.max(name).alias(name) for name in union_df.columns])


def distinct_keys_across_columns(
    df: DataFrame, columns: Sequence[str], key_col: str
) -> DataFrame:
    """Return the distinct non-blank values across several columns in a single scan."""
    return distinct_keys(df.select(explode(array(*columns)).alias(key_col)), key_col)


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator expression for `select` that expands each row into one row per variant.

    Each variant maps output column names to expressions.
    """
    structs = [
        struct(*[value.alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return inline(array(*structs))
