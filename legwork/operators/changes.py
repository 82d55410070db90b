"""Change detection and upserts between two table snapshots. NULLs compare equal."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from legwork.operators.sets import explode_variants

# Marks a row as retracted (-1) or added (+1).
SIGN = "_sign"


def build_signed_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Build a signed changeset that retracts every old row and adds every new row."""
    return old_df.withColumn(SIGN, lit(-1)).unionByName(new_df.withColumn(SIGN, lit(1)))


def row_differences(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group signed rows by `columns` and return groups whose `before` and `after` counts differ."""
    is_added = col(SIGN) > 0
    # A split of a compressed file holds millions of rows, too many to group in memory. Rebalancing
    # yields partitions of a target size and co-locates identical rows unless a partition is skewed.
    rebalanced_df = changes.withColumn("_portion", xxhash64(*columns)).hint(
        "rebalance", "_portion"
    )
    return (
        rebalanced_df.groupBy(*columns)
        .agg(count_if(~is_added).alias("before"), count_if(is_added).alias("after"))
        .filter("before != after")
    )


def compare_loads(loads: Mapping[str, DataFrame], timestamp_col: str) -> DataFrame:
    """Reconcile two named loads, matching rows one-to-one on all columns except `timestamp_col`.

    Returns, per `load`, its count of `rows`, `earliest` timestamp and count of `unmatched` rows.
    """
    (first_name, first_df), (second_name, second_df) = loads.items()
    is_second = col(SIGN) > 0
    timestamp = col(timestamp_col)
    counts_df = (
        build_signed_changes(first_df, second_df)
        .groupBy(*[name for name in first_df.columns if name != timestamp_col])
        .agg(
            count_if(~is_second).alias("_first"),
            count_if(is_second).alias("_second"),
            F.min(when(~is_second, timestamp)).alias("_first_stamp"),
            F.min(when(is_second, timestamp)).alias("_second_stamp"),
        )
    )

    def build_summary(
        name: str, count_col: str, other_count_col: str
    ) -> dict[str, Column]:
        unmatched_count = greatest(col(count_col) - col(other_count_col), lit(0))
        return {
            "load": lit(name),
            "rows": coalesce(F.sum(count_col), lit(0)),
            "earliest": F.min(f"{count_col}_stamp"),
            "unmatched": coalesce(F.sum(unmatched_count), lit(0)),
        }

    summaries = [
        build_summary(first_name, "_first", "_second"),
        build_summary(second_name, "_second", "_first"),
    ]
    return counts_df.agg(explode_variants(summaries))


def compare_by_key(
    old_df: DataFrame, new_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Compare two tables that have one row per key, using a full outer join.

    Returns the key, the rows as structs `old` and `new` (NULL where absent), and `change_type`:
    'added', 'removed', 'changed' if any of the attributes differs, or 'unchanged'.
    """
    joined_df = old_df.select(key, struct("*").alias("old")).join(
        new_df.select(key, struct("*").alias("new")), key, "full"
    )
    old_values, new_values = (
        struct(*[f"{side}.{a}" for a in attributes]) for side in ("old", "new")
    )
    return joined_df.withColumn(
        "change_type",
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(old_values.eqNullSafe(new_values), "unchanged")
        .otherwise("changed"),
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Insert new keys and update changed ones, leaving all other target rows unchanged."""
    diff_df = compare_by_key(
        target_df, source_df.select(*target_df.columns), key, attributes
    )
    use_source = col("change_type").isin("added", "changed")
    row = when(use_source, col("new")).otherwise(col("old"))
    return diff_df.select(row.alias("row")).select("row.*")
