"""Bounded-size sketches that are built per partition and then merged."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_agg, when, xxhash64

# 2^13 HyperLogLog registers: at most 8 kB per sketch, for a standard error of about 1.1%.
_HLL_LG_CONFIG_K = 13


def distinct_sketch(*columns: Column) -> Column:
    """Build a HyperLogLog sketch of distinct value combinations, skipping any that contain a NULL.

    Values are hashed first because the sketch takes a single column and ignores empty strings.
    """
    all_not_null = reduce(and_, [column.isNotNull() for column in columns])
    return hll_sketch_agg(when(all_not_null, xxhash64(*columns)), _HLL_LG_CONFIG_K)


def histogram_percentiles(
    df: DataFrame, by: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the non-NULL `count` and nearest-rank percentiles of `column` per group.

    Intended for low-cardinality columns, such as whole minutes within a day. The histogram is
    then as small as a quantile sketch, merges by addition and gives exact results.
    """
    histogram_df = (
        df.groupBy(*by, column).agg(count(column).alias("_rows")).filter("_rows > 0")
    )
    group_window = Window.partitionBy(*by)
    cumulative_df = histogram_df.withColumns(
        {
            "_up_to": F.sum("_rows").over(group_window.orderBy(column)),
            "_total": F.sum("_rows").over(group_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(when(col("_up_to") * 100 >= col("_total") * percent, col(column)))

    return cumulative_df.groupBy(*by).agg(
        F.sum("_rows").alias("count"),
        *[
            compute_percentile(percent).alias(name)
            for name, percent in percentiles.items()
        ],
    )
