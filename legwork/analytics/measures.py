"""Metrics shared by all performance reports.

`legs` is a deduplicated DataFrame with the fact table's columns: the stored fact table, the wide
table, or the output of `gold.build_leg_metrics`. Delay and punctuality are computed over *rated*
legs, meaning performed legs with a non-NULL delay; a missing delay never counts as late.
Cancellations are computed over all legs.

Legs are first aggregated into additive *base metrics*, which can be rolled up to a coarser grain
without rescanning the legs. Rates are derived last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

BASE_METRICS = (
    "legs",
    "performed",
    "cancelled",
    "dep_rated",
    "dep_minutes",
    "dep_on_time",
    "arr_rated",
    "arr_minutes",
    "arr_on_time",
)


def aggregate_base_metrics(legs: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate base metrics by `keys`. Spark prunes any metrics that are unused downstream."""
    is_performed = col("voo_realizado")
    agg_exprs = [count("*"), count_if(is_performed), count_if("voo_cancelado")]
    for movement in ("partida", "chegada"):
        delay = when(is_performed, col(f"atraso_{movement}_min"))
        agg_exprs += [
            count(delay),
            F.sum(delay),
            count_if(is_performed & col(f"{movement}_pontual")),
        ]
    aliased_exprs = [
        expr.alias(name) for name, expr in zip(BASE_METRICS, agg_exprs, strict=True)
    ]
    return legs.groupBy(*keys).agg(*aliased_exprs)


def sum_base_metrics() -> list[Column]:
    """Return aggregate expressions that roll base metrics up to a coarser grain."""
    return [F.sum(name).alias(name) for name in BASE_METRICS]


def with_rates(metrics_df: DataFrame) -> DataFrame:
    """Replace base metrics with counts, the cancellation rate, mean delays and on-time rates."""
    return metrics_df.select(
        *[name for name in metrics_df.columns if name not in BASE_METRICS],
        "legs",
        "performed",
        "cancelled",
        try_divide("cancelled", "legs").alias("cancel_rate"),
        try_divide("dep_minutes", "dep_rated").alias("avg_dep_delay"),
        try_divide("arr_minutes", "arr_rated").alias("avg_arr_delay"),
        try_divide("dep_on_time", "dep_rated").alias("dep_on_time_rate"),
        try_divide("arr_on_time", "arr_rated").alias("arr_on_time_rate"),
    )


def aggregate_performance(legs: DataFrame, *keys: str) -> DataFrame:
    """Aggregate traffic, cancellations, delay and punctuality by `keys`, including NULL keys."""
    return with_rates(aggregate_base_metrics(legs, *keys))


def late_departures() -> Column:
    """Return an expression that derives the late departure count from base metrics."""
    return col("dep_rated") - col("dep_on_time")
