"""Delay and punctuality reports by hour, weekday, date and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    isnotnull,
    lit,
    try_divide,
    when,
)

from legwork.analytics.measures import (
    BASE_METRICS,
    aggregate_performance,
    sum_base_metrics,
    aggregate_base_metrics,
    with_rates,
)

HOUR = "hora_partida_prevista"
DAY = "partida_prevista_data"
MONTH = "mes_referencia"


def delay_by_hour(legs: DataFrame) -> DataFrame:
    """Compute performance by scheduled departure hour. Unscheduled legs are grouped under NULL."""
    return aggregate_performance(legs, HOUR)


def delay_trend_monthly(legs: DataFrame) -> DataFrame:
    """Compute performance by scheduled departure month, regardless of the leg's source file."""
    return aggregate_performance(legs, MONTH)


def delay_trend_daily(legs: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute daily performance with a rolling on-time departure rate over `window_days` days.

    Each day's base metrics are exploded to every date whose trailing window includes them. This
    avoids an unpartitioned window, which would move the whole series into a single task.
    """
    offset = col("offset")
    exploded_df = aggregate_base_metrics(legs, DAY).withColumn(
        "offset", explode(lit(list(range(window_days))))
    )
    daily_metrics = [
        F.sum(when(offset == 0, col(name))).alias(name) for name in BASE_METRICS
    ]
    dated_on_time = when(isnotnull(DAY), col("dep_on_time"))
    rolling_rate_col = f"dep_on_time_rate_{window_days}d"
    daily_df = with_rates(
        exploded_df.groupBy(date_add(DAY, offset).alias(DAY))
        .agg(
            *daily_metrics,
            try_divide(F.sum(dated_on_time), F.sum("dep_rated")).alias(
                rolling_rate_col
            ),
        )
        .filter(isnotnull("legs"))
    )
    return daily_df.select(
        *[name for name in daily_df.columns if name != rolling_rate_col],
        rolling_rate_col,
    )


def punctuality_cube(legs: DataFrame) -> DataFrame:
    """Compute performance by scope, weekday and hour, including all subtotals.

    `totalled` is a bitmask of the rolled-up dimensions (scope = 4, weekday = 2, hour = 1), which
    distinguishes subtotals from NULL keys. The cube expands pre-aggregated base metrics rather than
    individual legs.
    """
    keys = ("escopo_voo", "dia_semana", HOUR)
    grouping_id = F.grouping_id().cast("int").alias("totalled")
    cube_df = (
        aggregate_base_metrics(legs, *keys)
        .cube(*keys)
        .agg(grouping_id, *sum_base_metrics())
    )
    return with_rates(cube_df.select("totalled", *keys, *BASE_METRICS))
