"""Performance reports by carrier and operation type. Names are joined after aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    rank,
    try_divide,
    when,
)

from legwork.analytics.measures import (
    late_departures,
    aggregate_performance,
    aggregate_base_metrics,
    with_rates,
)
from legwork.analytics.timeline import HOUR, MONTH
from legwork.functions.delays import on_time
from legwork.operators.columns import filter_nonblank_keys
from legwork.operators.sets import explode_variants
from legwork.operators.sketches import histogram_percentiles
from legwork.plans.gold import add_carrier_names, add_operation_descriptions

CARRIER = "icao_empresa"


def carrier_performance(legs: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute performance metrics per carrier, including the carrier name."""
    return with_rates(
        add_carrier_names(aggregate_base_metrics(legs, CARRIER), carriers).drop(
            "cadastro_companhia"
        )
    )


def scope_comparison(legs: DataFrame) -> DataFrame:
    """Compare the performance of domestic, international and unclassified flights."""
    return aggregate_performance(legs, "escopo_voo")


def operation_type_performance(legs: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute performance metrics by leg type and line type, with descriptions of both codes."""
    report_df = add_operation_descriptions(
        aggregate_performance(legs, "codigo_di", "codigo_tipo_linha"), codes
    )
    label_cols = [
        "codigo_di",
        "descricao_di",
        "codigo_tipo_linha",
        "descricao_tipo_linha",
    ]
    return report_df.select(
        *label_cols, *[name for name in report_df.columns if name not in label_cols]
    )


def punctuality_by_threshold(legs: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Compute on-time rates per carrier and threshold (in minutes) in one pass over the legs."""
    is_performed = col("voo_realizado")
    departure_delay = when(is_performed, col("atraso_partida_min"))
    arrival_delay = when(is_performed, col("atraso_chegada_min"))

    def on_time_rate(delay: Column, threshold: int) -> Column:
        return try_divide(count_if(on_time(delay, threshold)), count(delay))

    threshold_metrics = explode_variants(
        {
            "threshold_min": lit(threshold),
            "dep_rated": count(departure_delay),
            "arr_rated": count(arrival_delay),
            "dep_on_time_rate": on_time_rate(departure_delay, threshold),
            "arr_on_time_rate": on_time_rate(arrival_delay, threshold),
        }
        for threshold in sorted(set(thresholds))
    )
    return legs.groupBy(CARRIER).agg(threshold_metrics)


def carrier_monthly_ranking(legs: DataFrame) -> DataFrame:
    """Rank carriers by monthly on-time departure rate, with the prior calendar month's results."""
    on_time_rate = try_divide("dep_on_time", "dep_rated")
    ranked_df = (
        aggregate_base_metrics(
            filter_nonblank_keys(legs.filter("voo_realizado"), CARRIER), MONTH, CARRIER
        )
        .filter("dep_rated > 0")
        .select(
            MONTH,
            CARRIER,
            col("dep_rated").alias("rated"),
            on_time_rate.alias("dep_on_time_rate"),
            rank()
            .over(Window.partitionBy(MONTH).orderBy(on_time_rate.desc()))
            .alias("month_rank"),
        )
    )
    carrier_window = Window.partitionBy(CARRIER).orderBy(MONTH)
    is_consecutive_month = lag(MONTH).over(carrier_window) + expr(
        "INTERVAL 1 MONTH"
    ) == col(MONTH)
    return ranked_df.withColumns(
        {
            "previous_rate": when(
                is_consecutive_month, lag("dep_on_time_rate").over(carrier_window)
            ),
            "previous_rank": when(
                is_consecutive_month, lag("month_rank").over(carrier_window)
            ),
        }
    )


def carrier_adjusted_lateness(legs: DataFrame) -> DataFrame:
    """Compare each carrier's late departures with the number expected for its airports and hours.

    A `late_ratio` of 1 means the carrier matches the all-carrier baseline for the same slots.
    """
    slot_keys = ("icao_origem", HOUR)
    performed_df = filter_nonblank_keys(
        legs.filter("voo_realizado"), CARRIER, "icao_origem"
    )
    slot_metrics_df = (
        aggregate_base_metrics(performed_df, CARRIER, *slot_keys)
        .filter("dep_rated > 0")
        .withColumn("late", late_departures())
    )
    slot_window = Window.partitionBy(*slot_keys)
    slot_late_rate = F.sum("late").over(slot_window) / F.sum("dep_rated").over(
        slot_window
    )
    return (
        slot_metrics_df.withColumn("expected", col("dep_rated") * slot_late_rate)
        .groupBy(CARRIER)
        .agg(
            F.sum("dep_rated").alias("rated"),
            F.sum("late").alias("late"),
            F.sum("expected").alias("expected_late"),
        )
        .withColumn("late_ratio", try_divide("late", "expected_late"))
    )


def delay_percentiles(legs: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of arrival delay per carrier.

    Plausible delays have only about 1,600 distinct values, so a histogram gives exact percentiles.
    """
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    performed_df = legs.filter("voo_realizado")
    report_df = histogram_percentiles(
        performed_df, [CARRIER], "atraso_chegada_min", percentiles
    )
    return report_df.withColumnRenamed("count", "rated")
