"""Reports on airports, routes and state-to-state flows. Names are joined after aggregation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    trunc,
    try_divide,
)

from legwork.analytics.measures import (
    BASE_METRICS,
    late_departures,
    sum_base_metrics,
    aggregate_base_metrics,
    with_rates,
)
from legwork.analytics.timeline import HOUR
from legwork.functions.times import month_label
from legwork.operators.columns import filter_nonblank_keys
from legwork.operators.sets import explode_variants
from legwork.operators.sketches import distinct_sketch
from legwork.plans.gold import AIRPORT_KEY, add_airport_attributes, add_route_attributes
from legwork.plans.schema import AIRPORTS

ORIGIN, DESTINATION = AIRPORTS


def route_performance(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute performance metrics per directed route, labelled with airport codes and cities."""
    routes_df = add_route_attributes(aggregate_base_metrics(legs, *AIRPORTS), airports)
    return with_rates(
        routes_df.select(*AIRPORTS, "rota_icao", "rota_municipios", *BASE_METRICS)
    )


def state_flow_performance(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute performance metrics by origin and destination state, including international legs."""
    routes_df = add_route_attributes(aggregate_base_metrics(legs, *AIRPORTS), airports)
    grouped_routes = routes_df.groupBy(
        "pais_origem", "uf_origem", "pais_destino", "uf_destino"
    )
    return with_rates(grouped_routes.agg(*sum_base_metrics()))


def airport_performance(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute departure and arrival performance per airport, using each movement's own delay."""
    movement_specs = (("departure", ORIGIN, "dep"), ("arrival", DESTINATION, "arr"))
    movements = explode_variants(
        {
            AIRPORT_KEY: col(airport_col),
            "movement": lit(movement),
            **{
                name: col(f"{prefix}_{name}")
                for name in ("rated", "minutes", "on_time")
            },
        }
        for movement, airport_col, prefix in movement_specs
    )
    movements_df = aggregate_base_metrics(legs, *AIRPORTS).select(
        "legs", "cancelled", movements
    )
    measures = {
        "legs": F.sum("legs"),
        "cancelled": F.sum("cancelled"),
        "rated": F.sum("rated"),
        "avg_delay": try_divide(F.sum("minutes"), F.sum("rated")),
        "on_time_rate": try_divide(F.sum("on_time"), F.sum("rated")),
    }
    report_df = (
        filter_nonblank_keys(movements_df, AIRPORT_KEY)
        .groupBy(AIRPORT_KEY, "movement")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    label_cols = {name: name for name in ("nome_aeroporto", "pais_aeroporto")}
    enriched_df = add_airport_attributes(report_df, airports, AIRPORT_KEY, label_cols)
    return enriched_df.select(AIRPORT_KEY, "movement", *label_cols, *measures)


def critical_hours_by_airport(legs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each origin's `top_n` hours by late departure count. Ties go to the earlier hour."""
    rank_window = Window.partitionBy(ORIGIN).orderBy(desc("late"), HOUR)
    return (
        aggregate_base_metrics(
            filter_nonblank_keys(legs.filter("voo_realizado"), ORIGIN), ORIGIN, HOUR
        )
        .withColumn("late", late_departures())
        .filter("late > 0")
        .select(
            ORIGIN,
            row_number().over(rank_window).alias("hour_rank"),
            HOUR,
            col("dep_rated").alias("rated"),
            "late",
            try_divide("late", "dep_rated").alias("late_rate"),
            try_divide("dep_minutes", "dep_rated").alias("avg_dep_delay"),
        )
        .filter(col("hour_rank") <= top_n)
    )


def top_late_routes(legs: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return routes that account for at least `1 / share_denominator` of all late departures.

    There are far fewer routes than legs, so exact counts cost about the same as a sketch.
    """
    performed_df = filter_nonblank_keys(legs.filter("voo_realizado"), *AIRPORTS)
    routes_df = performed_df.groupBy(*AIRPORTS).agg(
        count_if(~col("partida_pontual")).alias("late")
    )
    return routes_df.withColumn(
        "total_late", routes_df.agg(F.sum("late")).scalar()
    ).filter((col("late") > 0) & (col("late") * share_denominator >= col("total_late")))


def estimate_distinct_flights(flights: DataFrame) -> DataFrame:
    """Estimate distinct (carrier, flight number) pairs per origin, by month and overall ('all').

    Duplicates do not affect an HLL sketch, so typed rows need no deduplication. The overall
    estimate comes from the union of the monthly sketches.
    """
    flight_key = ("icao_empresa", "numero_voo")
    month = trunc(col("partida_prevista").cast("date"), "month").alias("month")
    monthly_df = (
        filter_nonblank_keys(flights, ORIGIN, *flight_key)
        .groupBy(ORIGIN, month)
        .agg(
            count("partida_prevista").alias("leg_rows"),
            distinct_sketch(*map(col, flight_key)).alias("sketch"),
        )
        .filter("leg_rows > 0")
    )
    periods = explode(array(month_label(col("month")), lit("all")))
    return (
        monthly_df.withColumn("period", periods)
        .groupBy(ORIGIN, "period")
        .agg(
            F.sum("leg_rows").alias("leg_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_flights"),
        )
    )
