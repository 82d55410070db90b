"""Reports on in-flight delay recovery and delay propagation to the next leg."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    hour,
    isnotnull,
    lit,
    make_dt_interval,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from legwork.functions.delays import ON_TIME_MINUTES, on_time
from legwork.functions.times import elapsed
from legwork.operators.columns import filter_nonblank_keys
from legwork.operators.sets import explode_variants
from legwork.plans.schema import AIRPORTS

_FLIGHT_KEY = ("icao_empresa", "numero_voo")


def recovery_outcomes(legs: DataFrame) -> DataFrame:
    """Count legs that recovered time by outcome: early or on schedule, late, over 15 min late."""
    arrival_delay = when(col("minutos_recuperados") > 0, col("atraso_chegada_min"))
    return legs.agg(
        count(arrival_delay).alias("recuperou_algum_minuto"),
        count_if(arrival_delay <= 0).alias("chegou_adiantado_ou_no_horario"),
        count_if(arrival_delay > 0).alias("chegou_atrasado_mesmo_assim"),
        count_if(arrival_delay > 15).alias("chegou_atrasado_mais_de_15"),
    )


def recovery_by_flight_length(legs: DataFrame) -> DataFrame:
    """Summarize late departures' recovery and on-time arrivals by whole scheduled flight hours."""
    scheduled_departure = col("partida_prevista")
    scheduled_arrival = col("chegada_prevista")
    departed_late = ~col("partida_pontual")
    recovered_minutes = when(
        departed_late & (scheduled_arrival > scheduled_departure),
        col("minutos_recuperados"),
    )
    return (
        legs.filter("voo_realizado")
        .groupBy(
            elapsed(scheduled_departure, scheduled_arrival, "hour")
            .cast("int")
            .alias("scheduled_hours")
        )
        .agg(
            count(recovered_minutes).alias("late_departures"),
            avg(recovered_minutes).alias("avg_recovered"),
            count_if(recovered_minutes > 0).alias("recovered_some"),
            count_if(recovered_minutes.isNotNull() & col("chegada_pontual")).alias(
                "arrived_on_time"
            ),
        )
        .filter("late_departures > 0")
    )


def delay_cascade(
    legs: DataFrame, turnaround_hours: int = 6, threshold: int = ON_TIME_MINUTES
) -> DataFrame:
    """Compare departure performance by hour after late and on-time inbound legs.

    A leg's inbound is the other leg of the same flight with the latest scheduled arrival at its
    origin, at most `turnaround_hours` before departure. Ties go to the most delayed leg. This as-of
    join is implemented as one ordered window over arrivals and departures to avoid a self-join.
    """
    max_turnaround = make_dt_interval(hours=lit(turnaround_hours))
    event_time = col("at")
    is_departure = col("departs")

    # Partition by flight, airport and week so that even the busiest flight is split up.
    # Replicate an arrival into the following week if it can still match a departure there.
    weeks = sequence(
        _week_index(event_time),
        _week_index(
            when(is_departure, event_time).otherwise(event_time + max_turnaround)
        ),
    )
    partition_keys = (*_FLIGHT_KEY, "airport", "week")
    # The leading hash only speeds up the sort; the key columns guard against hash collisions.
    event_window = Window.partitionBy(
        xxhash64(*partition_keys), *partition_keys
    ).orderBy("at", "departs", "arrival_delay")
    previous_arrivals = {
        "latest": expr("lag(arrival, 1) IGNORE NULLS").over(event_window),
        "runner_up": expr("lag(arrival, 2) IGNORE NULLS").over(event_window),
    }

    # A leg that returns to its origin can match its own arrival; use the preceding one instead.
    self_match = struct(
        "arrives_at", "arrival_delay", lit(1).cast("bigint").alias("legs")
    )
    inbound = when(col("latest") == self_match, col("runner_up")).otherwise(
        col("latest")
    )
    matched_df = (
        _aggregate_movements(legs, threshold)
        .withColumn("week", explode(weeks))
        .withColumn(
            "arrival",
            when(~is_departure, struct("arrives_at", "arrival_delay", "legs")),
        )
        .withColumns(previous_arrivals)
        .withColumn("inbound", inbound)
        .filter(
            is_departure & (event_time <= col("inbound.arrives_at") + max_turnaround)
        )
    )

    inbound_delay = col("inbound.arrival_delay")
    total_legs = F.sum("legs")
    return matched_df.groupBy(
        hour(event_time).alias("hora_partida_prevista"),
        (~on_time(inbound_delay, threshold)).alias("inbound_late"),
    ).agg(
        total_legs.alias("legs"),
        (F.sum(inbound_delay * col("legs")) / total_legs).alias("avg_inbound_delay"),
        (F.sum("minutes") / total_legs).alias("avg_dep_delay"),
        (F.sum("late") / total_legs).alias("late_rate"),
    )


def _aggregate_movements(legs: DataFrame, threshold: int) -> DataFrame:
    """Aggregate matching arrival and departure events of performed legs with both delays known.

    Departures carry their leg's `arrives_at` and `arrival_delay` only if origin equals destination.
    """
    destination = col("icao_destino")
    arrival_delay = col("atraso_chegada_min")
    movement_specs = [
        ("icao_destino", "chegada_prevista", False),
        ("icao_origem", "partida_prevista", True),
    ]
    movements = explode_variants(
        {
            "airport": col(airport_col),
            "at": col(time_col),
            "departs": lit(is_departure),
            "arrives_at": when(
                col(airport_col) == destination, col("chegada_prevista")
            ),
            "arrival_delay": when(col(airport_col) == destination, arrival_delay),
            "delay": when(arrival_delay.isNotNull(), col("atraso_partida_min")),
        }
        for airport_col, time_col, is_departure in movement_specs
    )
    return (
        filter_nonblank_keys(legs.filter("voo_realizado"), *_FLIGHT_KEY, *AIRPORTS)
        .select(*_FLIGHT_KEY, movements)
        .filter(isnotnull("delay"))
        .groupBy(
            *_FLIGHT_KEY, "airport", "at", "departs", "arrives_at", "arrival_delay"
        )
        .agg(
            count("*").alias("legs"),
            F.sum("delay").alias("minutes"),
            count_if(~on_time(col("delay"), threshold)).alias("late"),
        )
    )


def _week_index(timestamp: Column) -> Column:
    return floor(unix_date(timestamp.cast("date")) / 7)
