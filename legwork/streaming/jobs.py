"""Streaming jobs. Each returns its started query; see `runner.start` for the `every` parameter.

No job uses a watermark: legs can be reported months late, and late data must not be dropped.
Results are therefore independent of arrival order, batch boundaries and restarts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, pmod, try_divide
from pyspark.sql.streaming import StreamingQuery

from legwork.analytics.measures import late_departures, aggregate_base_metrics
from legwork.functions.delays import ON_TIME_MINUTES
from legwork.governance.lineage import TARGET, edge_display_columns
from legwork.operators.columns import with_audit_timestamp, filter_nonblank_keys
from legwork.operators.quality import compute_rule_metrics
from legwork.plans import bronze, gold, quality, tables
from legwork.plans.incremental import (
    FactLabels,
    refresh_downstream_tables,
    leg_month,
    find_new_legs,
)
from legwork.plans.schema import (
    CANCELLED,
    SOURCE_FILE,
    MONTH,
    PERFORMED,
    TRANSFORMED_AT,
    VERSION,
)
from legwork.plans.silver import silver_flights
from legwork.session import run_concurrently
from legwork.sources.datasets import SCHEMAS
from legwork.sources.delimited import read_csv_with_preamble
from legwork.sources.folders import escape_glob
from legwork.sources.frames import create_literal_df
from legwork.sources.warehouse import FULL_LOAD, Warehouse
from legwork.streaming.inputs import stream_deliveries
from legwork.streaming.runner import merge_batch_totals, start

# The only columns that `file_carrier_totals` reads from republished rows.
TOTALS_INPUT_COLUMNS = (SOURCE_FILE, "icao_empresa", VERSION, "situacao_voo")

_EDGE_BUCKETS = 16


def start_files_to_silver(
    warehouse: Warehouse,
    landing_dir: str,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> StreamingQuery:
    """Append new flight files to the bronze and silver tables, and report rejected files."""
    spark = warehouse.spark
    if FULL_LOAD in warehouse.batches(tables.BRONZE_FLIGHTS):
        raise ValueError(
            f"{warehouse.root} holds a full load, whose files would be loaded again."
        )

    def append_legs(legs_df: DataFrame, batch_name: str) -> None:
        bronze_draft = warehouse.write(tables.BRONZE_FLIGHTS, legs_df)
        silver_df = with_audit_timestamp(
            silver_flights(warehouse.read_draft(bronze_draft)), TRANSFORMED_AT
        )
        silver_draft = warehouse.write(tables.SILVER_FLIGHTS, silver_df).expect_rows(
            bronze_draft.rows
        )
        warehouse.append(bronze_draft, batch=batch_name)
        warehouse.append(silver_draft, [tables.BRONZE_FLIGHTS], batch_name)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if paths := [escape_glob(row.path) for row in batch_df.collect()]:
            parsed = read_csv_with_preamble(spark, paths, bronze.FLIGHT_FILE_FORMAT)
            bronze.report_refused(warehouse, tables.BRONZE_FLIGHTS, parsed, batch_name)
            append_legs(bronze.with_provenance(parsed), batch_name)

    # No batch runs until the first file arrives, so create empty tables for downstream readers.
    if not warehouse.has(tables.SILVER_FLIGHTS):
        append_legs(create_literal_df(spark, [], SCHEMAS["flight_legs"]), "empty")
    file_stream = stream_deliveries(spark, landing_dir, files_per_batch)
    return start(file_stream, warehouse, "files_to_silver", process_batch, every)


def start_quality_quarantine(
    bronze_stream: DataFrame,
    warehouse: Warehouse,
    airports: DataFrame,
    carriers: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Quarantine legs that fail quality rules, and maintain counts per file and rule."""

    def sum_metrics(metrics: DataFrame) -> DataFrame:
        return _sum_by(metrics, SOURCE_FILE, "rule")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        flagged_df = quality.add_registry_flags(batch_df, airports, carriers)

        def write_quarantine() -> None:
            draft = warehouse.write(
                tables.QUARANTINE, quality.quarantined_flights(flagged_df)
            )
            warehouse.append(draft, quality.QUALITY_SOURCES, batch_name)

        def write_metrics() -> None:
            metrics = compute_rule_metrics(
                flagged_df, quality.leg_rules(), by=[SOURCE_FILE]
            )
            merge_batch_totals(
                warehouse, tables.FILE_RULE_METRICS, metrics, sum_metrics, batch_name
            )

        run_concurrently(batch_df.sparkSession, [write_quarantine, write_metrics])

    return start(
        silver_flights(bronze_stream),
        warehouse,
        "quality_quarantine",
        process_batch,
        every,
    )


def start_flight_fact(
    bronze_stream: DataFrame,
    warehouse: Warehouse,
    labels: FactLabels,
    airports: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append legs that are not already in the fact table.

    Duplicates can arrive arbitrarily late, so streaming state would grow without bound. The query
    is stateless and deduplicates against the stored fact table instead. If `airports` is given,
    the dimension and the wide table are refreshed after every batch.
    """
    table = tables.FLIGHT_FACT
    sources = [tables.BRONZE_FLIGHTS, tables.SILVER_CARRIERS, tables.SILVER_CODES]

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        fact_df = labels.fact_rows(find_new_legs(warehouse, table, batch_df))
        warehouse.append(warehouse.write(table, fact_df), sources, batch_name)
        if airports is not None:
            refresh_downstream_tables(warehouse, airports)

    return start(
        gold.select_leg_keys(bronze_stream),
        warehouse,
        "flight_fact",
        process_batch,
        every,
    )


def start_airport_daily_stats(
    bronze_stream: DataFrame,
    warehouse: Warehouse,
    threshold: int = ON_TIME_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain departure, cancellation and delay metrics per airport and day.

    A second table stores the keys of already counted legs for deduplication. Late data updates
    the day it belongs to, and only the month partitions affected by a batch are rewritten.
    """
    keys = ("icao_origem", "partida_prevista_data", MONTH)

    def combine_totals(totals: DataFrame) -> DataFrame:
        avg_delay = try_divide("dep_minutes", "rated")
        return _sum_by(totals, *keys).withColumn("avg_dep_delay", avg_delay)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        dedup_table = tables.AIRPORT_BOARD_LEGS
        new_legs_df = find_new_legs(warehouse, dedup_table, batch_df)
        new_legs_draft = warehouse.write(
            dedup_table, new_legs_df.select("*", leg_month())
        )
        legs_df = gold.apply_business_rules(
            warehouse.read_draft(new_legs_draft), threshold
        )
        totals = aggregate_base_metrics(
            legs_df.withColumn(MONTH, col(MONTH).cast("date")), *keys
        ).select(
            *keys,
            "legs",
            "cancelled",
            col("dep_rated").alias("rated"),
            late_departures().alias("late"),
            "dep_minutes",
        )
        merge_batch_totals(
            warehouse, tables.AIRPORT_BOARD, totals, combine_totals, batch_name
        )
        # Commit the keys last, so a retry still treats the legs as new if the totals were not merged.
        warehouse.append(new_legs_draft, batch=batch_name)

    departures = gold.select_leg_keys(
        filter_nonblank_keys(bronze_stream, "icao_origem")
    )
    scheduled_departures = departures.filter(isnotnull("partida_prevista"))
    return start(scheduled_departures, warehouse, "airport_board", process_batch, every)


def file_carrier_totals(
    reload_stream: DataFrame,
    warehouse: Warehouse,
    initial_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain row counts per carrier for each file's latest version, seeded from `initial_df`.

    A version may span multiple batches, and versions may arrive out of order.
    """
    table = tables.FILE_CARRIER_TOTALS
    keys = (SOURCE_FILE, "icao_empresa", VERSION)

    def compute_totals(df: DataFrame) -> DataFrame:
        status = col("situacao_voo")
        return df.groupBy(*keys).agg(
            count("*").alias("leg_rows"),
            count_if(status == PERFORMED).alias("performed"),
            count_if(status == CANCELLED).alias("cancelled"),
        )

    def sum_latest_version(counts: DataFrame) -> DataFrame:
        is_latest = col(VERSION) == F.max(VERSION).over(Window.partitionBy(SOURCE_FILE))
        return _sum_by(
            counts.withColumn("latest", is_latest).filter("latest").drop("latest"),
            *keys,
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        merge_batch_totals(
            warehouse, table, compute_totals(batch_df), sum_latest_version, batch_name
        )

    if not warehouse.has(table):
        warehouse.full_refresh(
            table, compute_totals(initial_df.withColumn(VERSION, lit(0)))
        )
    return start(
        reload_stream.select(*TOTALS_INPUT_COLUMNS),
        warehouse,
        "file_carrier_totals",
        process_batch,
        every,
    )


def lineage_edges(
    event_stream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the event count and the first and last event times for each source-target edge."""

    def aggregate_edges(edges: DataFrame) -> DataFrame:
        return edges.groupBy("origem", "destino", "bucket").agg(
            F.sum("n_events").alias("n_events"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        merge_batch_totals(
            warehouse,
            tables.LINEAGE_EDGES,
            aggregate_edges(batch_df),
            aggregate_edges,
            batch_name,
        )

    edge_events = filter_nonblank_keys(event_stream, TARGET).select(
        *edge_display_columns(),
        lit(1).cast("bigint").alias("n_events"),
        col("event_time").alias("first_seen"),
        col("event_time").alias("last_seen"),
    )
    bucket = pmod(F.hash("origem", "destino"), lit(_EDGE_BUCKETS))
    return start(
        edge_events.withColumn("bucket", bucket),
        warehouse,
        "lineage_edges",
        process_batch,
        every,
    )


def _sum_by(totals: DataFrame, *keys: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in totals.columns if name not in keys]
    return totals.groupBy(*keys).agg(*sums)
