"""Backfills that replay a full input table through a streaming job and return its output table.

The stream's source files and checkpoint are stored under `output_dir`, so rerunning a query with
the same directory resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from legwork.plans import tables
from legwork.plans.schema import INGESTED_AT, LEG_KEY, PROCESSED_AT, TRANSFORMED_AT
from legwork.queries.inputs import Inputs
from legwork.sources.folders import write_folder_if_absent
from legwork.sources.line_archive import restore_files
from legwork.sources.warehouse import Warehouse
from legwork.streaming import jobs
from legwork.streaming.inputs import compute_files_per_batch, replay_as_stream

NUM_BATCHES = 3


def stream_files_to_silver(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Ingest each incoming flight file exactly once and cast it to the silver schema."""
    lines = Inputs(spark, data_dir).table("leg_file_lines")
    warehouse = Warehouse(spark, output_dir)
    landing_dir = _landing_path(warehouse, "files_to_silver")
    write_folder_if_absent(
        spark, landing_dir, lambda folder: restore_files(lines, "line_text", folder)
    )
    files_per_batch = compute_files_per_batch(spark, landing_dir, "*/*/*.txt", batches)
    jobs.start_files_to_silver(
        warehouse, landing_dir, files_per_batch
    ).awaitTermination()
    return warehouse.read(tables.SILVER_FLIGHTS).drop(INGESTED_AT, TRANSFORMED_AT)


def stream_quality_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Quarantine failing legs as they arrive and maintain rule metrics per source file."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    raw_stream = replay_as_stream(
        inputs.raw_flights(), _landing_path(warehouse, "quality_quarantine"), batches
    )
    jobs.start_quality_quarantine(
        raw_stream, warehouse, inputs.airports(), inputs.carriers()
    ).awaitTermination()
    return warehouse.read(tables.FILE_RULE_METRICS)


def stream_gold_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Update the fact table from streamed raw legs, dropping duplicates however late they are."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    raw_stream = replay_as_stream(
        inputs.raw_flights().select(*LEG_KEY),
        _landing_path(warehouse, "flight_fact"),
        batches,
    )
    airports = inputs.airports() if warehouse.has(tables.WIDE_TABLE) else None
    jobs.start_flight_fact(
        raw_stream, warehouse, inputs.fact_labels(), airports
    ).awaitTermination()
    return warehouse.read(tables.FLIGHT_FACT).drop(PROCESSED_AT)


def stream_airport_daily_punctuality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Maintain daily departure stats per airport, updating them with late-arriving data."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    raw_stream = replay_as_stream(
        inputs.raw_flights().select(*LEG_KEY),
        _landing_path(warehouse, "airport_board"),
        batches,
    )
    jobs.start_airport_daily_stats(raw_stream, warehouse).awaitTermination()
    stats_table = tables.AIRPORT_BOARD
    return warehouse.read(stats_table).drop("dep_minutes", stats_table.partitioned_by)


def stream_republished_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Maintain carrier totals per file as republished files supersede their earlier versions."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    reloads = inputs.table("leg_reloads").select(*jobs.TOTALS_INPUT_COLUMNS)
    reload_stream = replay_as_stream(
        reloads, _landing_path(warehouse, "file_carrier_totals"), batches
    )
    jobs.file_carrier_totals(
        reload_stream, warehouse, inputs.raw_flights()
    ).awaitTermination()
    return warehouse.read(tables.FILE_CARRIER_TOTALS)


def stream_lineage_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Maintain lineage edges from the event log, with first-seen and last-seen timestamps."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    event_stream = replay_as_stream(
        inputs.table("lineage_log"), _landing_path(warehouse, "lineage_edges"), batches
    )
    jobs.lineage_edges(event_stream, warehouse).awaitTermination()
    return warehouse.read(tables.LINEAGE_EDGES).drop(
        tables.LINEAGE_EDGES.partitioned_by
    )


def _landing_path(warehouse: Warehouse, job_name: str) -> str:
    return f"{warehouse.root}/inbox/{job_name}"
