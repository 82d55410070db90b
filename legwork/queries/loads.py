"""Versioned loads of the raw legs, and incremental updates for republished files and registries."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from legwork.operators.changes import compare_loads
from legwork.operators.profiling import rows_per_file
from legwork.operators.sets import union_all
from legwork.plans import (
    bronze,
    diagnostics,
    gold,
    incremental,
    registries,
    silver,
    tables,
)
from legwork.plans.loads import Deliveries, VersionedLegs
from legwork.plans.quality import publish_quarantine
from legwork.plans.schema import SOURCE_FILE, INGESTED_AT, PROCESSED_AT, VERSION
from legwork.queries.inputs import Inputs
from legwork.session import run_concurrently
from legwork.sources.delimited import read_csv_with_preamble
from legwork.sources.frames import materialize
from legwork.sources.warehouse import Warehouse


def republished_file_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored raw legs after each republished file has replaced its earlier rows."""
    return _apply_all_loads(spark, data_dir, output_dir).current()


def load_snapshot_as_of(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, version: int = 2
) -> DataFrame:
    """Apply all loads, then return the snapshot of raw legs as of load `version`."""
    return _apply_all_loads(spark, data_dir, output_dir).snapshot_as_of(version)


def load_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each load's timestamp, file and row counts, and the resulting table row count."""
    return _apply_all_loads(spark, data_dir, output_dir).load_history()


def load_rollback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, version: int = 1
) -> DataFrame:
    """Roll back to load `version` and return the restored table's row counts per source file."""
    legs = _apply_all_loads(spark, data_dir, output_dir)
    legs.roll_back(version)
    return rows_per_file(legs.current(), SOURCE_FILE, INGESTED_AT, VERSION)


def load_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that republished files added or removed since the first load."""
    deliveries = Deliveries(Inputs(spark, data_dir).deliveries())
    return deliveries.row_diff(before=0, after=max(deliveries.versions, default=0))


def load_compare_first_current(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the same files twice and compare both versions, to show that a refresh is idempotent."""
    warehouse = Warehouse(spark, output_dir)
    with Inputs(spark, data_dir).flight_files() as flight_dir:
        bronze.load_flights(warehouse, flight_dir)
        first_version = warehouse.edition(tables.BRONZE_FLIGHTS)
        bronze.load_flights(warehouse, flight_dir)
    loads = {
        f"versao {first_version} (1a carga)": warehouse.read(
            tables.BRONZE_FLIGHTS, first_version
        ),
        "versao atual": warehouse.read(tables.BRONZE_FLIGHTS),
    }
    comparison = compare_loads(loads, INGESTED_AT)
    return comparison.toDF("versao", "linhas", "ingerido_em", "linhas_exclusivas")


def gold_fact_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fact table from the first load and incrementally merge each later load."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    deliveries = Deliveries(inputs.deliveries())
    airports = inputs.airports() if warehouse.has(tables.WIDE_TABLE) else None
    incremental.merge_loads(warehouse, deliveries, inputs.fact_labels(), airports)
    return warehouse.read(tables.FLIGHT_FACT).drop(PROCESSED_AT)


def gold_wide_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the wide table after each merged load, rewriting only the affected months."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    deliveries = Deliveries(inputs.deliveries())
    incremental.merge_loads(
        warehouse, deliveries, inputs.fact_labels(), inputs.airports()
    )
    wide_df = warehouse.read(tables.WIDE_TABLE).drop(PROCESSED_AT)
    return incremental.with_refresh_version(warehouse, wide_df)


def registry_reload_to_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_files: Sequence[str] | None = None,
) -> DataFrame:
    """Publish all layers, reload the registry files, and flag the legs whose labels changed."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    inputs.raw_tables().publish(warehouse)
    typed = silver.build_silver(warehouse, bronze.RawTables.read(warehouse))
    tasks = [
        partial(gold.build_gold, warehouse, typed),
        partial(
            publish_quarantine, warehouse, typed.flights, typed.airports, typed.carriers
        ),
    ]
    initial_wide_df, _ = run_concurrently(spark, tasks)
    with inputs.registry_files() as registry_dir:
        for registry in bronze.registries_with_file_names(registry_files):
            registries.reload_registry(warehouse, registry_dir, registry)
    return registries.flag_changed_labels(
        initial_wide_df, warehouse.read(tables.WIDE_TABLE)
    )


def airport_dimension_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the airport dimension if missing, then upsert from the incoming legs and registry."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.has(tables.AIRPORT_DIMENSION):
        gold.publish_dimension(warehouse, inputs.raw_flights(), inputs.airports())
    with inputs.flight_files() as flight_dir, inputs.registry_files() as registry_dir:
        bronze.load_registry(warehouse, registry_dir, bronze.AIRPORT_REGISTRY)
        airports = silver.silver_airports(warehouse.read(tables.BRONZE_AIRPORTS))
        new_flights = read_csv_with_preamble(
            spark, flight_dir, bronze.FLIGHT_FILE_FORMAT
        ).rows
        upserted = incremental.upsert_airport_dimension(
            warehouse, new_flights, airports
        )
    return upserted.drop(PROCESSED_AT)


def carrier_registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carriers that the incoming registry files would change, with their leg counts."""
    inputs = Inputs(spark, data_dir)
    with inputs.registry_files() as registry_dir:
        scans = [
            bronze.scan_registry(spark, registry_dir, r)
            for r in bronze.CARRIER_REGISTRIES
        ]
        new_carriers = materialize(union_all(scan.rows for scan in scans)).rows
    return diagnostics.carrier_changes(
        inputs.carriers(), new_carriers, inputs.raw_flights()
    )


def _apply_all_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> VersionedLegs:
    legs = VersionedLegs(Warehouse(spark, output_dir))
    legs.apply(Inputs(spark, data_dir).deliveries())
    return legs
