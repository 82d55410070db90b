"""Queries that build and document the bronze, silver and gold layers.

Results are read back from the published tables, without the audit timestamp added by the job.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from legwork.functions.delays import ON_TIME_MINUTES
from legwork.functions.text import is_filled
from legwork.governance.documentation import (
    documentation_coverage,
    mark_inherited,
    require_documented,
)
from legwork.operators.profiling import key_coverage
from legwork.operators.reconcile import reconcile_union
from legwork.operators.sets import union_all
from legwork.plans import bronze, full_run, gold, silver, tables
from legwork.plans.schema import INGESTED_AT, PROCESSED_AT, TRANSFORMED_AT
from legwork.queries.inputs import Inputs
from legwork.session import run_concurrently
from legwork.sources.catalog import CatalogExport, read_table
from legwork.sources.warehouse import Warehouse


def bronze_flights_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the source flight files into bronze.vra, keeping every field as a string."""
    warehouse = Warehouse(spark, output_dir)
    with Inputs(spark, data_dir).flight_files() as flight_dir:
        bronze.load_flights(warehouse, flight_dir)
    return warehouse.read(tables.BRONZE_FLIGHTS).drop(INGESTED_AT)


def bronze_airports_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the Latin-1, unquoted airport registry file into bronze.aerodromos."""
    warehouse = Warehouse(spark, output_dir)
    with Inputs(spark, data_dir).registry_files() as registry_dir:
        bronze.load_registry(warehouse, registry_dir, bronze.AIRPORT_REGISTRY)
    return warehouse.read(tables.BRONZE_AIRPORTS).drop(INGESTED_AT)


def bronze_carriers_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the two carrier registry files into separate tables and return their union."""
    warehouse = Warehouse(spark, output_dir)
    registries = bronze.CARRIER_REGISTRIES
    with Inputs(spark, data_dir).registry_files() as registry_dir:
        tasks = [
            partial(bronze.load_registry, warehouse, registry_dir, reg)
            for reg in registries
        ]
        run_concurrently(spark, tasks)
    return union_all(warehouse.read(registry.table) for registry in registries).drop(
        INGESTED_AT
    )


def bronze_references_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the three registries and the code list, and report row counts and key coverage."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    with inputs.registry_files() as registry_dir:
        bronze.load_registries(warehouse, registry_dir, inputs.codes())
    registry_dfs = {
        table.name: warehouse.read(table) for table in tables.REGISTRY_TABLES
    }
    return key_coverage(registry_dfs, "icao", label="tabela")


def silver_flights_mirror(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the raw legs to typed columns and publish them to silver.vra, keeping every row."""
    warehouse = Warehouse(spark, output_dir)
    silver.publish_flights(warehouse, Inputs(spark, data_dir).raw_flights())
    return warehouse.read(tables.SILVER_FLIGHTS).drop(TRANSFORMED_AT)


def silver_carriers_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unite the two carrier registries in silver.empresas."""
    warehouse = Warehouse(spark, output_dir)
    silver.publish_carriers(warehouse, *Inputs(spark, data_dir).raw_carriers())
    return warehouse.read(tables.SILVER_CARRIERS).drop(TRANSFORMED_AT)


def carrier_union_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Show that silver.empresas, as the catalog serves it, has all rows of both registries."""
    national, foreign = Inputs(spark, data_dir).raw_carriers()
    silver.publish_carriers(Warehouse(spark, output_dir), national, foreign)
    registries = {"national_rows": national, "foreign_rows": foreign}
    return reconcile_union(registries, read_table(spark, tables.SILVER_CARRIERS))


def silver_airports_mirror(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the airport registry to silver.aerodromos, with altitude cast to a number."""
    warehouse = Warehouse(spark, output_dir)
    silver.publish_airports(warehouse, Inputs(spark, data_dir).table("airports"))
    return warehouse.read(tables.SILVER_AIRPORTS).drop(TRANSFORMED_AT)


def silver_codes_mirror(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the code list to bronze and silver."""
    warehouse = Warehouse(spark, output_dir)
    bronze.load_codes(warehouse, Inputs(spark, data_dir).codes())
    silver.publish_codes(warehouse, warehouse.read(tables.BRONZE_CODES))
    return warehouse.read(tables.SILVER_CODES).drop(TRANSFORMED_AT)


def silver_layer_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all four silver tables, reconcile row counts and report documentation coverage."""
    raw_tables = Inputs(spark, data_dir).raw_tables()
    typed_tables = silver.build_silver(Warehouse(spark, output_dir), raw_tables)
    coverage = documentation_coverage(
        CatalogExport(spark, tables.SILVER_TABLES).columns()
    )
    column_counts = coverage.selectExpr(
        "table_name AS tabela", "colunas", "sem_comentario"
    )
    return silver.reconcile_layer(raw_tables, typed_tables).join(
        column_counts, "tabela"
    )


def gold_airport_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build gold.dim_aeroporto from the airport codes referenced by the legs."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    gold.publish_dimension(warehouse, inputs.raw_flights(), inputs.airports())
    return warehouse.read(tables.AIRPORT_DIMENSION).drop(PROCESSED_AT)


def gold_flight_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: int = ON_TIME_MINUTES,
) -> DataFrame:
    """Build gold.fato_voos: one row per distinct leg, on time up to `threshold` minutes."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    flights = gold.select_leg_keys(inputs.raw_flights())
    gold.publish_fact(warehouse, flights, inputs.carriers(), inputs.codes(), threshold)
    return warehouse.read(tables.FLIGHT_FACT).drop(PROCESSED_AT)


def gold_flight_wide_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: int = ON_TIME_MINUTES,
) -> DataFrame:
    """Build the dimension, the fact and the join-free gold.obt_voos."""
    typed_tables = Inputs(spark, data_dir).typed_tables()
    return gold.build_gold(Warehouse(spark, output_dir), typed_tables, threshold).drop(
        PROCESSED_AT
    )


def gold_grain_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish silver.vra and gold, then reconcile them to show only duplicates were dropped."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    silver.publish_flights(warehouse, inputs.raw_flights())
    flights = warehouse.read(tables.SILVER_FLIGHTS)
    typed_tables = silver.TypedTables(
        flights, inputs.carriers(), inputs.airports(), inputs.codes()
    )
    gold.build_gold(warehouse, typed_tables)
    return gold.reconcile_grain(warehouse)


def publish_column_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the catalog comment of every silver and gold column after a refresh."""
    columns = require_documented(
        _publish_and_refresh(spark, data_dir, output_dir).columns()
    )
    flagged = mark_inherited(columns, heir=tables.FLIGHT_FACT, donor=tables.WIDE_TABLE)
    return flagged.select(
        "table_schema", "table_name", "column_name", "comment", "inherited"
    )


def publish_table_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the catalog tags of every silver and gold table after a refresh."""
    tags = _publish_and_refresh(spark, data_dir, output_dir).tags()
    has_comment = is_filled("table_comment").alias("has_comment")
    return tags.select(
        "schema_name", "table_name", "tag_name", "tag_value", has_comment
    )


def files_to_gold_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline from the source files to the wide table."""
    return (
        _run_from_files(spark, data_dir, output_dir)
        .read(tables.WIDE_TABLE)
        .drop(PROCESSED_AT)
    )


def files_to_gold_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline and report the lineage from each table to its downstream tables."""
    return full_run.run_lineage(_run_from_files(spark, data_dir, output_dir))


def files_to_gold_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop the pipeline after silver, resume it, and report which run wrote each table."""
    inputs = Inputs(spark, data_dir)
    with inputs.flight_files() as flight_dir, inputs.registry_files() as registry_dir:
        run = partial(
            full_run.run_all, spark, flight_dir, registry_dir, codes=inputs.codes()
        )
        partial_warehouse = run(output_dir, stop_after="silver")
        return full_run.run_summary(run(partial_warehouse.root))


def _run_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    inputs = Inputs(spark, data_dir)
    with inputs.flight_files() as flight_dir, inputs.registry_files() as registry_dir:
        return full_run.run_all(
            spark, flight_dir, registry_dir, output_dir, codes=inputs.codes()
        )


def _publish_and_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> CatalogExport:
    """Build silver and gold if needed, refresh them once, and export their catalog metadata."""
    raw_tables = Inputs(spark, data_dir).raw_tables()
    warehouse = Warehouse(spark, output_dir)
    for _ in range(1 if warehouse.has(tables.WIDE_TABLE) else 2):
        gold.build_gold(warehouse, silver.build_silver(warehouse, raw_tables))
    return CatalogExport(spark, tables.SILVER_TABLES + tables.GOLD_TABLES)
