"""Silver layer: typed, row-for-row copies of the bronze tables.

Transformations may cast, rename and compute differences, but never filter, aggregate or apply
thresholds, since those are business rules. None of them requires a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from legwork.functions.delays import delay_minutes, minutes_recovered
from legwork.functions.text import decimal_comma
from legwork.operators.columns import (
    with_audit_timestamp,
    try_parse_timestamps,
    replace_sentinels_with_null,
    split_date_time,
)
from legwork.operators.reconcile import reconcile_tables
from legwork.operators.sets import union_with_source
from legwork.plans import tables
from legwork.plans.bronze import RawTables
from legwork.plans.schema import (
    DELAY_METRICS,
    DELAY_COLUMNS,
    SOURCE_FILE,
    INGESTED_AT,
    SOURCE_COLUMNS,
    TIME_COLUMNS,
    TRANSFORMED_AT,
)
from legwork.session import run_concurrently
from legwork.sources.catalog import Table, log_layer_tables
from legwork.sources.warehouse import Warehouse

# In the airport registry, 'uf' is the full state name and coordinates are DMS, not decimal degrees.
_AIRPORT_RENAMES = {
    "uf": "uf_nome",
    "uf_servido": "uf_servido_nome",
    "latitude": "latitude_dms",
    "longitude": "longitude_dms",
    "altitude": "altitude_m",
}


@dataclass(frozen=True)
class TypedTables:
    """DataFrames for the silver layer tables."""

    flights: DataFrame
    carriers: DataFrame
    airports: DataFrame
    codes: DataFrame

    @classmethod
    def read(cls, warehouse: Warehouse) -> "TypedTables":
        return cls(*map(warehouse.read, tables.SILVER_TABLES))


def with_delays(flights: DataFrame) -> DataFrame:
    """Add departure delay, arrival delay and minutes recovered. Requires parsed timestamps."""
    scheduled_dep, actual_dep, scheduled_arr, actual_arr = map(col, TIME_COLUMNS)
    delays = (
        delay_minutes(scheduled_dep, actual_dep),
        delay_minutes(scheduled_arr, actual_arr),
    )
    return flights.withColumns(
        dict(zip(DELAY_COLUMNS, delays, strict=True))
    ).withColumn("minutos_recuperados", minutes_recovered(*map(col, DELAY_COLUMNS)))


def timed_flights(raw: DataFrame) -> DataFrame:
    """Parse timestamps and add delay metrics to raw legs, which is sufficient for most checks."""
    return with_delays(try_parse_timestamps(raw, TIME_COLUMNS))


def silver_flights(raw: DataFrame) -> DataFrame:
    """Cast the raw legs and add date, time-of-day and delay metric columns."""
    typed = replace_sentinels_with_null(
        timed_flights(raw), {"codigo_justificativa": "N/A"}
    )
    projected = typed.select(*SOURCE_COLUMNS, *DELAY_METRICS, SOURCE_FILE, INGESTED_AT)
    return split_date_time(
        projected, TIME_COLUMNS, date_suffix="_data", time_suffix="_hora"
    )


def silver_carriers(national: DataFrame, foreign: DataFrame) -> DataFrame:
    """Union both carrier registries, tagging each row with its source registry."""
    carriers = union_with_source(
        {"nacional": national, "estrangeira": foreign}, "origem_cadastro"
    )
    audit_cols = (SOURCE_FILE, INGESTED_AT)
    return carriers.select(
        *[name for name in carriers.columns if name not in audit_cols], *audit_cols
    )


def silver_airports(raw: DataFrame) -> DataFrame:
    """Parse the airport registry's altitude as a number and rename misleading columns."""
    typed = raw.withColumn("altitude", decimal_comma(col("altitude")))
    return typed.withColumnsRenamed(_AIRPORT_RENAMES)


def publish_flights(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite the silver flights table."""
    sources = [tables.BRONZE_FLIGHTS]
    _validate_and_publish(
        warehouse, tables.SILVER_FLIGHTS, silver_flights(raw), raw, sources
    )


def publish_carriers(
    warehouse: Warehouse, national: DataFrame, foreign: DataFrame
) -> None:
    """Overwrite the silver carriers table with the union of both registries."""
    sources = [tables.BRONZE_NATIONAL_CARRIERS, tables.BRONZE_FOREIGN_CARRIERS]
    typed = silver_carriers(national, foreign)
    raw = national.unionByName(foreign)
    _validate_and_publish(warehouse, tables.SILVER_CARRIERS, typed, raw, sources)


def publish_airports(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite the silver airports table."""
    sources = [tables.BRONZE_AIRPORTS]
    _validate_and_publish(
        warehouse, tables.SILVER_AIRPORTS, silver_airports(raw), raw, sources
    )


def publish_codes(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite the silver code lookup table, which needs no casting."""
    _validate_and_publish(
        warehouse, tables.SILVER_CODES, raw, raw, [tables.BRONZE_CODES]
    )


def silver_build_steps(
    warehouse: Warehouse, raw: RawTables
) -> dict[Table, Callable[[], None]]:
    """Return an independent build step for each of the four silver tables."""
    carriers = (raw.national_carriers, raw.foreign_carriers)
    return {
        tables.SILVER_FLIGHTS: partial(publish_flights, warehouse, raw.flights),
        tables.SILVER_CARRIERS: partial(publish_carriers, warehouse, *carriers),
        tables.SILVER_AIRPORTS: partial(publish_airports, warehouse, raw.airports),
        tables.SILVER_CODES: partial(publish_codes, warehouse, raw.codes),
    }


def build_silver(warehouse: Warehouse, raw: RawTables) -> TypedTables:
    """Rebuild the four silver tables and read them back from the warehouse."""
    run_concurrently(warehouse.spark, silver_build_steps(warehouse, raw).values())
    log_layer_tables(warehouse.spark, "silver")
    return TypedTables.read(warehouse)


def reconcile_layer(raw: RawTables, typed: TypedTables) -> DataFrame:
    """Compare `bronze` and `silver` row counts per `tabela`. `diferenca` must be 0."""
    carriers = raw.national_carriers.unionByName(raw.foreign_carriers)
    table_pairs = {
        tables.SILVER_FLIGHTS.name: (raw.flights, typed.flights),
        tables.SILVER_CARRIERS.name: (carriers, typed.carriers),
        tables.SILVER_AIRPORTS.name: (raw.airports, typed.airports),
        tables.SILVER_CODES.name: (raw.codes, typed.codes),
    }
    return reconcile_tables(table_pairs, "tabela").toDF(
        "tabela", "bronze", "silver", "diferenca"
    )


def _validate_and_publish(
    warehouse: Warehouse,
    table: Table,
    typed: DataFrame,
    raw: DataFrame,
    sources: Sequence[Table],
) -> None:
    """Stage `typed` with an audit timestamp and publish it only if its row count matches `raw`."""
    write = partial(warehouse.write, table, with_audit_timestamp(typed, TRANSFORMED_AT))
    staged, raw_count = run_concurrently(warehouse.spark, [write, raw.count])
    warehouse.replace(staged.expect_rows(raw_count), sources)
