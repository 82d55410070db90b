"""Gold layer: business rules for the airport dimension, the flight fact and the wide table.

Legs with unknown airports, unknown carriers or no schedule are retained, implausible delays are
masked, and only exact duplicates are dropped. Deduplication is the only shuffle of the legs. It
moves just the eleven key columns, and all other columns are derived afterwards. When building the
fact, legs without duplicates bypass that shuffle, which would otherwise spread each month and
route over a growing number of files.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hour,
    isnotnull,
    lit,
    shiftleft,
    when,
    xxhash64,
)

from legwork.functions.delays import ON_TIME_MINUTES, on_time, out_of_range
from legwork.functions.text import (
    classify_codes,
    classify_prefix,
    fallback_label,
    is_filled,
    route_label,
)
from legwork.functions.times import clock_time, month_start, weekday_name
from legwork.operators.columns import (
    with_audit_timestamp,
    try_parse_timestamps,
    mask_metrics,
)
from legwork.operators.dedupe import (
    count_rows_per_key,
    count_rows_per_key_low_shuffle,
    dedupe_exact,
    first_per_key,
    preferred_per_key,
)
from legwork.operators.joins import (
    decode_codes,
    enrich_from_lookup,
    build_dimension_from_fact,
    add_reference_flags,
    join_role_playing_dimension,
)
from legwork.operators.sets import cross_join_summaries
from legwork.plans import tables
from legwork.plans.schema import (
    ACTIVE,
    AIRPORTS,
    CANCELLED,
    COPIES,
    DELAY_METRICS,
    DELAY_COLUMNS,
    LEG_KEY,
    PERFORMED,
    PROCESSED_AT,
    TIME_COLUMNS,
)
from legwork.plans.silver import TypedTables, with_delays
from legwork.session import bounded_tasks, run_concurrently
from legwork.sources.catalog import Table
from legwork.sources.frames import observe, create_literal_df
from legwork.sources.warehouse import Warehouse

# Line type codes for each flight scope.
SCOPES = {"Domestico": ("N", "C"), "Internacional": ("I", "G")}
UNCLASSIFIED_SCOPE = "Nao classificado"

# ICAO prefixes of Brazilian airports.
BRAZILIAN_PREFIX = "S[BDIJNSW]"

WEEKDAYS = ("domingo", "segunda", "terca", "quarta", "quinta", "sexta", "sabado")

# Fallback labels for codes missing from the reference data. The code is appended to the label.
UNREGISTERED_AIRPORT = "AEROPORTO FORA DO CADASTRO ANAC"
UNREGISTERED_CARRIER = "COMPANHIA NAO CADASTRADA"
UNCATALOGUED_CODE = "Codigo nao catalogado"

AIRPORT_KEY = "icao_aeroporto"

_OPERATION_COLUMNS = (
    "numero_voo",
    "codigo_di",
    "descricao_di",
    "codigo_tipo_linha",
    "descricao_tipo_linha",
    "escopo_voo",
)
_TIMING_COLUMNS = (
    "partida_prevista",
    "partida_prevista_data",
    "partida_prevista_hora",
    "hora_partida_prevista",
    "dia_semana",
    "mes_referencia",
    "partida_real",
    "chegada_prevista",
    "chegada_real",
    *DELAY_METRICS,
    "atraso_fora_de_faixa",
    "partida_pontual",
    "chegada_pontual",
    "situacao_voo",
)
FACT_COLUMNS = (
    "icao_empresa",
    "nome_companhia",
    "cadastro_companhia",
    *_OPERATION_COLUMNS,
    *AIRPORTS,
    "rota",
    *_TIMING_COLUMNS,
    "voo_cancelado",
    "voo_realizado",
)

# Output names of the dimension attributes for each airport role (origin and destination).
_AIRPORT_ROLES = {
    f"icao_{role}": {
        "nome_aeroporto": f"nome_aeroporto_{role}",
        "municipio_aeroporto": f"municipio_{role}",
        "uf_aeroporto": f"uf_{role}",
        "pais_aeroporto": f"pais_{role}",
    }
    for role in ("origem", "destino")
}
WIDE_COLUMNS = (
    "icao_empresa",
    "nome_companhia",
    *_OPERATION_COLUMNS,
    *[
        name
        for code, attributes in _AIRPORT_ROLES.items()
        for name in (code, *attributes.values())
    ],
    "rota_icao",
    "rota_municipios",
    *_TIMING_COLUMNS,
    "voo_realizado",
    "voo_cancelado",
)
# Wide table columns that depend on the registries, code lookup or threshold, by source column.
# All other columns are derived from these and the leg key.
WIDE_LABELS = {
    "icao_empresa": ("nome_companhia",),
    "codigo_di": ("descricao_di",),
    "codigo_tipo_linha": ("descricao_tipo_linha",),
    **{code: tuple(attributes.values()) for code, attributes in _AIRPORT_ROLES.items()},
    "atraso_partida_min": ("partida_pontual",),
    "atraso_chegada_min": ("chegada_pontual",),
}


class WideSources(NamedTuple):
    """Versions of the fact and dimension, encoded in the name of each wide table batch."""

    fact_edition: int
    fact_batches: int
    dimension_edition: int

    @classmethod
    def now(cls, warehouse: Warehouse) -> "WideSources":
        fact = tables.FLIGHT_FACT
        dimension = tables.AIRPORT_DIMENSION
        batch_count = len(warehouse.batches(fact))
        return cls(warehouse.edition(fact), batch_count, warehouse.edition(dimension))

    @classmethod
    def used(cls, warehouse: Warehouse) -> "WideSources | None":
        """Return the source versions the stored wide table was built from, if any."""
        batches = warehouse.batches(tables.WIDE_TABLE)
        return cls(*map(int, batches[-1].split(".")[1:])) if batches else None

    @property
    def batch(self) -> str:
        return ".".join(["from", *map(str, self)])


def select_leg_keys(raw: DataFrame) -> DataFrame:
    """Select the leg key columns from raw rows and parse the timestamps."""
    return try_parse_timestamps(raw.select(*LEG_KEY), TIME_COLUMNS)


def distinct_legs(raw: DataFrame) -> DataFrame:
    """Return the deduplicated leg keys from raw rows."""
    return dedupe_exact(select_leg_keys(raw), LEG_KEY)


def sort_partitions_by_route(legs: DataFrame) -> DataFrame:
    """Cluster each partition by route and flight so that labels added later compress well."""
    # Similar legs only need to be adjacent, and one integer sorts much faster than four strings.
    sort_key = lit(0).cast("bigint")
    for name in (*AIRPORTS, "icao_empresa", "numero_voo"):
        sort_key = shiftleft(sort_key, 16).bitwiseOR(xxhash64(name).bitwiseAND(0xFFFF))
    sorted_legs = legs.sortWithinPartitions(sort_key)
    # observe() stops the optimizer from eliminating a sort that only feeds a join.
    return sorted_legs.observe(f"ordered-{uuid.uuid4().hex}", count(lit(1)))


def add_punctuality_metrics(
    legs: DataFrame, threshold: int = ON_TIME_MINUTES
) -> DataFrame:
    """Add delays and on-time flags. Any out-of-range delay masks all three delay metrics."""
    departure_delay, arrival_delay = map(col, DELAY_COLUMNS)
    flagged = with_delays(legs).withColumn(
        "atraso_fora_de_faixa", out_of_range([departure_delay, arrival_delay])
    )
    return mask_metrics(flagged, "atraso_fora_de_faixa", DELAY_METRICS).withColumns(
        {
            "partida_pontual": on_time(departure_delay, threshold),
            "chegada_pontual": on_time(arrival_delay, threshold),
        }
    )


def calendar_attributes(departure: Column) -> dict[str, Column]:
    """Return the scheduled departure's date, time, hour, weekday and month (NULL if missing)."""
    return {
        "partida_prevista_data": departure.cast("date"),
        "partida_prevista_hora": clock_time(departure),
        "hora_partida_prevista": hour(departure),
        "dia_semana": weekday_name(departure, WEEKDAYS),
        "mes_referencia": month_start(departure),
    }


def status_flags(status: Column) -> dict[str, Column]:
    """Return cancelled and performed flags: both false for other statuses, both NULL for NULL."""
    return {"voo_cancelado": status == CANCELLED, "voo_realizado": status == PERFORMED}


def apply_business_rules(
    legs: DataFrame, threshold: int = ON_TIME_MINUTES
) -> DataFrame:
    """Add all fact columns that can be derived from the leg key alone."""
    return add_punctuality_metrics(legs, threshold).withColumns(
        {
            "escopo_voo": classify_codes(
                col("codigo_tipo_linha"), SCOPES, UNCLASSIFIED_SCOPE
            ),
            "rota": route_label(*AIRPORTS),
            **calendar_attributes(col("partida_prevista")),
            **status_flags(col("situacao_voo")),
        }
    )


def build_leg_metrics(raw: DataFrame, threshold: int = ON_TIME_MINUTES) -> DataFrame:
    """Build fact rows directly from raw rows, without joining reference data."""
    return apply_business_rules(distinct_legs(raw), threshold)


def add_carrier_names(rows: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add the carrier name and source registry, preferring an active entry among duplicates."""
    attributes = {
        "razao_social": "nome_companhia",
        "origem_cadastro": "cadastro_companhia",
    }
    entries = carriers.select("icao", "situacao", *attributes)
    lookup = preferred_per_key(
        entries, "icao", col("situacao") == ACTIVE, list(attributes)
    )
    return enrich_from_lookup(
        rows, lookup, ("icao_empresa", "icao"), attributes
    ).withColumn(
        "nome_companhia",
        fallback_label("nome_companhia", "icao_empresa", UNREGISTERED_CARRIER),
    )


def add_operation_descriptions(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Add descriptions for the leg type (DI) and line type codes."""
    columns = {"codigo_di": "descricao_di", "codigo_tipo_linha": "descricao_tipo_linha"}
    lookup = codes.select("dominio", "codigo", "descricao")
    return decode_codes(rows, lookup, columns, UNCATALOGUED_CODE)


def add_airport_attributes(
    rows: DataFrame, airports: DataFrame, code: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Add airport attributes for the `code` column. `aliases` maps attributes to output names.

    Values come directly from the registry, so reports need not build the dimension first.
    """
    registry = _dedupe_airports(airports)
    lookup_columns = {name: name for name in registry.columns if name != "icao"}
    attributes = _airport_attributes(col(code))
    return enrich_from_lookup(rows, registry, (code, "icao"), lookup_columns).select(
        *rows.columns,
        *[
            when(is_filled(code), attributes[old]).alias(new)
            for old, new in aliases.items()
        ],
    )


def add_route_attributes(rows: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the wide table's airport and route columns directly from the registry."""
    for code, aliases in _AIRPORT_ROLES.items():
        rows = add_airport_attributes(rows, airports, code, aliases)
    return _add_route_labels(rows)


def airport_dimension(
    flights: DataFrame, airports: DataFrame, code_columns: Sequence[str] = AIRPORTS
) -> DataFrame:
    """Build one row per airport code in `code_columns`, including unregistered airports."""
    dimension = build_dimension_from_fact(
        flights, code_columns, _dedupe_airports(airports), "icao"
    )
    attributes = {AIRPORT_KEY: col("icao"), **_airport_attributes(col("icao"))}
    return dimension.select(*[expr.alias(name) for name, expr in attributes.items()])


def fact_rows(
    legs: DataFrame,
    carriers: DataFrame,
    codes: DataFrame,
    threshold: int = ON_TIME_MINUTES,
) -> DataFrame:
    """Derive the fact's columns for legs that are already distinct; their other columns follow."""
    enriched = apply_business_rules(legs, threshold)
    extra_columns = [name for name in legs.columns if name not in LEG_KEY]
    return add_operation_descriptions(
        add_carrier_names(enriched, carriers), codes
    ).select(*FACT_COLUMNS, *extra_columns)


def flight_fact(
    flights: DataFrame,
    carriers: DataFrame,
    codes: DataFrame,
    threshold: int = ON_TIME_MINUTES,
) -> DataFrame:
    """Build one fact row per distinct typed leg, with its source row count in `_copias`."""
    legs = sort_partitions_by_route(
        count_rows_per_key_low_shuffle(flights, LEG_KEY, COPIES)
    )
    return fact_rows(legs, carriers, codes, threshold)


def flight_wide_table(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Denormalize the timestamped fact with both airports so that queries need no joins."""
    joined = join_role_playing_dimension(fact, dimension, AIRPORT_KEY, _AIRPORT_ROLES)
    return _add_route_labels(joined).select(*WIDE_COLUMNS, PROCESSED_AT)


def publish_dimension(
    warehouse: Warehouse, flights: DataFrame, airports: DataFrame
) -> None:
    """Run a full refresh of the airport dimension."""
    dimension = with_audit_timestamp(airport_dimension(flights, airports), PROCESSED_AT)
    sources = [tables.SILVER_FLIGHTS, tables.SILVER_AIRPORTS]
    warehouse.full_refresh(tables.AIRPORT_DIMENSION, dimension, sources)


def publish_fact(
    warehouse: Warehouse,
    flights: DataFrame,
    carriers: DataFrame,
    codes: DataFrame,
    threshold: int = ON_TIME_MINUTES,
) -> None:
    """Replace the fact after validating that its row count equals input rows minus duplicates."""
    fact, observation = observe(
        flight_fact(flights, carriers, codes, threshold),
        duplicates=F.sum(col(COPIES) - 1),
    )
    timestamped = with_audit_timestamp(fact.drop(COPIES), PROCESSED_AT)
    input_count = flights.count()
    with bounded_tasks(flights.sparkSession, input_count):
        staged = warehouse.write(tables.FLIGHT_FACT, timestamped)
    staged.expect_rows(input_count - (observation.get["duplicates"] or 0))
    sources = [tables.SILVER_FLIGHTS, tables.SILVER_CARRIERS, tables.SILVER_CODES]
    warehouse.replace(staged, sources)


def publish_wide_table(
    warehouse: Warehouse, months: Collection[str] | None = None
) -> None:
    """Rebuild the wide table, or the given month partitions, from the stored fact and dimension.

    The write is published only if the resulting table's row count matches the fact's.
    """
    table = tables.WIDE_TABLE
    sources = [tables.FLIGHT_FACT, tables.AIRPORT_DIMENSION]
    batch = WideSources.now(warehouse).batch
    fact = warehouse.read(tables.FLIGHT_FACT, partitions=months)
    rows = flight_wide_table(fact, warehouse.read(tables.AIRPORT_DIMENSION))

    def count_expected_rows() -> int:
        if months is None:
            return fact.count()
        unchanged = warehouse.read(
            table, partitions=warehouse.partitions(table) - set(months)
        )
        return warehouse.read(tables.FLIGHT_FACT).count() - unchanged.count()

    write = partial(warehouse.write, table, rows)
    staged, expected_count = run_concurrently(
        warehouse.spark, [write, count_expected_rows]
    )
    if months is None:
        warehouse.replace(staged.expect_rows(expected_count), sources, batch)
    else:
        warehouse.append(
            staged.expect_rows(expected_count), sources, batch, rewriting=months
        )


def star_schema_steps(
    warehouse: Warehouse, typed: TypedTables, threshold: int = ON_TIME_MINUTES
) -> dict[Table, Callable[[], None]]:
    """Return the dimension and fact build steps, which can run independently."""
    return {
        tables.AIRPORT_DIMENSION: partial(
            publish_dimension, warehouse, typed.flights, typed.airports
        ),
        tables.FLIGHT_FACT: partial(
            publish_fact,
            warehouse,
            typed.flights,
            typed.carriers,
            typed.codes,
            threshold,
        ),
    }


def build_gold(
    warehouse: Warehouse, typed: TypedTables, threshold: int = ON_TIME_MINUTES
) -> DataFrame:
    """Rebuild the dimension and fact, then the wide table, and return the stored wide table."""
    run_concurrently(
        warehouse.spark, star_schema_steps(warehouse, typed, threshold).values()
    )
    publish_wide_table(warehouse)
    return warehouse.read(tables.WIDE_TABLE)


def reconcile_grain(warehouse: Warehouse) -> DataFrame:
    """Return one row of stored table counts for verifying that gold dropped only duplicates.

    `fact_rows` and `wide_rows` must equal `silver_rows` minus `duplicate_rows`, and `orphan_legs`
    must be 0.
    """
    flights = warehouse.read(tables.SILVER_FLIGHTS)
    dimension, fact, wide = map(warehouse.read, tables.GOLD_TABLES)
    flags = {f"{code}_found": (code, dimension) for code in AIRPORTS}
    has_origin, has_destination = map(is_filled, AIRPORTS)
    origin_found, destination_found = map(col, flags)
    row_count = count("*")
    total_copies = coalesce(F.sum(COPIES), lit(0))
    silver_summary = count_rows_per_key(flights, LEG_KEY, COPIES).agg(
        total_copies.alias("silver_rows"),
        (total_copies - row_count).alias("duplicate_rows"),
    )
    with bounded_tasks(warehouse.spark, flights.count()):
        silver_counts = silver_summary.first()
    summaries = [
        create_literal_df(warehouse.spark, [silver_counts], silver_summary.schema),
        fact.agg(row_count.alias("fact_rows")),
        wide.agg(row_count.alias("wide_rows")),
        dimension.agg(
            row_count.alias("dimension_rows"),
            count_if(~col("no_cadastro_anac")).alias("unregistered_airports"),
        ),
        add_reference_flags(fact.select(*AIRPORTS), flags, AIRPORT_KEY).agg(
            count_if(
                has_origin & ~origin_found | has_destination & ~destination_found
            ).alias("orphan_legs"),
            count_if(~(has_origin & has_destination)).alias("keyless_legs"),
        ),
    ]
    return cross_join_summaries(summaries)


def _dedupe_airports(airports: DataFrame) -> DataFrame:
    """Keep the first registry row per ICAO code, ordered by name, municipality and state."""
    attributes = ["nome", "municipio", "uf_nome"]
    deduped = first_per_key(airports.select("icao", *attributes), "icao", attributes)
    return deduped.withColumn("registered", lit(True))


def _airport_attributes(code: Column) -> dict[str, Column]:
    """Return dimension attribute expressions for rows left-joined with `_dedupe_airports`."""
    return {
        "nome_aeroporto": fallback_label("nome", code, UNREGISTERED_AIRPORT),
        "municipio_aeroporto": col("municipio"),
        "uf_aeroporto": col("uf_nome"),
        "pais_aeroporto": classify_prefix(code, BRAZILIAN_PREFIX, "Brasil", "Exterior"),
        "no_cadastro_anac": isnotnull("registered"),
    }


def _add_route_labels(rows: DataFrame) -> DataFrame:
    cities = [
        coalesce(aliases["municipio_aeroporto"], code)
        for code, aliases in _AIRPORT_ROLES.items()
    ]
    return rows.withColumns(
        {"rota_icao": route_label(*AIRPORTS), "rota_municipios": route_label(*cities)}
    )
