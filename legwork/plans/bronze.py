"""Bronze layer: ingest source files into one all-string table per source, keeping every row."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from legwork.operators.columns import with_audit_timestamp
from legwork.operators.profiling import rows_per_file
from legwork.plans import tables
from legwork.plans.schema import SOURCE_FILE, INGESTED_AT
from legwork.session import run_concurrently
from legwork.sources import folders
from legwork.sources.catalog import Table, log_layer_tables
from legwork.sources.datasets import SCHEMAS
from legwork.sources.delimited import (
    FileFormat,
    ParsedFiles,
    read_csv_with_preamble,
    parse_lines,
    read_lines,
)
from legwork.sources.frames import create_literal_df
from legwork.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Maps the aviation authority's CSV headers to bronze column names.
FLIGHT_FILE_FORMAT = FileFormat(
    {
        "ICAO Empresa Aérea": "icao_empresa",
        "Número Voo": "numero_voo",
        "Código Autorização (DI)": "codigo_di",
        "Código Tipo Linha": "codigo_tipo_linha",
        "ICAO Aeródromo Origem": "icao_origem",
        "ICAO Aeródromo Destino": "icao_destino",
        "Partida Prevista": "partida_prevista",
        "Partida Real": "partida_real",
        "Chegada Prevista": "chegada_prevista",
        "Chegada Real": "chegada_real",
        "Situação Voo": "situacao_voo",
        "Código Justificativa": "codigo_justificativa",
    }
)

AIRPORT_FILE_FORMAT = FileFormat(
    {
        "Código OACI": "icao",
        "CIAD": "ciad",
        "Nome": "nome",
        "Município": "municipio",
        "UF": "uf",
        "Município Servido": "municipio_servido",
        "UF Servido": "uf_servido",
        "Latitude": "latitude",
        "Longitude": "longitude",
        "Altitude": "altitude",
        "Situação": "situacao",
    },
    encoding="ISO-8859-1",
    # Disable quoting: this file uses the double quote as the arcsecond symbol.
    quote="",
)

CARRIER_FILE_FORMAT = FileFormat(
    {
        "ICAO": "icao",
        "Estrangeira": "sigla_iata",
        "Razao": "razao_social",
        "Servico": "servico",
        "Cidade": "cidade",
        "UF": "uf",
        "Ativa": "situacao",
    },
    escape="\\",
)

# Operation code descriptions, hardcoded because the authority does not publish them as a file.
OFFICIAL_CODES = (
    ("codigo_di", "0", "Etapa Regular"),
    ("codigo_di", "2", "Etapa Extra"),
    ("codigo_di", "3", "Etapa de Retorno"),
    ("codigo_di", "4", "Inclusão de Etapa"),
    ("codigo_di", "6", "Etapa Não Remunerada Sem Transporte de Objetos"),
    ("codigo_di", "7", "Etapa de Voo de Fretamento"),
    ("codigo_di", "9", "Etapa de Voo Charter"),
    ("codigo_di", "D", "Etapa de Voo Duplicada"),
    ("codigo_di", "E", "Etapa Não Remunerada Com Transporte de Objetos"),
    ("codigo_tipo_linha", "N", "Doméstica Mista"),
    ("codigo_tipo_linha", "C", "Doméstica Cargueira"),
    ("codigo_tipo_linha", "I", "Internacional Mista"),
    ("codigo_tipo_linha", "G", "Internacional Cargueira"),
)

_MAX_LOGGED_REJECTIONS = 20


@dataclass(frozen=True)
class Registry:
    """A registry source file and its target bronze table."""

    file_name: str
    file_format: FileFormat
    table: Table
    keeps_file_name: bool = True

    def raw_rows(self, parsed: ParsedFiles) -> DataFrame:
        df = with_provenance(parsed)
        return df if self.keeps_file_name else df.drop(SOURCE_FILE)


AIRPORT_REGISTRY = Registry(
    "aerodromos.csv", AIRPORT_FILE_FORMAT, tables.BRONZE_AIRPORTS, keeps_file_name=False
)
CARRIER_REGISTRIES = (
    Registry(
        "empresas_nacionais.csv", CARRIER_FILE_FORMAT, tables.BRONZE_NATIONAL_CARRIERS
    ),
    Registry(
        "empresas_estrangeiras.csv", CARRIER_FILE_FORMAT, tables.BRONZE_FOREIGN_CARRIERS
    ),
)
REGISTRIES = (AIRPORT_REGISTRY, *CARRIER_REGISTRIES)


@dataclass(frozen=True)
class RawTables:
    """DataFrames for the bronze tables."""

    flights: DataFrame
    airports: DataFrame
    national_carriers: DataFrame
    foreign_carriers: DataFrame
    codes: DataFrame

    @classmethod
    def read(cls, warehouse: Warehouse) -> "RawTables":
        return cls(*map(warehouse.read, tables.BRONZE_TABLES))

    def publish(self, warehouse: Warehouse) -> None:
        """Overwrite the bronze tables with these externally loaded DataFrames."""
        table_dfs = zip(tables.BRONZE_TABLES, vars(self).values(), strict=True)
        run_concurrently(
            warehouse.spark,
            [partial(warehouse.full_refresh, *pair) for pair in table_dfs],
        )


def registries_with_file_names(
    file_names: Sequence[str] | None,
) -> tuple[Registry, ...]:
    """Return the registries, overriding their file names if `file_names` is given.

    The order is airports, national carriers, foreign carriers.
    """
    if file_names is None:
        return REGISTRIES
    registry_files = zip(REGISTRIES, file_names, strict=True)
    return tuple(replace(registry, file_name=name) for registry, name in registry_files)


def build_default_codes(spark: SparkSession) -> DataFrame:
    """Build the operation code lookup used when the caller does not provide one."""
    return create_literal_df(spark, OFFICIAL_CODES, SCHEMAS["operation_codes"])


def with_provenance(parsed: ParsedFiles) -> DataFrame:
    """Return the parsed rows with source file and ingestion timestamp columns."""
    return with_audit_timestamp(
        parsed.rows.withColumnRenamed("file_name", SOURCE_FILE), INGESTED_AT
    )


def require_folder(spark: SparkSession, folder: str) -> None:
    """Raise if the folder does not exist, so a mistyped path is not treated as an empty folder."""
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"There is no registry folder {folder}.")


def read_registry_lines(
    spark: SparkSession, folder: str, registry: Registry
) -> DataFrame:
    """Read a registry file as numbered lines. A missing file yields a single empty line."""
    require_folder(spark, folder)
    for name in (registry.file_name, f"file_name={registry.file_name}"):
        if folders.exists(spark, path := f"{folder}/{name}"):
            return read_lines(
                spark, folders.escape_glob(path), registry.file_format.encoding
            )
    schema = "file_path string, line_no bigint, line_text string"
    return create_literal_df(spark, [(quote(registry.file_name), 1, "")], schema)


def scan_registry(spark: SparkSession, folder: str, registry: Registry) -> ParsedFiles:
    """Parse a registry file. A missing file is rejected with all headers reported as missing."""
    lines_df = read_registry_lines(spark, folder, registry)
    return parse_lines(lines_df, lines_df, registry.file_format)


def load_flights(warehouse: Warehouse, path: str) -> None:
    """Overwrite the bronze flights table from the files at `path` and record per-file results.

    Audit tables are written first, so a run that finds the flights published can rely on them.
    """
    table = tables.BRONZE_FLIGHTS
    parsed = read_csv_with_preamble(warehouse.spark, path, FLIGHT_FILE_FORMAT)
    write_step = partial(warehouse.write, table, with_provenance(parsed))
    report_step = partial(report_refused, warehouse, table, parsed)
    staged, _ = run_concurrently(warehouse.spark, [write_step, report_step])
    file_counts_df = rows_per_file(
        warehouse.read_draft(staged), SOURCE_FILE, INGESTED_AT
    )
    warehouse.full_refresh(tables.LOADED_FILES, file_counts_df, [table])
    warehouse.replace(staged)


def load_registry(warehouse: Warehouse, folder: str, registry: Registry) -> None:
    """Overwrite one registry's table from its file in `folder`, leaving the others unchanged."""
    parsed = scan_registry(warehouse.spark, folder, registry)
    report_refused(warehouse, registry.table, parsed)
    warehouse.full_refresh(registry.table, registry.raw_rows(parsed))


def load_codes(warehouse: Warehouse, codes: DataFrame) -> None:
    """Overwrite the code lookup. Fails on duplicate codes, which would fan out joins to legs."""
    string_cols = [
        col(name).cast("string") for name in ("dominio", "codigo", "descricao")
    ]
    staged = warehouse.write(tables.BRONZE_CODES, codes.select(*string_cols))
    warehouse.replace(
        staged.expect_rows(codes.select(*string_cols[:2]).distinct().count())
    )


def registry_load_steps(
    warehouse: Warehouse,
    folder: str,
    codes: DataFrame,
    registries: Sequence[Registry] = REGISTRIES,
) -> dict[Table, Callable[[], None]]:
    """Return independent load steps for the registry files and the code lookup, keyed by table."""
    require_folder(warehouse.spark, folder)
    steps = {
        reg.table: partial(load_registry, warehouse, folder, reg) for reg in registries
    }
    return {**steps, tables.BRONZE_CODES: partial(load_codes, warehouse, codes)}


def load_registries(
    warehouse: Warehouse,
    folder: str,
    codes: DataFrame,
    registries: Sequence[Registry] = REGISTRIES,
) -> None:
    """Overwrite all four reference tables: the three registries and the code lookup."""
    run_concurrently(
        warehouse.spark,
        registry_load_steps(warehouse, folder, codes, registries).values(),
    )
    log_layer_tables(warehouse.spark, "bronze")


def report_refused(
    warehouse: Warehouse, table: Table, parsed: ParsedFiles, batch: str | None = None
) -> None:
    """Record every rejected file with its missing headers; log up to `_MAX_LOGGED_REJECTIONS`."""
    if not parsed.refused_count:
        return
    rejected_df = with_audit_timestamp(
        parsed.refused.withColumn("table", lit(str(table))), "refused_at"
    )
    warehouse.append(warehouse.write(tables.REJECTED_FILES, rejected_df), batch=batch)
    for file_name, missing_headers in parsed.refused.take(_MAX_LOGGED_REJECTIONS):
        logger.warning(
            "%s: refused %s, which lacks %s", table, file_name, missing_headers
        )
