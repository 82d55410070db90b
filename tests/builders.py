"""Builders for small test datasets and files. All codes, names and flights are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from legwork.plans.bronze import FLIGHT_FILE_FORMAT
from legwork.plans.schema import SOURCE_COLUMNS
from legwork.sources.datasets import SCHEMAS
from legwork.sources.frames import create_literal_df

INGESTED_AT = datetime(2026, 2, 1, 6)
BANNER = "\N{BYTE ORDER MARK}Atualizado em: 2026-02-01"
FLIGHT_HEADER = ";".join(FLIGHT_FILE_FORMAT.headers)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_leg(at="2026-01-05 10:00:00", minutes=60, dep=0, arr=0, **overrides) -> dict:
    """Build a valid raw leg lasting `minutes`, with delays `dep` and `arr` (None for a missing time)."""
    scheduled_departure = datetime.fromisoformat(at)

    def format_time(*offsets):
        return (
            "null"
            if None in offsets
            else str(scheduled_departure + timedelta(minutes=sum(offsets)))
        )

    return {
        "icao_empresa": "AAA",
        "numero_voo": "0001",
        "codigo_di": "0",
        "codigo_tipo_linha": "N",
        "icao_origem": "SBAA",
        "icao_destino": "SBBB",
        "partida_prevista": format_time(0),
        "partida_real": format_time(dep),
        "chegada_prevista": format_time(minutes),
        "chegada_real": format_time(minutes, arr),
        "situacao_voo": "REALIZADO",
        "codigo_justificativa": "N/A",
        "_arquivo_origem": "january.csv",
        "_ingerido_em": INGESTED_AT,
        **overrides,
    }


def make_airport(
    icao, name="Campo", municipio="Vila", uf="Estado", **overrides
) -> dict:
    fields = {"icao": icao, "nome": name, "municipio": municipio, "uf": uf}
    return {**fields, "_ingerido_em": INGESTED_AT, **overrides}


def make_carrier(icao, legal_name="Aérea", status="ATIVA") -> dict:
    fields = {"icao": icao, "razao_social": legal_name, "situacao": status}
    return {**fields, "_arquivo_origem": "carriers.csv", "_ingerido_em": INGESTED_AT}


def csv_line(row: dict) -> str:
    return ";".join(row[name] or "" for name in SOURCE_COLUMNS)


def write_file(
    path: Path, *lines: str, encoding: str = "utf-8", line_end: str = "\n"
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode(encoding))
    return str(path)


def write_flight_file(path: Path, *legs: dict) -> str:
    return write_file(path, BANNER, FLIGHT_HEADER, *map(csv_line, legs))


def make_arrow_table(dataset: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input dataset's schema; omitted columns are NULL."""
    columns = [column.split() for column in SCHEMAS[dataset].split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_df(spark: SparkSession, dataset: str, rows: list[dict]) -> DataFrame:
    values = [row.values() for row in make_arrow_table(dataset, rows).to_pylist()]
    return create_literal_df(spark, values, SCHEMAS[dataset])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet; unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for dataset in SCHEMAS:
        pq.write_table(
            make_arrow_table(dataset, tables.get(dataset, [])),
            data_dir / f"{dataset}.parquet",
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with NULLs first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
