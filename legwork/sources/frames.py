"""Helpers for intermediate and literal DataFrames."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from legwork.sources.folders import scratch_folder


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame, with the row count and metrics collected while writing it."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]


def materialize(rows: DataFrame, **metrics: Column) -> MaterializedResult:
    """Materialize `rows` in the shared folder, computing aggregate `metrics` in the same pass.

    This truncates the lineage and tolerates executor loss. Unlike `checkpoint()`, it also provides
    accurate size statistics, which Spark uses to choose between broadcast and shuffle joins.
    """
    spark = rows.sparkSession
    folder = f"{scratch_folder(spark, 'step')}/rows"
    observed_df, observation = observe(rows, **metrics)
    observed_df.write.parquet(folder)
    metric_values = dict(observation.get)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    return MaterializedResult(materialized_df, metric_values.pop("rows"), metric_values)


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects a `rows` count and `metrics` during the next action."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, F.count(lit(1)).alias("rows"), *metric_cols),
        observation,
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows and an explicit schema.

    The rows are embedded in the query plan via Arrow, so reading them needs no Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def register_temp_view(rows: DataFrame, name: str) -> DataFrame:
    """Register `rows` as a session-scoped temporary view, without publishing or persisting it."""
    rows.createOrReplaceTempView(name)
    return rows
