"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from legwork.sources.datasets import dataset_path


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a corpus table, optionally selecting only `columns`.

    `name` is one of `documents`, `labels`, `benchmark`, `conversations` or `embeddings`.
    """
    return spark.read.parquet(dataset_path(data_dir, name)).select(*columns or "*")


def held_out() -> Column:
    """Return whether a document is in the third held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())
