"""Streaming sources backed by folders and stored tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from legwork.sources import folders

_MIN_ROW_GROUP_SIZE = 20_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they land in a folder."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def stream_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the `path` of each source file that lands under a folder, without reading its content.

    Files must land atomically. A multipart file is emitted once, as its folder path, in the
    micro-batch that picks up its first part.
    """
    reader = (
        _create_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return (
        reader.load(folder, recursiveFileLookup=True)
        .filter(~col("path").rlike("/file_name=[^/]+/part=(?!0/)"))
        .select(
            regexp_replace("path", "(/file_name=[^/]+)/part=0/.*", "$1").alias("path")
        )
    )


def replay_as_stream(df: DataFrame, landing_folder: str, batches: int) -> DataFrame:
    """Replay `df` as a stream of approximately `batches` micro-batches, for a backfill.

    The data is copied to `landing_folder` only once, so a restarted stream sees the same files.
    """
    spark = df.sparkSession
    folders.write_folder_if_absent(
        spark, landing_folder, lambda folder: _write_split_files(df, folder, batches)
    )
    return stream_parquet(
        spark,
        landing_folder,
        df.schema,
        compute_files_per_batch(spark, landing_folder, "*.parquet", batches),
    )


def compute_files_per_batch(
    spark: SparkSession, folder: str, pattern: str, batches: int
) -> int:
    """Return the batch size that spreads currently matching files over about `batches` batches."""
    return max(round(folders.count_matching_paths(spark, folder, pattern) / batches), 1)


def _write_split_files(df: DataFrame, folder: str, min_files: int) -> None:
    """Write at least `min_files` files, each with enough row groups to be read by all cores."""
    rows_per_file = math.ceil(df.count() / min_files)
    rows_per_group = rows_per_file // df.sparkSession.sparkContext.defaultParallelism
    write_options = {
        "maxRecordsPerFile": rows_per_file,
        "parquet.block.row.count.limit": max(rows_per_group, _MIN_ROW_GROUP_SIZE),
    }
    df.write.options(**write_options).parquet(folder)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files modified more than a week before the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
