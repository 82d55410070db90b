"""DataFrame helpers for the LLM operators: row-wise transforms, id joins and block-wise search."""

import json
import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    from_json,
    get,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    transform,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from legwork.llm.arrays import slice_by_weight
from legwork.sources.folders import scratch_folder
from legwork.sources.frames import materialize

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are many times larger than the input text, so tasks process small slices.
SLICE_BYTES = 1 << 19
# About 100 MB as a hash table.
BROADCAST_IDS = 2_000_000


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already configures a limit."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 1 << 23)


def text_or_empty(name: str = "text") -> Column:
    """Return the column with NULL replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(name), lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once for all references, even those in lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def select_texts_with_ids(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a NULL id since they cannot be reported on."""
    return docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")


def slice_text_batches(batches: Batches, limit: int = SLICE_BYTES) -> Batches:
    """Split batches at row boundaries into slices with about `limit` bytes of `text` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(sizes, limit):
            yield batch[row_slice]


def with_computed_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    start: Callable[[], Callable[..., Sequence[pa.Array]]],
    schema: str,
    weight: Column | None = None,
    drop: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of `schema` to `rows`, replacing any of the same name, without a shuffle.

    `start` is a factory called once per task. It returns a function that takes slices of `inputs`
    as Arrow arrays and returns the new columns. Each slice has a total `weight` of about
    `slice_bytes`; `weight` defaults to the byte length of the first input. Columns in `drop` are
    omitted from the output.
    """
    set_default_batch_size(rows.sparkSession)
    new_fields = StructType.fromDDL(schema).fields
    excluded_names = {
        name.lower() for name in [*drop, *(field.name for field in new_fields)]
    }
    keep_indices = [
        i for i, name in enumerate(rows.columns) if name.lower() not in excluded_names
    ]
    fields = [*(rows.schema[i] for i in keep_indices), *new_fields]
    weight = octet_length(inputs[0]) if weight is None else weight
    # Use positional names so that the caller's column names cannot collide or need quoting.
    input_df = rows.select("*", greatest(weight, lit(1)), *inputs)
    input_df = input_df.toDF(*(f"c{i}" for i in range(len(input_df.columns))))
    input_df = input_df.select(
        *(f"c{i}" for i in keep_indices), *input_df.columns[len(rows.columns) :]
    )
    output_schema = StructType(
        [StructField(f"r{i}", f.dataType) for i, f in enumerate(fields)]
    )

    def process_partition(batches: Batches) -> Batches:
        compute = start()
        for batch in batches:
            for row_slice in slice_by_weight(
                batch[len(keep_indices)].to_numpy(), slice_bytes
            ):
                columns = batch[row_slice].columns
                results = compute(*columns[len(keep_indices) + 1 :])
                yield pa.record_batch(
                    [*columns[: len(keep_indices)], *results], output_schema.names
                )

    return input_df.mapInArrow(process_partition, output_schema).toDF(
        *(field.name for field in fields)
    )


def prepare_ids_for_join(ids: DataFrame) -> DataFrame:
    """Materialize and count a table of one or two id columns for a join with a much wider table.

    Tables of up to `BROADCAST_IDS` rows are broadcast to avoid shuffling the wide table. Larger
    ones use a regular join.
    """
    materialized = materialize(ids)
    return (
        broadcast(materialized.rows)
        if materialized.count <= BROADCAST_IDS
        else materialized.rows
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Keep (`semi`) or drop (`anti`) the documents whose `doc_id` is in `ids`."""
    ids_df = prepare_ids_for_join(ids.select("doc_id"))
    return docs.join(ids_df, docs["doc_id"] == ids_df["doc_id"], how)


def search_in_blocks(
    rows: DataFrame,
    queries: DataFrame,
    query_bytes: Column,
    block_bytes: int,
    search: Callable[[Batches, pa.Table], Batches],
    schema: str,
) -> DataFrame:
    """Run `search` over every partition of `rows` for each block of the distinct `queries`.

    Queries are sized by `query_bytes` and hash-partitioned into blocks of about `block_bytes`. Each
    block is broadcast in turn and its results are written to Parquet, so `rows` is never shuffled.
    """
    spark = rows.sparkSession
    distinct_queries = materialize(queries.distinct(), bytes=F.sum(query_bytes))
    n_blocks = max(math.ceil((distinct_queries.metrics["bytes"] or 0) / block_bytes), 1)
    query_block = pmod(xxhash64(*queries.columns), lit(n_blocks))
    output_dir = scratch_folder(spark, "search")
    for block in range(n_blocks):
        queries_bc = spark.sparkContext.broadcast(
            distinct_queries.rows.filter(query_block == block).toArrow()
        )
        results_df = rows.mapInArrow(
            lambda batches, bc=queries_bc: search(batches, bc.value), schema
        )
        results_df.write.parquet(f"{output_dir}/block-{block}")
        queries_bc.destroy()
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(output_dir)
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of constant rows backed by a single SQL literal."""
    row_schema = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_schema.names, row, strict=True)) for row in rows]
    )
    parsed = from_json(lit(rows_json), ArrayType(row_schema))
    return spark.range(1, numPartitions=1).select(inline(parsed))


def literal_lookup(values: Mapping[str, Any], kind: str) -> Callable[[Column], Column]:
    """Return a function that maps a string column to a constant of type `kind`, or NULL if absent.

    Spark map lookups are linear scans, so the keys are hash-bucketed into many small maps.
    """
    buckets = [{} for _ in range(len(values) + 1)]
    for key, value in values.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    lookup_table = from_json(lit(json.dumps(buckets)), f"array<map<string, {kind}>>")

    def look_up(key: Column) -> Column:
        bucket = (crc32(key.cast("binary")) % len(buckets)).cast("int")
        return try_element_at(get(lookup_table, bucket), key)

    return look_up
