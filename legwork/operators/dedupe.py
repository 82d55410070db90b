"""Deduplication of identical rows and of rows that share a key.

These operators use aggregations rather than ranking windows. With map-side partial aggregation, a
heavily skewed key sends only one row per task through the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from legwork.operators.columns import filter_nonblank_keys

# Maximum size of the duplicate-key bitmap, in 64-bit words (2 MB).
_BITMAP_WORDS = 2**18


def distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-blank values of a key, which can be joined without fan-out."""
    return filter_nonblank_keys(rows.select(key), key).distinct()


def count_rows_per_key(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return the row count of each key combination in the column `name`. NULLs compare equal."""
    return rows.groupBy(*keys).agg(count("*").alias(name))


def count_rows_per_key_low_shuffle(
    rows: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Like `count_rows_per_key`, but rows known to be unique keep their partition and order.

    A first pass shuffles only key hashes to find the duplicated ones. Rows that may have such a
    hash are counted by their full key, so a collision costs time but never drops a row. With a
    million duplicate keys, about 6% of the unique rows are false positives and are shuffled too.

    `rows` is scanned three times and must be deterministic.
    """
    rows = rows.select(*keys)
    key_hash = xxhash64(*keys)
    hash_counts = count_rows_per_key(
        rows.select(key_hash.alias("_hash")), ["_hash"], name
    )
    maybe_duplicate = _might_contain(
        key_hash, hash_counts.filter(col(name) > 1).select("_hash")
    )
    unique_df = rows.filter(~maybe_duplicate).withColumn(name, lit(1).cast("bigint"))
    return unique_df.unionByName(
        count_rows_per_key(rows.filter(maybe_duplicate), keys, name)
    )


def dedupe_exact(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = ()
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order` (ascending, NULLs first).

    NULL keys compare equal. The remaining columns break ties, so the result is deterministic.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    if not value_cols:
        return rows.distinct()
    candidate = struct(struct(*order).alias("_order"), *value_cols)
    deduped_df = rows.groupBy(*keys).agg(F.min(candidate).alias("_survivor"))
    return deduped_df.select(
        *[f"_survivor.{c}" if c in value_cols else c for c in rows.columns]
    )


def first_per_key(
    rows: DataFrame, key: str, order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row by ascending `order` for each non-blank key."""
    return dedupe_exact(filter_nonblank_keys(rows, key), [key], order)


def preferred_per_key(
    rows: DataFrame, key: str, is_preferred: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Return one row per non-blank key, ranking `is_preferred` rows first, then by `order`."""
    return first_per_key(rows, key, [~is_preferred.eqNullSafe(True), *order])


def _might_contain(key_hash: Column, hashes: DataFrame) -> Column:
    """Test membership in `hashes._hash` using a bounded bitmap. False positives are possible."""

    def word_index(value: Column) -> Column:
        return pmod(shiftright(value, 6), lit(_BITMAP_WORDS)).cast("int")

    def bit_mask(value: Column) -> Column:
        bit_index = value.bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_index)

    def left_pad_with_zeros(entry: Column, index: Column) -> Column:
        previous_word = coalesce(get("_words", index - 1)["word"], lit(-1))
        padding = array_repeat(lit(0).cast("bigint"), entry["word"] - previous_word - 1)
        return concat(padding, array(entry["bits"]))

    member_hash = col("_hash")
    bitmap = (
        hashes.groupBy(word_index(member_hash).alias("word"))
        .agg(bit_or(bit_mask(member_hash)).alias("bits"))
        .agg(sort_array(collect_list(struct("word", "bits"))).alias("_words"))
        .select(flatten(transform("_words", left_pad_with_zeros)))
    )
    bits = coalesce(get(bitmap.scalar(), word_index(key_hash)), lit(0))
    return bits.bitwiseAND(bit_mask(key_hash)) != 0
