"""Joins between a large table and a smaller lookup or dimension table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from legwork.functions.text import fallback_label
from legwork.operators.columns import rename_checked
from legwork.operators.dedupe import distinct_keys
from legwork.operators.sets import distinct_keys_across_columns

# Maximum size of the `split_by_ids` bitmap, in 64-bit words.
_BITMAP_WORDS = 2**18


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join (inner, left, semi or anti) to a lookup table, tolerating key skew in `df`.

    No broadcast is forced: Spark chooses one if the lookup is within the session's threshold.
    Otherwise both sides are shuffled, and adaptive query execution (AQE) splits skewed partitions.
    """
    # AQE only handles skew when both sides are shuffled. A lookup just grouped by the join key
    # would skip its shuffle, so coalesce it first to discard its output partitioning.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.join(lookup.coalesce(num_partitions), list(join_keys), how)


def split_by_ids(
    df: DataFrame, ids: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches in `ids` and definite non-matches, without shuffling it.

    Only possible matches need an exact join. The ids are broadcast as a bounded bitmap, so more
    ids only raise the false positive rate: about 6% for a million ids.
    """
    key_hash = xxhash64(*join_keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS)).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = ids.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    might_match = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.filter(might_match).select(df.columns), joined_df.filter(
        ~might_match
    ).select(df.columns)


def enrich_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key_pair: tuple[str, str],
    attributes: Mapping[str, str],
) -> DataFrame:
    """Add attributes from a lookup that has one row per key; unmatched rows get NULL.

    `key_pair` names the join key in `df` and `lookup`; `attributes` maps lookup columns to aliases.
    """
    join_key, lookup_key = key_pair
    renamed_lookup = rename_checked(lookup, {lookup_key: join_key, **attributes})
    return join_lookup(df, renamed_lookup, [join_key]).select(
        *df.columns, *attributes.values()
    )


def add_reference_flags(
    df: DataFrame, flags: Mapping[str, tuple[str, DataFrame]], registry_key: str
) -> DataFrame:
    """For each `flag: (column, registry)`, flag whether the column's value exists in the registry.

    Flags are never NULL, blank values never match, and duplicate registry keys cause no fan-out.
    """
    for flag, (column, registry) in flags.items():
        keys_df = distinct_keys(registry, registry_key).withColumn("_found", lit(True))
        df = enrich_from_lookup(df, keys_df, (column, registry_key), {"_found": flag})
    return df.withColumns({flag: col(flag).isNotNull() for flag in flags})


def build_dimension_from_fact(
    fact: DataFrame, foreign_keys: Sequence[str], registry: DataFrame, key: str
) -> DataFrame:
    """Build a dimension with one row per key in the fact table, left-joined to the registry.

    Keys come from the fact table, so no fact row is orphaned. `registry` must have one row per key.
    """
    return join_lookup(
        distinct_keys_across_columns(fact, foreign_keys, key), registry, [key]
    )


def decode_codes(
    df: DataFrame, code_list: DataFrame, columns: Mapping[str, str], fallback: str
) -> DataFrame:
    """Add a description for each code column, given as `code column: description column`.

    `code_list` holds domain, code and description, in that order; a column's domain is its name.
    """
    codes_df = code_list.toDF("domain", "code", "description")
    for code_col, label_col in columns.items():
        domain_codes = codes_df.filter(col("domain") == code_col)
        df = enrich_from_lookup(
            df, domain_codes, (code_col, "code"), {"description": label_col}
        )
    return df.withColumns(
        {
            label_col: fallback_label(label_col, code_col, fallback)
            for code_col, label_col in columns.items()
        }
    )


def join_role_playing_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    roles: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Join one dimension in several roles, given as `foreign key: {attribute: new name}`."""
    for foreign_key, attributes in roles.items():
        fact = enrich_from_lookup(fact, dimension, (foreign_key, key), attributes)
    return fact
