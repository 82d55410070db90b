"""Exact self-join of documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets form an equivalence class that is joined only once. Classes
are partitioned into overlapping regions around pivots (`jaccard_regions`), and each region is
joined exactly (`jaccard_space`). A link is a pair that meets the similarity threshold.

A shingle set holds the distinct sequences of `width` whitespace-separated words, with A-Z
lowercased. A shorter text is a single shingle. NULL texts and texts without words have an empty set
and match nothing. Shingles are compared by 64-bit hash. Rows with a NULL `doc_id` are dropped, and
duplicate ids are resolved by keeping the row with the largest set.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from legwork.llm.arrays import run_start_mask, pack_rows
from legwork.llm.components import connected_components
from legwork.llm.frames import (
    Batches,
    prepare_ids_for_join,
    filter_by_ids,
    select_texts_with_ids,
    slice_text_batches,
    with_computed_columns,
)
from legwork.llm.jaccard_regions import (
    split_oversized_regions,
    assign_initial_regions,
    sets_from_arrow,
    max_missing_shingles,
)
from legwork.llm.jaccard_space import connecting_pairs, linked_pairs
from legwork.llm.words import shingle_sets
from legwork.operators.sets import union_all
from legwork.sources.frames import materialize

REGION_SHINGLES = 1 << 20

# A set is identified by its size and the two halves of a 128-bit hash.
_SET_KEY = ["size", "digest", "check"]
_COUNT_BUCKET_SIZE = 1 << 20
_MIN_BUCKETS = 64
_PAIRS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class JaccardJoinResult:
    """All similar pairs, with identical sets grouped into classes instead of expanded into pairs.

    `classes` has `doc_id`, `n_shingles` and `class_id`, the minimum id with the same non-empty set.
    `links` has one row per pair of linked classes, with `left` < `right`.
    """

    classes: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return `classes` with `n_links`, the count of other similar or identical documents."""
        sizes_df = materialize(
            self.classes.groupBy("class_id").agg(count("*").alias("n"))
        ).rows
        neighbours_df = (
            self.links.selectExpr(
                "stack(2, left, right, right, left) AS (class_id, other)"
            )
            .join(sizes_df.withColumnRenamed("class_id", "other"), "other")
            .drop("other")
        )
        sizes_by_class = sizes_df.unionByName(neighbours_df).groupBy("class_id")
        # Materialize so that adaptive query execution can split a skewed class in the join below.
        counts_df = materialize(
            sizes_by_class.agg((F.sum("n") - 1).alias("n_links"))
        ).rows
        return self.classes.join(counts_df, "class_id").select(
            *self.classes.columns, "n_links"
        )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    region_shingles: int = REGION_SHINGLES,
) -> JaccardJoinResult:
    """Find all pairs with a similarity of at least `threshold`.

    `region_shingles` bounds task memory and does not affect the results.
    """
    classes_df, links_df = _run_similarity_join(
        docs, width, threshold, region_shingles, every_link=True
    )
    return JaccardJoinResult(classes_df, links_df.distinct())


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    region_shingles: int = REGION_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `class_id` for each document.

    `component_id` is the minimum id in the document's connected component, including its own. Only
    enough links to connect each group are generated, so large groups are not expanded into pairs.
    """
    classes_df, links_df = _run_similarity_join(
        docs, width, threshold, region_shingles, every_link=False
    )
    components_df = connected_components(links_df).toDF("class_id", "component")
    return classes_df.join(components_df, "class_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, class_id) AS component_id",
        "class_id",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with each group's minimum `doc_id`, plus all rows with no id or no words."""
    groups_df = near_duplicate_groups(docs, width, threshold)
    return filter_by_ids(docs, groups_df.filter("doc_id != component_id"), "anti")


def _run_similarity_join(
    docs: DataFrame, width: int, min_similarity: float, capacity: int, every_link: bool
) -> tuple[DataFrame, DataFrame]:
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles have at least one word, and the threshold lies in (0, 1]."
        )
    texts_df = select_texts_with_ids(docs)
    fingerprints = materialize(
        _build_shingle_sets(texts_df, width, keep_shingles=False),
        shingles=F.sum("size"),
    )
    classes_df = materialize(
        fingerprints.rows.filter("size > 0")
        .groupBy(*_SET_KEY)
        .agg(F.min("doc_id").alias("class_id"))
    ).rows
    membership_df = fingerprints.rows.join(classes_df, _SET_KEY, "left").selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(class_id, doc_id) AS class_id"
    )

    # Most sets share no region with another set, so prune them before materializing or shuffling.
    exclusive_counts_df = _count_exclusive_shingles(
        texts_df, width, threshold, fingerprints.metrics["shingles"] or 0
    )
    is_isolated = (col("private") > max_missing_shingles("size", threshold)) & (
        count("*").over(Window.partitionBy("digest")) == 1
    )
    candidate_ids_df = (
        classes_df.join(exclusive_counts_df, "digest", "left")
        .select(col("class_id").alias("doc_id"), is_isolated.alias("alone"))
        .filter("alone IS NOT TRUE")
    )
    candidates_df = filter_by_ids(texts_df, candidate_ids_df, "semi")
    sets_df = materialize(
        _build_shingle_sets(candidates_df, width, keep_shingles=True).drop(
            "digest", "check"
        )
    ).rows

    members_df = assign_initial_regions(sets_df, threshold)
    regions_df, link_dfs = split_oversized_regions(
        members_df, sets_df, threshold, capacity, every_link
    )
    pairs_df = _join_regions(
        sets_df.join(prepare_ids_for_join(regions_df), "doc_id"), threshold, every_link
    )
    return membership_df, union_all([pairs_df, *link_dfs])


def _build_shingle_sets(texts: DataFrame, width: int, keep_shingles: bool) -> DataFrame:
    """Return one row per `doc_id` with its shingle set's fingerprint and, optionally, the set."""

    def compute_set_columns(text_array: pa.Array):
        sets = shingle_sets(text_array, width)
        columns = [
            pa.array(map(len, sets), pa.int64()),
            *map(pa.array, _hash_sets(sets)),
        ]
        if keep_shingles:
            columns.append(
                pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            )
        return columns

    schema = (
        "size long, digest long, check long" + ", shingles array<long>" * keep_shingles
    )
    sets_df = with_computed_columns(
        texts, [col("text")], lambda: compute_set_columns, schema, drop=["text"]
    )
    largest_set = F.max(struct(*sets_df.columns[1:])).alias("set")
    return sets_df.groupBy("doc_id").agg(largest_set).select("doc_id", "set.*")


def _hash_sets(sets: list[np.ndarray]) -> np.ndarray:
    hashes = b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets)
    return np.frombuffer(hashes, np.int64).reshape(-1, 2).T


def _count_exclusive_shingles(
    texts: DataFrame, width: int, threshold: Fraction, total_shingles: int
) -> DataFrame:
    """Return `private` per `digest`: a lower bound on the shingles in no other set of similar size.

    The threshold bounds the size ratio of linked sets, so they fall in the same or adjacent size
    bands. A lower bound is enough because any set it fails to prune goes through the full join.
    Only a fraction of the hash range, twice the maximum Jaccard distance, is therefore counted, and
    each hash is reduced to a bucket and 32 bits. Hashes are shuffled in packed rows, and even a hot
    key is emitted only once per band for each slice of documents.
    """
    sample_fraction = min(2 * (1 - threshold), 1)
    max_hash = int(sample_fraction * (2**64 - 1))
    # Use an odd bucket count so that the bucket adds information beyond the low 32 bits.
    n_buckets = (
        max(
            math.ceil(total_shingles * sample_fraction / _COUNT_BUCKET_SIZE),
            _MIN_BUCKETS,
        )
        | 1
    )
    # Wide enough for any band index to fit in a byte, with a small margin for rounding error.
    band_width = math.log(max(1 / threshold, 1.1)) * 1.001

    def bucket_shingles(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, 1 << 20):
            sets = shingle_sets(batch["text"], width)
            sampled_sets = [
                s[: s.searchsorted(np.uint64(max_hash), "right")] for s in sets
            ]
            lengths = [len(s) for s in sampled_sets]
            bands = (np.log([len(s) or 1 for s in sets]) / band_width).astype(np.uint8)
            keys = np.concatenate(sampled_sets) << 8 | np.repeat(bands, lengths)
            keys, owners = _find_unique_owners(
                keys, np.repeat(_hash_sets(sets)[0], lengths)
            )
            bucket_ids = ((keys >> 8) % n_buckets).astype(np.int64)
            # Sort by owner within each bucket, since runs of the same owner compress well.
            order = np.argsort(bucket_ids << 32 | owners & 0xFFFFFFFF)
            keys = keys[order]
            owners = owners[order]
            bucket_ids = bucket_ids[order]
            offsets = np.append(
                np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids)
            )
            arrays = ((keys >> 8).astype(np.uint32), keys.astype(np.uint8), owners)
            columns = [
                bucket_ids[offsets[:-1]],
                *(pack_rows(array, offsets) for array in arrays),
            ]
            yield pa.record_batch(columns, ["bucket", "hashes", "bands", "owners"])

    def count_exclusive(bucket: pa.Table) -> pa.Table:
        hashes, bands, owners = (
            np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
            for name, dtype in [
                ("hashes", np.uint32),
                ("bands", np.uint8),
                ("owners", np.int64),
            ]
        )
        keys, owners = _find_unique_owners(hashes.astype(np.int64) << 8 | bands, owners)
        adjacent = np.flatnonzero(np.diff(keys) == 1)
        owners[adjacent] = owners[adjacent + 1] = 0
        return pa.table(
            list(np.unique(owners[owners != 0], return_counts=True)), ["digest", "n"]
        )

    return (
        texts.select("text")
        .mapInArrow(
            bucket_shingles, "bucket long, hashes binary, bands binary, owners binary"
        )
        .groupBy("bucket")
        .applyInArrow(count_exclusive, "digest long, n long")
        .groupBy("digest")
        .agg(F.sum("n").alias("private"))
    )


def _find_unique_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the owner of each, using 0 for keys with multiple owners."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    starts = np.flatnonzero(run_start_mask(keys))
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return keys[starts], np.where(min_owner == max_owner, min_owner, 0)


def _join_regions(
    members: DataFrame, threshold: Fraction, every_link: bool
) -> DataFrame:
    find_pairs = linked_pairs if every_link else connecting_pairs

    def iter_pairs(batches: Batches) -> Iterator[np.ndarray]:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch[0].to_pylist(), batch[1].to_pylist(), sets_from_arrow(batch[2])
            )
        )
        for _, region_rows in groupby(rows, lambda row: row[0]):
            _, doc_ids, sets = zip(*region_rows)
            for pair_indices in find_pairs(sets, threshold):
                yield np.array(doc_ids, np.int64)[np.stack(pair_indices)]

    def process_partition(batches: Batches) -> Batches:
        buffer = [np.empty((2, 0), np.int64)]
        buffer_size = 0
        for pairs in iter_pairs(batches):
            if buffer_size >= _PAIRS_PER_BATCH:
                yield pa.record_batch(list(np.hstack(buffer)), ["left", "right"])
                buffer, buffer_size = [], 0
            buffer.append(pairs)
            buffer_size += pairs.shape[1] + 1
        yield pa.record_batch(list(np.hstack(buffer)), ["left", "right"])

    return (
        members.select("region", "doc_id", "shingles")
        .repartition("region")
        .sortWithinPartitions("region", "doc_id")
        .mapInArrow(process_partition, "left long, right long")
    )
