"""Exact top-k maximum inner product search, based on LEMP (Teflioudi et al., SIGMOD 2015).

Each task scans its vectors in buckets of descending norm and keeps the top k for each query. A
query's k-th best score, divided by its norm and the bucket's maximum norm, is the minimum cosine
similarity a vector in that bucket needs. If this threshold exceeds 1, the bucket is skipped. Near
1, only a narrow range of each coordinate is feasible, so candidates come from a sorted coordinate
index. Otherwise, candidates are pruned by norm alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    forall,
    lit,
    row_number,
)
from pyspark.sql.types import IntegralType

from legwork.llm.arrays import run_start_mask, lengths_to_sequence_ids, concat_ranges
from legwork.llm.frames import Batches, search_in_blocks

_QUERIES_PER_STEP = 256
_PAIRS_PER_STEP = 4096
_FOCUS_COORDINATES = 6
# Bounds are widened by this much so that rounding error never prunes a true result.
_TOLERANCE = 1e-7


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    bucket_size: int = 1024,
    coordinate_cosine: float = 0.95,
    block_bytes: int = 1 << 24,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs need an integer `vec_id` and an array `embedding`. Scores are exact longs if both
    embeddings are integral (possible overflow raises an error) and doubles otherwise. Ties go to
    the smaller id. Rows with a NULL id, or a vector that is NULL or contains a NULL or non-finite
    value, are ignored. Shorter vectors are zero-padded. Queries are deduplicated, but duplicate
    vectors remain separate candidates. The last three arguments affect performance only.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    sorted_vectors = _filter_valid_vectors(vectors, score_type).sortWithinPartitions(
        squared_norm.desc(), "vec_id"
    )

    def search_partition(batches: Batches, block: pa.Table) -> Batches:
        if not block.num_rows:
            return
        top_k = _TopKBuffer(
            _Vectors.of(block.combine_chunks().to_batches()[0]), k, exclude_own_id
        )
        for batch in batches:
            for start in range(0, len(batch), bucket_size):
                top_k.search(
                    _Vectors.of(batch.slice(start, bucket_size)), coordinate_cosine
                )
        yield top_k.results()

    candidates = search_in_blocks(
        sorted_vectors,
        _filter_valid_vectors(queries, score_type),
        8 * (F.size("embedding") + 2 * k + 1),
        block_bytes,
        search_partition,
        f"query_id long, vec_id long, score {score_type}",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def is_finite_vector(column: str) -> Column:
    """Return whether a vector is non-NULL and all its components are finite numbers."""
    # Spark orders NaN above infinity.
    all_finite = forall(column, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    return df.filter(col("vec_id").isNotNull() & is_finite_vector("embedding")).select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )


@dataclass
class _Vectors:
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Vectors":
        sizes = batch["embedding"].value_lengths().to_numpy()
        flat = batch["embedding"].flatten().to_numpy()
        values = np.zeros((len(sizes), max(sizes.max(), 1)), flat.dtype)
        values[np.arange(values.shape[1]) < sizes[:, None]] = flat
        return cls(batch["vec_id"].to_numpy(), values, np.linalg.norm(values, axis=1))

    @cached_property
    def directions(self) -> np.ndarray:
        return self.values / np.where(self.norms > 0, self.norms, 1)[:, None]

    @cached_property
    def sorted_coordinates(self) -> tuple[np.ndarray, np.ndarray]:
        """All unit vector coordinates as one sorted array, with their row indices.

        Values in dimension c are offset by 4c so that dimensions do not overlap.
        """
        shifted = (self.directions + 4 * np.arange(self.values.shape[1])).T
        rows = np.argsort(shifted, axis=1)
        return np.take_along_axis(shifted, rows, axis=1).ravel(), rows.ravel()


class _TopKBuffer:
    """Running top-k candidates for each query in a block, sorted by descending score."""

    def __init__(self, queries: _Vectors, k: int, exclude_own_id: bool):
        self.queries = queries
        self.k = k
        self.exclude_own_id = exclude_own_id
        self.integral = queries.values.dtype == np.int64
        self.vacant = -np.iinfo(np.int64).max if self.integral else -np.inf
        self.scores = np.full((len(queries.ids), k), self.vacant)
        self.ids = np.zeros(self.scores.shape, np.int64)

    def search(self, bucket: _Vectors, coordinate_cosine: float) -> None:
        # Components beyond the query dimension affect a vector's norm but not its inner products.
        query_dim = self.queries.values.shape[1]
        padding = max(query_dim - bucket.values.shape[1], 0)
        bucket.values = np.pad(bucket.values[:, :query_dim], ((0, 0), (0, padding)))
        upper_bounds = self.queries.norms * bucket.norms.max()
        if self.integral and upper_bounds.max() >= 2.0**63:
            raise OverflowError("These vectors' inner products may not fit in 64 bits.")
        thresholds = self.scores[:, -1]
        min_cosines = np.divide(
            thresholds,
            upper_bounds,
            out=np.where(thresholds > 0, 2.0, -2.0),
            where=upper_bounds > 0,
        )
        min_cosines -= _TOLERANCE
        use_coords = min_cosines >= max(coordinate_cosine, _TOLERANCE)
        for rows in _steps(
            np.flatnonzero(~use_coords & (min_cosines <= 1)), _QUERIES_PER_STEP
        ):
            self._by_length(rows, bucket, min_cosines[rows])
        for rows in _steps(
            np.flatnonzero(use_coords & (min_cosines <= 1)), _QUERIES_PER_STEP
        ):
            self._by_coordinates(rows, bucket, min_cosines[rows])

    def results(self) -> pa.RecordBatch:
        rows, ranks = np.nonzero(self.scores > self.vacant)
        columns = [
            self.queries.ids[rows],
            self.ids[rows, ranks],
            self.scores[rows, ranks],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _by_length(
        self, rows: np.ndarray, bucket: _Vectors, min_cosines: np.ndarray
    ) -> None:
        max_norm = bucket.norms.max()
        candidates = np.flatnonzero(
            bucket.norms >= max(min_cosines.min(), 0) * max_norm
        )
        left = self.queries.values[rows]
        right = bucket.values[candidates].T
        ids = bucket.ids[candidates]
        # Doubles multiply much faster than integers, and are exact below 2 ** 53.
        if self.integral and self.queries.norms[rows].max() * max_norm < 2.0**52:
            scores = (left.astype(float) @ right.astype(float)).astype(np.int64)
        else:
            scores = left @ right
        thresholds = self.scores[rows, -1]
        if self.exclude_own_id:
            scores[self.queries.ids[rows, None] == ids] = self.vacant
        if len(ids) > self.k and thresholds.min() == self.vacant:
            thresholds = np.maximum(
                thresholds, np.partition(scores, -self.k, axis=1)[:, -self.k]
            )
        query_idx, vec_idx = np.nonzero(scores >= thresholds[:, None])
        self._offer(rows[query_idx], ids[vec_idx], scores[query_idx, vec_idx])

    def _by_coordinates(
        self, rows: np.ndarray, bucket: _Vectors, min_cosines: np.ndarray
    ) -> None:
        directions = self.queries.directions[rows]
        focus_dims = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
        # A candidate's angle to an axis differs from the query's by at most the angle between them.
        axis_angles = np.arccos(
            np.take_along_axis(directions, focus_dims, axis=1).clip(-1, 1)
        )
        max_angles = np.arccos(min_cosines)[:, None]
        low = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _TOLERANCE
        high = np.cos(np.maximum(axis_angles - max_angles, 0)) + _TOLERANCE
        values, bucket_rows = bucket.sorted_coordinates
        starts = np.searchsorted(values, low[:, 0] + 4 * focus_dims[:, 0])
        counts = (
            np.searchsorted(values, high[:, 0] + 4 * focus_dims[:, 0], "right") - starts
        )
        query_idx = lengths_to_sequence_ids(counts)
        vec_idx = bucket_rows[concat_ranges(starts, counts)]
        for i in range(1, focus_dims.shape[1]):
            value = bucket.directions[vec_idx, focus_dims[query_idx, i]]
            feasible = (value >= low[query_idx, i]) & (value <= high[query_idx, i])
            query_idx = query_idx[feasible]
            vec_idx = vec_idx[feasible]
        for pairs in _steps(np.arange(len(vec_idx)), _PAIRS_PER_STEP):
            query_rows = rows[query_idx[pairs]]
            vec_rows = vec_idx[pairs]
            scores = np.einsum(
                "ij,ij->i", self.queries.values[query_rows], bucket.values[vec_rows]
            )
            self._offer(query_rows, bucket.ids[vec_rows], scores)

    def _offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        thresholds = self.scores[rows, -1]
        is_better = (scores > thresholds) | (
            (scores == thresholds) & (ids < self.ids[rows, -1])
        )
        if self.exclude_own_id:
            is_better &= ids != self.queries.ids[rows]
        updated_rows = np.unique(rows[is_better])
        rows = np.concatenate([np.repeat(updated_rows, self.k), rows[is_better]])
        ids = np.concatenate([self.ids[updated_rows].ravel(), ids[is_better]])
        scores = np.concatenate([self.scores[updated_rows].ravel(), scores[is_better]])
        order = np.lexsort((ids, -scores, rows))
        top_k_idx = order[
            np.flatnonzero(run_start_mask(rows[order]))[:, None] + np.arange(self.k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )


def _steps(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
