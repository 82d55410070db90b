"""Jaccard distance and similarity self-joins over the sets held by a single task.

Sets are sorted, non-empty arrays of shingle hashes. Thresholds are fractions, so that similarity
checks use exact integer arithmetic.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from legwork.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    lengths_to_sequence_ids,
)

Sets = Sequence[np.ndarray]

NUM_PIVOTS = 8
# A split must reduce pairwise comparisons to this fraction; otherwise it only adds work.
MAX_SPLIT_RATIO = 0.7

# Cell 0 has a virtual pivot at this distance from every set. It collects outliers far from all real
# pivots, which would otherwise lie near every boundary and be replicated to every cell.
_OUTER_DISTANCE = 0.5
_EPSILON = 1e-9
_COLUMNS_PER_STEP = 2048


def meets_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether pairs with these intersection and summed sizes meet the Jaccard threshold."""
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


def compute_overlaps(sets: Sets, pivot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's intersection size with the pivot, and the sum of their sizes."""
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets)
    in_pivot = pivot[np.searchsorted(pivot, hashes) % len(pivot)] == hashes
    return np.add.reduceat(
        in_pivot, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    ), sizes + len(pivot)


def jaccard_distances(sets: Sets, pivot: np.ndarray) -> np.ndarray:
    overlap, size_sum = compute_overlaps(sets, pivot)
    return 1 - overlap / (size_sum - overlap)


def voronoi_cells(sets: Sets, candidates: Sets, threshold: Fraction) -> np.ndarray:
    """Return a set-by-cell membership matrix in which any two similar sets share a cell.

    Each set is assigned to its nearest pivot. If x is within r of a y assigned to p, the triangle
    inequality gives d(x, p) <= d(x, its own pivot) + 2r, so x is replicated to the cells within
    that margin. Replicating only to lower-numbered cells is enough to co-locate every pair.
    """
    radius = float(1 - threshold) + _EPSILON
    pivots = list(candidates[:1])
    for candidate in candidates[1:]:
        # Pivots within 2r would have their entire cells inside each other's replication margin.
        if jaccard_distances(pivots, candidate).min() > 2 * radius:
            pivots.append(candidate)
    outer_distances = np.full(len(sets), _OUTER_DISTANCE)
    distances = np.column_stack(
        [outer_distances, *(jaccard_distances(sets, pivot) for pivot in pivots)]
    )
    cell_ids = np.arange(distances.shape[1])
    # The virtual pivot is equidistant from x and y, which halves the margin for cell 0.
    margins = np.where(cell_ids == 0, radius, 2 * radius)
    within_margin = distances <= distances.min(axis=1, keepdims=True) + margins
    return within_margin & (cell_ids <= distances.argmin(axis=1, keepdims=True))


def linked_pairs(
    sets: Sets, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (lower, higher) indices of all similar pairs. Replication may produce duplicates."""
    pending = [np.arange(len(sets))]
    while pending:
        indices = pending.pop()
        partition = [sets[i] for i in indices]
        if len(partition) > NUM_PIVOTS:
            cells = voronoi_cells(
                partition, partition[:: len(partition) // NUM_PIVOTS], threshold
            )
            if (cells.sum(axis=0) ** 2).sum() <= MAX_SPLIT_RATIO * len(partition) ** 2:
                pending += [indices[cell] for cell in cells.T if cell.sum() > 1]
                continue
        left, right = _find_similar_pairs(partition, threshold)
        yield indices[left], indices[right]


def connecting_pairs(
    sets: Sets, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield at most one edge per set, preserving the connected components of `linked_pairs`."""
    roots = np.arange(len(sets))
    for left, right in linked_pairs(sets, threshold):
        while (unmerged := roots[left] != roots[right]).any():
            left, right = left[unmerged], right[unmerged]
            edge_roots = roots[left], roots[right]
            np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(sets)))
    yield roots[non_roots], non_roots


def _find_similar_pairs(
    sets: Sets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Find similar pairs exactly, via a matrix product over shingles some but not all sets share."""
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    doc_freqs = np.diff(
        np.flatnonzero(run_start_mask(hashes[order])), append=len(hashes)
    )
    overlap = np.full((len(sets), len(sets)), np.count_nonzero(doc_freqs == len(sets)))
    partially_shared = (doc_freqs > 1) & (doc_freqs < len(sets))
    rows = lengths_to_sequence_ids(sizes)[order[np.repeat(partially_shared, doc_freqs)]]
    doc_freqs = doc_freqs[partially_shared]
    for start in range(0, len(doc_freqs), _COLUMNS_PER_STEP):
        columns = lengths_to_sequence_ids(doc_freqs[start : start + _COLUMNS_PER_STEP])
        incidence = np.zeros((len(sets), columns[-1] + 1), np.float32)
        incidence[rows[: len(columns)], columns] = 1
        overlap += (incidence @ incidence.T).astype(np.int32)
        rows = rows[len(columns) :]
    return np.nonzero(
        np.triu(meets_threshold(overlap, sizes[:, None] + sizes, threshold), 1)
    )
