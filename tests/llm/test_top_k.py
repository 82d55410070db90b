import numpy as np
import pyarrow as pa
import pytest

from legwork.llm import top_k
from legwork.llm.top_k import top_k_search
from legwork.sources.frames import create_literal_df


def table(spark, vectors, element_type="long"):
    return create_literal_df(
        spark, vectors, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)


def make_clustered_vectors(count):
    """Generate vectors clustered by direction with widely varying norms, plus duplicates and zeros."""
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(6, 8))[rng.integers(6, size=count)]
    vectors = (directions + rng.normal(0, 0.05, (count, 8))) * rng.lognormal(
        4, 0.4, (count, 1)
    )
    vectors = vectors.astype(np.int64)
    vectors[::7], vectors[::50] = vectors[3], 0
    return vectors


@pytest.mark.parametrize(
    "coordinate_cosine, block_bytes", [(0.01, 1 << 24), (0.95, 5000), (2, 1 << 24)]
)
def test_matches_brute_force_with_either_pruning_strategy(
    spark, coordinate_cosine, block_bytes
):
    vectors = make_clustered_vectors(600)
    vectors_df = table(spark, enumerate(vectors.tolist()))
    result_df = top_k_search(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        5,
        True,
        32,
        coordinate_cosine,
        block_bytes,
    )
    expected = []
    for query_id in range(0, 600, 10):
        scores = vectors @ vectors[query_id]
        top_ids = sorted(
            set(range(600)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_skips_most_buckets_and_uses_both_pruning_strategies(monkeypatch):
    vectors = make_clustered_vectors(4000)
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    batch = pa.record_batch({"vec_id": np.arange(4000), "embedding": vectors.tolist()})
    visit_counts = {"_by_length": 0, "_by_coordinates": 0}
    for name in visit_counts:

        def count_visits(
            self, rows, *args, name=name, method=getattr(top_k._TopKBuffer, name)
        ):
            visit_counts[name] += len(rows)
            method(self, rows, *args)

        monkeypatch.setattr(top_k._TopKBuffer, name, count_visits)
    buffer = top_k._TopKBuffer(top_k._Vectors.of(batch[1000:1100]), 5, False)
    for start in range(0, 4000, 40):
        buffer.search(top_k._Vectors.of(batch[start : start + 40]), 0.95)
    assert min(visit_counts.values()) > 0 and sum(visit_counts.values()) < 100 * 100 / 4


def test_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_rows = [(1, None), (2, [nan]), (3, [-inf]), (4, [1.0, None]), (None, [9.0])]
    vectors_df = table(
        spark, [*invalid_rows, (5, []), (6, [-0.5]), (7, [1.0, 1.0, 8.0])], "float"
    )
    queries_df = table(
        spark, [*invalid_rows, (9, [2.0, 1.0]), (9, [2.0, 1.0])], "float"
    )
    result_df = top_k_search(
        queries_df, vectors_df.selectExpr("*", "0 AS score"), k=5
    ).orderBy("rank")
    assert list(map(tuple, result_df.collect())) == [
        (9, 1, 7, 3.0),
        (9, 2, 5, 0.0),
        (9, 3, 6, -1.0),
    ]
    assert top_k_search(queries_df, vectors_df.limit(0), k=5).count() == 0
    assert top_k_search(queries_df.limit(0), vectors_df, k=5).count() == 0


def test_integers_beyond_double_precision_stay_exact(spark):
    vectors_df = table(spark, [(1, [2**30, 0]), (2, [2**30, 1])])
    top_match = top_k_search(table(spark, [(0, [2**30, 1])]), vectors_df, k=1).first()
    assert (top_match.vec_id, top_match.score) == (2, 2**60 + 1)
