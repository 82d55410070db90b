import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from legwork.llm import frames
from legwork.llm.components import connected_components
from legwork.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from legwork.llm.jaccard_regions import split_oversized_regions, assign_initial_regions
from legwork.llm.jaccard_space import linked_pairs, voronoi_cells
from legwork.llm.words import shingle_sets
from legwork.sources.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    random_words,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    count = max(len(words) - width + 1, min(len(words), 1))
    return frozenset(tuple(words[i : i + width]) for i in range(count))


def brute_force_similar_pairs(sets, threshold):
    return {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }


def connected_component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def families(seed):
    """Generate near-duplicate clusters and chains, boilerplate with short suffixes, and edge cases."""
    rng = random.Random(seed)

    def apply_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"e{rng.randrange(30)}"
        return words

    cluster_base, chain_tail, boilerplate = (
        random_words(rng, 120),
        random_words(rng, 150),
        random_words(rng, 60),
    )
    texts = [apply_edits(cluster_base, rng.randrange(5)) for _ in range(70)]
    texts += [chain_tail := apply_edits(chain_tail, 2) for _ in range(40)]
    texts += [boilerplate + random_words(rng, rng.randrange(20)) for _ in range(30)]
    texts += [random_words(rng, rng.randrange(1, 30), vocabulary=2) for _ in range(40)]
    texts += [random_words(rng, 80) for _ in range(20)]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, capacity", [(3, 0.9, 1 << 20), (5, 0.8, 30_000)]
)
def test_groups_match_brute_force(spark, width, threshold, capacity):
    texts = families(width)
    sets = [shingles(text, width) for text in texts]
    expected = connected_component_labels(
        len(sets), brute_force_similar_pairs(sets, Fraction(str(threshold)))
    )
    rows = collect_sorted_by_id(
        near_duplicate_groups(
            make_documents_df(spark, texts), width, threshold, capacity
        )
    )
    assert [row.n_shingles for row in rows] == list(map(len, sets))
    assert [row.component_id for row in rows] == expected


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    texts = families(7)
    sets = [shingles(text, 3) for text in texts]
    class_ids = [
        sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    ]
    expected_pairs = {
        (a, b)
        for a, b in brute_force_similar_pairs(sets, Fraction(17, 20))
        if (class_ids[a], class_ids[b]) == (a, b)
    }
    result = jaccard_join(
        make_documents_df(spark, texts), 3, 0.85, region_shingles=30_000
    )
    assert [row.class_id for row in collect_sorted_by_id(result.classes)] == class_ids
    assert sorted(map(tuple, result.links.collect())) == sorted(expected_pairs)
    endpoints = [
        doc_id
        for pair in brute_force_similar_pairs(sets, Fraction(17, 20))
        for doc_id in pair
    ]
    counts = [row.n_links for row in collect_sorted_by_id(result.link_counts())]
    assert counts == [endpoints.count(doc_id) for doc_id in range(len(sets))]


def test_oversized_region_is_split_by_cluster(spark):
    rows = [
        (i, 100, [1000 * (i % 6) + n for n in range(99)] + [10_000 + i])
        for i in range(60)
    ]
    sets_df = create_literal_df(
        spark, rows, "doc_id long, size long, shingles array<long>"
    )
    members_df = sets_df.selectExpr(
        "0L AS region",
        "doc_id",
        "size",
        "1D AS typical",
        "111L AS reach",
        "size AS weight",
    )
    regions, _ = split_oversized_regions(
        members_df, sets_df, Fraction(9, 10), capacity=2000, every_link=True
    )
    ids_by_region = regions.groupBy("region").agg({"doc_id": "collect_set"})
    groups = [set(row[1]) for row in ids_by_region.collect()]
    assert sum(map(len, groups)) == 60 and max(map(len, groups)) <= 20
    assert all(
        any(set(range(cluster, 60, 6)) <= group for group in groups)
        for cluster in range(6)
    )


def test_independently_edited_copies_skip_pairwise_comparison(spark):
    rng = random.Random(0)

    def make_edited_copy(doc_id):
        edit_positions = rng.sample(range(200), doc_id % 21)
        return (
            doc_id,
            200,
            sorted(
                1000 * (doc_id + 1) + n if n in edit_positions else n
                for n in range(200)
            ),
        )

    sets_df = create_literal_df(
        spark,
        map(make_edited_copy, range(2100)),
        "doc_id long, size long, shingles array<long>",
    )
    threshold = Fraction(9, 10)
    regions, links = split_oversized_regions(
        assign_initial_regions(sets_df, threshold), sets_df, threshold, 50_000, False
    )
    assert regions.count() == 0
    assert {row.right % 21 for row in links[0].collect()} == set(range(11))


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(1, 30)), min_size=1, max_size=40
    ),
    st.sampled_from([Fraction(9, 10), Fraction(4, 5), Fraction(1, 2), Fraction(1)]),
)
def test_voronoi_partitioning_preserves_all_similar_pairs(intervals, threshold):
    python_sets = [frozenset(range(start, start + size)) for start, size in intervals]
    arrays = [np.array(sorted(values), np.uint64) for values in python_sets]
    expected_pairs = brute_force_similar_pairs(python_sets, threshold)
    cells = voronoi_cells(arrays, arrays[:8], threshold)
    assert all((cells[a] & cells[b]).any() for a, b in expected_pairs)
    assert {
        pair
        for endpoints in linked_pairs(arrays, threshold)
        for pair in zip(*endpoints)
    } == expected_pairs


def test_shingle_hashes_depend_on_every_byte_and_word_order():
    texts = ["a" * 40 + "b", "a" * 40 + "c", "a", "a\x00", "a b", "b a", "É", "é"]
    assert len({hashes[0] for hashes in shingle_sets(pa.array(texts), 3)}) == len(texts)


def test_inclusive_threshold_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_IDS", 0)
    eight_words = "a b c d e f g h"
    ten_words = "a b c d e f g h i j"
    rows = [
        (1, ten_words),
        (2, eight_words),
        (2, eight_words),
        (3, "a b c d e f"),
        (None, ten_words),
        (4, ""),
        (5, ""),
    ]
    docs = create_literal_df(spark, rows, "doc_id long, text string").selectExpr(
        "*", "0 AS component_id"
    )
    deduplicated_df = drop_near_duplicates(docs, width=1, threshold=0.8)
    assert deduplicated_df.columns == docs.columns
    assert {row.doc_id for row in deduplicated_df.collect()} == {1, 3, None, 4, 5}


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, node) for node in range(200, 250)),
        (7, 7),
        (400, 400),
    ]
    labels = dict(
        connected_components(
            create_literal_df(spark, edges, "a long, b long")
        ).collect()
    )
    assert labels == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 250), 300], 200
    )
