import random

import pytest

from legwork.llm.decontamination import contamination_report, decontaminate
from legwork.llm.phrase_index import build_index, find_matches, read_index
from legwork.sources.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    random_words,
)


def make_items_df(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string")


def find_contaminated_words(doc_words, item_words, window, slop):
    size = min(window, len(item_words))
    positions = set()
    for phrase in (
        item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
    ):
        for start in (i for i, word in enumerate(doc_words) if word == phrase[0]):
            num_matched = 0
            for end in range(start, min(start + size + slop, len(doc_words))):
                num_matched += doc_words[end] == phrase[num_matched]
                if num_matched == size:
                    positions |= set(range(start, end + 1))
                    break
    return positions


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_matches_brute_force_across_segments_and_blocks(spark, tmp_path, slop):
    rng = random.Random(slop)
    docs = [random_words(rng, rng.randrange(40), vocabulary=5) for _ in range(200)]
    items = [
        random_words(rng, rng.choice([0, 3, 4, 5, 9, 14]), vocabulary=6)
        for _ in range(25)
    ]
    build_index(
        make_documents_df(spark, map(" ".join, docs)),
        str(tmp_path / "index"),
        segment_bytes=900,
    )
    index = read_index(spark, str(tmp_path / "index"))
    items_df = make_items_df(spark, enumerate(map(" ".join, items)))
    for row, words in zip(
        collect_sorted_by_id(contamination_report(index, items_df, 5, slop)),
        docs,
        strict=True,
    ):
        hits = [find_contaminated_words(words, item, 5, slop) for item in items]
        assert (row.n_words, row.n_hit) == (len(words), len(set().union(*hits)))
        assert row.item_ids == [
            item_id for item_id, positions in enumerate(hits) if positions
        ]
        assert row.contaminated == any(hits)
    single_block_df, multi_block_df = (
        find_matches(index, items_df, 5, slop, size) for size in (1 << 20, 300)
    )
    assert sorted(single_block_df.collect()) == sorted(multi_block_df.collect())


def test_spans_ignore_case_and_punctuation_and_do_not_cross_documents(spark):
    docs = make_documents_df(
        spark, ["So: ONE, two_three; four!", "zero one two", "three four", "É one"]
    )
    items_df = make_items_df(spark, [(7, "one two three four"), (8, "é one")])
    assert list(map(tuple, find_matches(build_index(docs), items_df, 3).collect())) == [
        (0, 7, 1, 5)
    ]


def test_edge_case_rows(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS).selectExpr("*", "'x' AS n_hit")
    items_df = make_items_df(
        spark, [(1, None), (2, "?"), (None, "one"), (3, "on long"), (3, "on long")]
    )
    rows = collect_sorted_by_id(contamination_report(build_index(docs), items_df))
    assert [row[1:] for row in rows[:4]] == [(0, 0, [], False)] * 3 + [(1, 1, [], True)]
    assert rows[-1][1:] == (80_000, 39_998, [3], True)
    clean_df = decontaminate(docs.union(docs), items_df)
    assert (clean_df.columns, clean_df.count()) == (
        docs.columns,
        2 * (len(EDGE_CASE_TEXTS) - 2),
    )


def test_empty_tables_and_segments_without_words(spark):
    items_df = make_items_df(spark, [(1, "one")])
    assert (
        contamination_report(
            build_index(make_documents_df(spark, [])), items_df
        ).count()
        == 0
    )
    assert decontaminate(make_documents_df(spark, [None, "..."]), items_df).count() == 2
    assert (
        decontaminate(make_documents_df(spark, ["one"]), items_df.limit(0)).count() == 1
    )
