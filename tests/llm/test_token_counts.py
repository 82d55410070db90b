import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from legwork.llm.queries import token_budget
from legwork.llm.token_counts import (
    count_tokens,
    tokens_in_prefix,
    truncate_to_token_budget,
)
from legwork.llm.vocabulary import load_vocabulary
from legwork.sources.frames import materialize
from tests.llm.corpora import (
    NEW_UNICODE_LETTER,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    uses_python_worker,
)

TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_prefix_counts_match_tokenizing_each_prefix(spark, count):
    rng = random.Random(0)
    parts = [
        *"''  \n\n\t sdmé東1.🙂<",
        "re",
        "ll",
        "ve",
        "the",
        "<|endoftext|>",
        NEW_UNICODE_LETTER,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(1500)]
    texts += [text for text in EDGE_CASE_TEXTS if text and len(text) < 100]
    counts_df = count_tokens(
        make_documents_df(spark, texts, 1),
        load_vocabulary(TOKENIZER_FILE),
        4,
        keep_prefixes=True,
    )
    for row in counts_df.collect():
        expected = [count(row.text[:end]) for end in range(len(row.text) + 1)]
        assert row.prefix_counts == expected, row.text
        assert row.chars_within_limit == max(
            end for end, n in enumerate(expected) if n <= 4
        )


def test_edge_case_and_duplicate_rows(spark, count):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "over_limit", lit("clash")
    )
    rows = collect_sorted_by_id(
        count_tokens(docs, load_vocabulary(TOKENIZER_FILE), limit=1)
    )
    assert [row.n_tokens for row in rows] == list(map(count, EDGE_CASE_TEXTS * 2))
    assert [row.over_limit for row in rows[:4]] == [False, False, True, False]
    assert (
        count_tokens(docs.limit(0), load_vocabulary(TOKENIZER_FILE), limit=1).count()
        == 0
    )


def test_truncates_from_materialized_counts_without_retokenizing(spark, count):
    docs = make_documents_df(spark, ["An international agreement", "short", None])
    counts_df = materialize(
        count_tokens(docs, load_vocabulary(TOKENIZER_FILE), 512, keep_prefixes=True)
    ).rows
    truncated_df = truncate_to_token_budget(counts_df, lit(2))
    assert not uses_python_worker(truncated_df)
    assert [(row.text, row.n_tokens) for row in collect_sorted_by_id(truncated_df)] == [
        ("An international", 2),
        ("short", 1),
        (None, 0),
    ]
    prefix_tokens_df = counts_df.select(
        "doc_id", tokens_in_prefix(col("prefix_counts"), lit(13))
    )
    assert [row[1] for row in collect_sorted_by_id(prefix_tokens_df)] == [
        count("An internatio"),
        1,
        0,
    ]


def test_corpus_counts(spark, medium_dir, count):
    texts = (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = collect_sorted_by_id(token_budget(spark, medium_dir))
    expected = [(len(text.encode()), n := count(text), n > 512) for text in texts]
    assert [(row.n_bytes, row.n_tokens, row.over_limit) for row in rows] == expected
