import hashlib
import random
import struct
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from legwork.llm import byte_bpe
from legwork.llm.pieces import PIECE_RE, PieceSplitter, all_characters
from legwork.llm.prefix_tokens import PrefixTokenizer
from legwork.llm.queries import bpe_round_trip
from legwork.llm.vocabulary import load_vocabulary
from legwork.sources.frames import create_literal_df
from tests.llm.corpora import (
    NEW_UNICODE_LETTER,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    get_physical_plan,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"
EDGE_CASE_CHARS = "'''  \n\t stredvlmaé東19.!🙂" + NEW_UNICODE_LETTER
get_splitter = cache(PieceSplitter)


@cache
def library(name=RANKS_FILE, pattern=PIECE_RE.pattern):
    ranks = {token: rank for rank, token in enumerate(load_vocabulary(name).tokens)}
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARS, max_size=14) | st.text(max_size=5),
        min_size=1,
        max_size=4,
    )
)
def test_columnar_split_matches_regex(texts):
    pieces, offsets = get_splitter().split(pa.array(texts))
    pieces = [piece.decode() for piece in pieces.to_pylist()]
    assert [pieces[a:b] for a, b in zip(offsets, offsets[1:])] == list(
        map(PIECE_RE.findall, texts)
    )


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_last_token_of_each_prefix_matches_tiktoken(name):
    rng = random.Random(0)
    alphabets = ["ab", "etaoinshr", "01", "=-*", "a"]
    pieces = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 70)))
        for alphabet in alphabets * 180
    ]
    reference = library(name, r"[\s\S]+")
    tokenizer = PrefixTokenizer(load_vocabulary(name))
    expected = [
        reference.encode_ordinary(piece[: end + 1])[-1]
        for piece in pieces
        for end in range(len(piece))
    ]
    assert tokenizer.tables(pa.array(pieces))[0].tolist() == expected
    assert [
        token for piece in pieces for token in tokenizer.extend(piece.encode())
    ] == expected


def test_edge_case_texts_match_tiktoken_and_round_trip(spark):
    vocabulary = load_vocabulary(RANKS_FILE)
    texts = EDGE_CASE_TEXTS * 2
    docs = make_documents_df(spark, texts).selectExpr(
        "*", "'x' AS n_tokens", "1 AS c0", "2 AS `a.b`"
    )
    result = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)
    assert result.columns == ["doc_id", "c0", "a.b", "token_ids", "n_tokens", "decoded"]
    assert "Exchange" not in get_physical_plan(result)
    for row, text in zip(collect_sorted_by_id(result), texts, strict=True):
        assert row.token_ids == library().encode_ordinary(text or "")
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (text or "").encode(),
        )


def test_character_classes_match_tiktoken():
    # A contraction is a separate piece after a letter, digit or whitespace, but not after a symbol.
    texts = [
        f"{char}'s" for char in all_characters() if not 0xD800 <= ord(char) < 0xE000
    ]
    pieces, offsets = PieceSplitter(load_vocabulary(RANKS_FILE).unassigned).split(
        pa.array(texts)
    )
    contraction_id = library().encode_single_token("'s")
    expected = [library().encode_ordinary(text)[-1] == contraction_id for text in texts]
    assert [
        piece == b"'s" for piece in pieces.take(offsets[1:] - 1).to_pylist()
    ] == expected


def test_invalid_utf8_encodes_as_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).selectExpr("cast(X'61FF62' AS string) AS text")
    vocabulary = load_vocabulary(RANKS_FILE)
    encoded_df = byte_bpe.encode(docs, vocabulary, packed=True)
    assert (
        byte_bpe.decode(encoded_df, vocabulary).first().decoded.decode() == "a\ufffdb"
    )


def test_unknown_ids_decode_to_null(spark):
    ids = [None, [], [15496], [-1], [50256], [10**6], [None]]
    df = create_literal_df(spark, enumerate(ids), "doc_id long, token_ids array<int>")
    decoded = [
        row.decoded
        for row in collect_sorted_by_id(
            byte_bpe.decode(df, load_vocabulary(RANKS_FILE))
        )
    ]
    assert decoded == [None, b"", b"Hello", None, None, None, None]


def test_incremental_edits_match_full_reencoding(spark):
    rng = random.Random(1)
    vocabulary = load_vocabulary(RANKS_FILE)

    def random_text(max_length):
        return "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(0, max_length)))

    rows = [
        (i, random_text(14), rng.randint(0, 15), rng.randint(0, 4), random_text(4))
        for i in range(4000)
    ]
    rows.append((len(rows), None, None, None, None))
    docs = create_literal_df(
        spark, rows, "doc_id long, text string, at int, removed int, new string"
    )
    encoded_df = byte_bpe.with_last_tokens(docs.coalesce(2), vocabulary)
    edited_df = byte_bpe.edit_text(
        encoded_df, vocabulary, col("at"), col("removed"), col("new")
    )
    reencoded_df = byte_bpe.with_last_tokens(
        edited_df.selectExpr("*", "last_tokens AS kept"), vocabulary
    )
    for row, (_, old, offset, removed, new) in zip(
        collect_sorted_by_id(reencoded_df), rows, strict=True
    ):
        assert row.text == (
            "" if old is None else old[:offset] + new + old[offset + removed :]
        )
        assert row.token_ids == library().encode_ordinary(row.text)
        assert row.kept == row.last_tokens


def test_append_encodes_only_new_bytes(spark):
    vocabulary = load_vocabulary(RANKS_FILE)
    text = "Words go on and on. " * 500 + "Internation"
    encoded_df = byte_bpe.with_last_tokens(make_documents_df(spark, [text]), vocabulary)
    row = byte_bpe.append(encoded_df, vocabulary, lit("alisation")).first()
    assert row.token_ids == library().encode_ordinary(text + "alisation")
    assert row.reencoded_bytes == len("alisation")


def test_empty_table(spark):
    assert (
        byte_bpe.encode(
            make_documents_df(spark, []), load_vocabulary(RANKS_FILE)
        ).count()
        == 0
    )


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="only byte-level"):
        load_vocabulary("word_bpe_49k.json")


def test_corpus_digests(spark, medium_dir):
    texts = (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for row, text in zip(
        collect_sorted_by_id(bpe_round_trip(spark, medium_dir)), texts, strict=True
    ):
        ids = library().encode_ordinary(text)
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
