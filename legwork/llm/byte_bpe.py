"""Shuffle-free byte-level BPE encoding, decoding, and re-encoding after appends and edits."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, length, lit, size, when
from pyspark.sql.types import BinaryType

from legwork.llm.arrays import bytes_and_offsets, lengths_to_offsets, pack_rows
from legwork.llm.frames import text_or_empty, with_computed_columns
from legwork.llm.pieces import PIECE_RE, PIECE_SLICE_BYTES, PieceSplitter
from legwork.llm.prefix_tokens import PrefixTokenizer
from legwork.llm.vocabulary import Vocabulary

# Piece boundaries that do not depend on surrounding context: after a run of letters or digits, and
# at the start of whitespace.
_STABLE_BOUNDARY_PATTERN = r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=\S)(?=\s)"
_NEXT_BOUNDARY_RE = regex.compile(_STABLE_BOUNDARY_PATTERN)
_LAST_BOUNDARY_RE = regex.compile(_STABLE_BOUNDARY_PATTERN, regex.REVERSE)


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize `text`, replacing it with `token_ids` and the token count `n_tokens`.

    The IDs are an array or, if `packed`, one binary value of little-endian uint32 integers.
    NULL and empty texts produce no tokens. Special token strings are treated as ordinary text. With
    `round_trip`, the result of `decode` is added in the same pass.
    """

    def make_batch_fn():
        tokenizer = PrefixTokenizer(vocabulary)
        splitter = PieceSplitter(vocabulary.unassigned)
        decode_table = _build_decode_table(vocabulary)

        def encode_pieces(pieces: pa.Array) -> pa.Array:
            return pack_rows(*tokenizer.read_tokens(*tokenizer.tables(pieces)))

        def encode_batch(texts: pa.Array):
            packed_ids = splitter.map(texts, encode_pieces)
            id_lists = _unpack_int32_lists(packed_ids)
            columns = [
                packed_ids if packed else id_lists,
                id_lists.value_lengths().cast(pa.int64()),
            ]
            return (
                [*columns, _decode_token_ids(id_lists, decode_table)]
                if round_trip
                else columns
            )

        return encode_batch

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    schema += ", decoded binary" if round_trip else ""
    return with_computed_columns(
        docs_df,
        [text_or_empty()],
        make_batch_fn,
        schema,
        drop=["text"],
        slice_bytes=PIECE_SLICE_BYTES,
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode array or packed `token_ids` into a new `decoded` column.

    The result is binary because a slice of IDs can end in the middle of a character. It is NULL if
    `token_ids` is NULL or contains an out-of-vocabulary ID.
    """
    ids = col("token_ids")
    packed = df.schema["token_ids"].dataType == BinaryType()

    def make_batch_fn():
        decode_table = _build_decode_table(vocabulary)
        return lambda values: [
            _decode_token_ids(
                _unpack_int32_lists(values) if packed else values, decode_table
            )
        ]

    aligned_ids = when(length(ids) % 4 == 0, ids) if packed else ids
    size_bytes = length(ids) if packed else 4 * size(ids).cast("long")
    return with_computed_columns(
        df, [aligned_ids], make_batch_fn, "decoded binary", size_bytes
    )


def with_last_tokens(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `last_tokens`: for each byte of `text`, the last token of the piece prefix ending there.

    Store this column with texts that will change so `edit_text` and `append` can re-encode them
    incrementally. NULL text is treated as empty.
    """

    def make_batch_fn():
        tokenizer = PrefixTokenizer(vocabulary)
        splitter = PieceSplitter(vocabulary.unassigned)

        def build_prefix_tables(pieces: pa.Array) -> pa.Array:
            return pack_rows(*tokenizer.tables(pieces))

        return lambda texts: [
            _unpack_int32_lists(splitter.map(texts, build_prefix_tables))
        ]

    return with_computed_columns(
        docs_df,
        [text_or_empty()],
        make_batch_fn,
        "last_tokens array<int>",
        slice_bytes=PIECE_SLICE_BYTES // 4,
    )


def edit_text(
    df: DataFrame,
    vocabulary: Vocabulary,
    offset: Column,
    delete_count: Column,
    replacement: Column,
) -> DataFrame:
    """Replace `delete_count` characters at the zero-based `offset` of `text` with `replacement`.

    Return the updated `text`, `last_tokens` and `token_ids`, identical to a full re-encode, plus
    `reencoded_bytes`, the number of recomputed entries. Offsets are clamped to the text and NULL
    arguments are treated as 0 or empty. Rows without `last_tokens` are fully re-encoded.
    """

    def make_batch_fn():
        tokenizer = PrefixTokenizer(vocabulary)
        char_map = dict.fromkeys(map(ord, vocabulary.unassigned), "?")

        def edit_batch(*columns: pa.Array):
            edits = zip(*(column.to_pylist() for column in columns))
            texts, tables, reencoded_bytes = zip(
                *(_apply_edit(tokenizer, char_map, *edit) for edit in edits)
            )
            tables = pa.array(tables, pa.list_(pa.int32()))
            ids, offsets = tokenizer.read_tokens(
                tables.values.to_numpy(), tables.offsets.to_numpy()
            )
            ids = pa.ListArray.from_arrays(offsets, ids)
            return (
                pa.array(texts, pa.string()),
                tables,
                ids,
                pa.array(reencoded_bytes, pa.int64()),
            )

        return edit_batch

    inputs = [
        text_or_empty(),
        col("last_tokens"),
        greatest(offset, lit(0)),
        greatest(delete_count, lit(0)),
        coalesce(replacement, lit("")),
    ]
    schema = "text string, last_tokens array<int>, token_ids array<int>, reencoded_bytes long"
    return with_computed_columns(df, inputs, make_batch_fn, schema)


def append(df: DataFrame, vocabulary: Vocabulary, suffix: Column) -> DataFrame:
    """Append `suffix` to each text and re-encode it incrementally with `edit_text`."""
    return edit_text(df, vocabulary, length("text"), lit(0), suffix)


def _apply_edit(
    tokenizer: PrefixTokenizer,
    char_map: dict[int, str],
    text: str,
    old_table: list[int] | None,
    offset: int,
    delete_count: int,
    replacement: str,
) -> tuple[str, list[int], int]:
    """Apply one edit and return the new text, its last-token table and the re-encoded byte count.

    Regexes run on the text translated with `char_map`, which preserves character offsets.
    """
    head = text[:offset]
    tail = text[offset + delete_count :]
    if old_table is None or len(old_table) != len(text.encode()):
        head, replacement, tail, text, old_table = (
            "",
            head + replacement + tail,
            "",
            "",
            [],
        )
    translated = text.translate(char_map)
    head_boundary = (
        match.start() if (match := _LAST_BOUNDARY_RE.search(translated[:offset])) else 0
    )
    tail_boundary = (
        match.start()
        if (match := _NEXT_BOUNDARY_RE.search(translated[offset + delete_count :]))
        else len(tail)
    )
    table = old_table[: len(head[:head_boundary].encode())]
    # For the piece that starts at the boundary, reuse existing entries up to the edit offset.
    reuse_end = (
        min(match.end(), len(head))
        if (match := PIECE_RE.match(translated, head_boundary))
        else head_boundary
    )
    cached_entries = old_table[len(table) : len(head[:reuse_end].encode())]
    affected_text = head[head_boundary:] + replacement + tail[:tail_boundary]
    reencoded_bytes = 0
    for match in PIECE_RE.finditer(affected_text.translate(char_map)):
        piece = affected_text[match.start() : match.end()].encode()
        table += tokenizer.extend(piece, cached_entries[: len(piece)])
        reencoded_bytes += max(len(piece) - len(cached_entries), 0)
        cached_entries = []
    table += old_table[len(old_table) - len(tail[tail_boundary:].encode()) :]
    return head + replacement + tail, table, reencoded_bytes


def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup table from token ID to bytes, with a trailing NULL for unknown IDs."""
    bytes_by_id = dict(enumerate(vocabulary.tokens))
    bytes_by_id |= {
        token_id: text.encode() for text, token_id in vocabulary.specials.items()
    }
    return pa.array(
        [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 2)],
        pa.binary(),
    )


def _decode_token_ids(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(decode_table) - 1
    tokens = decode_table.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
    )


def _unpack_int32_lists(packed: pa.Array) -> pa.Array:
    data, offsets = bytes_and_offsets(packed)
    return pa.ListArray.from_arrays(
        offsets // 4, data.view("<i4"), mask=packed.is_null()
    )
