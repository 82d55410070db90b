"""Exact token counts for every prefix of a text, for truncation and token budgets.

Each prefix is counted as if it were encoded on its own. Counts are not monotonic, because a
complete word often takes fewer tokens than a partial one.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    get,
    greatest,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from legwork.llm.arrays import bytes_and_offsets, lengths_to_offsets, pack_rows
from legwork.llm.frames import text_or_empty, with_computed_columns
from legwork.llm.pieces import PIECE_SLICE_BYTES, PieceSplitter
from legwork.llm.prefix_tokens import PrefixTokenizer
from legwork.llm.vocabulary import Vocabulary

_WHITESPACE_RUN_RE = regex.compile(r"\s\s+")
# The only pieces with a prefix that the pre-tokenization pattern would split in two.
_LONG_CONTRACTIONS = (b"'re", b"'ve", b"'ll")


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int, keep_prefixes: bool = False
) -> DataFrame:
    """Add the columns `n_tokens`, `over_limit` and `chars_within_limit`.

    `chars_within_limit` is the length of the longest prefix with at most `limit` tokens.
    `keep_prefixes` also adds `prefix_counts`, where entry i is the token count of the first i
    characters. Persist it to answer later prefix queries in plain SQL.

    NULL text is treated as empty. A special token in the text counts as one token; no special
    tokens are added.
    """
    if limit < 0:
        raise ValueError("The limit cannot be negative.")

    def make_compute_fn():
        counter = _PrefixCounter(vocabulary)

        def compute(texts: pa.Array):
            prefix_counts = list(counter.counts(texts.to_pylist()))
            totals = np.array([counts[-1] for counts in prefix_counts], np.int64)
            max_chars = np.array(
                [np.flatnonzero(counts <= limit)[-1] for counts in prefix_counts]
            )
            columns = [pa.array(totals), pa.array(totals > limit), pa.array(max_chars)]
            if keep_prefixes:
                offsets = lengths_to_offsets([len(counts) for counts in prefix_counts])
                columns.append(
                    pa.ListArray.from_arrays(offsets, np.concatenate(prefix_counts))
                )
            return columns

        return compute

    schema = "n_tokens long, over_limit boolean, chars_within_limit long"
    schema += ", prefix_counts array<int>" if keep_prefixes else ""
    return with_computed_columns(
        docs, [text_or_empty()], make_compute_fn, schema, slice_bytes=PIECE_SLICE_BYTES
    )


def tokens_in_prefix(prefix_counts: Column, n_chars: Column) -> Column:
    """Return the token count of the first `n_chars` characters.

    `n_chars` is clamped to the bounds of the text, and NULL is treated as 0.
    """
    index = least(greatest(n_chars, lit(0)), size(prefix_counts) - 1)
    return get(prefix_counts, index.cast("int"))


def max_prefix_length(prefix_counts: Column, budget: Column) -> Column:
    """Return the longest prefix length within `budget` tokens; 0 for a negative or NULL budget."""
    return array_max(
        transform(prefix_counts, lambda count, i: when(count <= budget, i).otherwise(0))
    )


def truncate_to_token_budget(docs: DataFrame, budget: Column) -> DataFrame:
    """Truncate `text` and `prefix_counts` to `budget` and update `n_tokens` without re-encoding."""
    counts = col("prefix_counts")
    n_chars = max_prefix_length(counts, budget)
    return docs.drop("over_limit", "chars_within_limit").withColumns(
        {
            "text": left("text", n_chars),
            "n_tokens": get(counts, n_chars).cast("long"),
            "prefix_counts": F.slice(counts, 1, n_chars + 1),
        }
    )


class _PrefixCounter:
    def __init__(self, vocabulary: Vocabulary):
        self._prefixes = PrefixTokenizer(vocabulary)
        self._splitter = PieceSplitter(vocabulary.unassigned)
        self._count_run = lru_cache(1 << 12)(self._count_piece)
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or r"\A(?!)"
        )

    def counts(self, texts: list[str]) -> Iterator[np.ndarray]:
        special_spans = [
            [match.span() for match in self._special.finditer(text)] for text in texts
        ]
        segments = []
        for text, spans in zip(texts, special_spans):
            # A special token is ordinary text in any prefix that excludes its last character.
            boundaries = [0, *(end for _, end in spans), len(text) + 1]
            segments += [
                text[start : end - 1] for start, end in zip(boundaries, boundaries[1:])
            ]
        segment_counts = self._ordinary_counts(segments)
        for text, spans in zip(texts, special_spans):
            counts = np.zeros(len(text) + 1, np.int32)
            offset = 0
            for start, end in spans:
                counts[offset:end] = counts[offset] + next(segment_counts)
                counts[end], offset = counts[start] + 1, end
            counts[offset:] = counts[offset] + next(segment_counts)
            yield counts

    def _ordinary_counts(self, texts: list[str]) -> Iterator[np.ndarray]:
        deltas_per_text = self._splitter.map(pa.array(texts, pa.string()), self._steps)
        for text, deltas in zip(texts, deltas_per_text):
            counts = lengths_to_offsets(np.frombuffer(deltas.as_py(), np.int16))
            # The last character of a whitespace run goes to the next piece, unless the text ends
            # there, so recount the prefix that ends with the run.
            for run in _WHITESPACE_RUN_RE.finditer(text):
                counts[run.end()] = counts[run.start()] + self._count_run(
                    run[0].encode()
                )
            yield counts

    def _count_piece(self, piece: bytes) -> int:
        last_tokens = np.array(self._prefixes.extend(piece))
        return len(
            self._prefixes.read_tokens(last_tokens, np.array([0, len(piece)]))[0]
        )

    def _steps(self, pieces: pa.Array) -> pa.Array:
        """Return the token count delta for each character of each piece."""
        last_tokens, offsets = self._prefixes.tables(pieces)
        # A prefix has one more token than its parent, the prefix without its last token.
        # Pointer jumping halves the length of these chains on each pass.
        parents = np.arange(len(last_tokens)) - self._prefixes.lengths[last_tokens]
        parents[parents < np.repeat(offsets[:-1], np.diff(offsets))] = -1
        counts = np.ones(len(last_tokens), np.int32)
        active = np.flatnonzero(parents >= 0)
        while len(active):
            counts[active] += counts[parents[active]]
            parents[active] = parents[parents[active]]
            active = active[parents[active] >= 0]
        contractions = np.flatnonzero(pc.is_in(pieces, pa.array(_LONG_CONTRACTIONS)))
        counts[offsets[contractions] + 1] = 2

        is_char_start = bytes_and_offsets(pieces)[0] & 0xC0 != 0x80
        char_ends = np.flatnonzero(np.roll(is_char_start, -1))
        counts = counts[char_ends]
        char_offsets = np.searchsorted(char_ends, offsets)
        deltas = np.diff(counts, prepend=0)
        deltas[char_offsets[:-1]] = counts[char_offsets[:-1]]
        return pack_rows(deltas.astype(np.int16), char_offsets)
