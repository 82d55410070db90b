"""Positional inverted index for phrase and proximity search over a corpus.

The index is partitioned by document: each row is a segment holding the postings for a few megabytes
of whole documents. Neither indexing nor searching shuffles postings, and frequent words are spread
across all segments, so they cause no skew. Words are runs of letters, digits and non-ASCII
characters, with A-Z lower-cased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, octet_length

from legwork.llm.arrays import (
    slice_by_weight,
    lengths_to_offsets,
    lengths_to_sequence_ids,
    concat_ranges,
)
from legwork.llm.frames import (
    Batches,
    select_texts_with_ids,
    set_default_batch_size,
    search_in_blocks,
    slice_text_batches,
)
from legwork.llm.words import NOT_ALPHANUMERIC, split_words
from legwork.sources.folders import scratch_folder

# Positions are word offsets within the segment, stored as 32-bit integers grouped by term.
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, doc_words array<long>, terms array<string>, frequencies array<int>,"
    " positions binary"
)
# Rows are large and dissimilar, so flush row groups early to limit reader memory usage.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(1 << 23),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}
_CANDIDATES_PER_STEP = 1 << 19
_POSITION_BITS = 32


def build_index(
    docs: DataFrame, location: str | None = None, segment_bytes: int = 1 << 22
) -> DataFrame:
    """Index every word of `docs` into a new `location`, or a scratch folder, and return the index.

    NULL text is treated as empty. Rows with a NULL `doc_id` are dropped.
    """

    def build_segments(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, segment_bytes):
            words = split_words(batch["text"], NOT_ALPHANUMERIC)
            encoded = words.strings().dictionary_encode()
            term_ids = encoded.indices.to_numpy().astype(np.int64)
            postings = np.sort((term_ids << _POSITION_BITS) + np.arange(len(term_ids)))
            columns = {
                "doc_ids": batch["doc_id"],
                "doc_words": words.counts,
                "terms": encoded.dictionary,
                "frequencies": np.bincount(term_ids).astype(np.int32),
            }
            row = {
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in columns.items()
            }
            yield pa.record_batch(
                row | {"positions": [postings.astype("<u4").tobytes()]}
            )

    spark = docs.sparkSession
    set_default_batch_size(spark)
    location = location or f"{scratch_folder(spark, 'phrase-index')}/segments"
    segments = select_texts_with_ids(docs).mapInArrow(build_segments, _SEGMENT_SCHEMA)
    segments.write.options(**_PARQUET_OPTIONS).parquet(location)
    return read_index(spark, location)


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Load an existing index to check more test sets without rescanning the corpus."""
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(location)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return `doc_id` and `n_words` for every indexed row, without reading any postings."""
    return index.select(inline(arrays_zip("doc_ids", "doc_words"))).toDF(
        "doc_id", "n_words"
    )


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Search for windows of `items` (`item_id`, `text`); return `doc_id`, `item_id`, `start`, `end`.

    A window is `window` consecutive words, or the entire item if shorter; items without words are
    skipped. A window matches where its words appear in order with at most `slop` intervening words,
    so 0 requires the exact phrase. With slop, each occurrence of the window's first word yields its
    shortest match. Overlapping matches for an item are merged into one span of 0-based word
    offsets, with `end` exclusive. Items are searched in blocks of about `block_bytes` of text. The
    result is materialized, so it remains valid after the index is deleted.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            "A window has at least one word, and the slop cannot be negative."
        )

    def search_segments(batches: Batches, block: pa.Table) -> Batches:
        item_ids = block["item_id"].combine_chunks()
        terms, window_groups = _build_word_windows(
            block["text"].combine_chunks(), window
        )
        for batch in batches:
            for row_idx in range(len(batch)):
                segment = _Segment(batch, row_idx)
                local_ids = (
                    pc.index_in(terms, segment.terms)
                    .fill_null(-1)
                    .to_numpy()
                    .astype(np.int64)
                )
                for window_items, windows in window_groups:
                    item_idx, start, end = segment.spans(
                        window_items, local_ids[windows], slop
                    )
                    doc_idx = segment.document_at(start)
                    offset = segment.doc_starts[doc_idx]
                    yield pa.record_batch(
                        [
                            segment.doc_ids[doc_idx],
                            item_ids.take(item_idx),
                            start - offset,
                            end - offset,
                        ],
                        ["doc_id", "item_id", "start", "end"],
                    )

    id_type = items.schema["item_id"].dataType.simpleString()
    return search_in_blocks(
        index,
        items.select("item_id", "text").filter("text IS NOT NULL"),
        octet_length("text") + 8,
        block_bytes,
        search_segments,
        f"doc_id long, item_id {id_type}, start long, end long",
    )


def _build_word_windows(
    texts: pa.Array, window: int
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the term dictionary and an (item indices, term ID matrix) pair per window length."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(words.counts)
    lengths = np.minimum(words.counts, window)
    groups = []
    for length in np.unique(lengths[lengths > 0]):
        items = np.flatnonzero(lengths == length).astype(np.int32)
        counts = words.counts[items] - length + 1
        rows = term_ids[
            concat_ranges(offsets[items], counts)[:, None] + np.arange(length)
        ]
        rows = np.unique(np.column_stack([np.repeat(items, counts), rows]), axis=0)
        groups.append((rows[:, 0].astype(np.int64), rows[:, 1:]))
    return encoded.dictionary, groups


class _Segment:
    """One row of the index, with its postings packed into a sorted array of (term, position) keys."""

    def __init__(self, batch: pa.RecordBatch, row_idx: int):
        self.terms = batch["terms"][row_idx].values
        self.doc_ids = batch["doc_ids"][row_idx].values.to_numpy()
        self.doc_starts = lengths_to_offsets(
            batch["doc_words"][row_idx].values.to_numpy()
        )
        self._frequencies = batch["frequencies"][row_idx].values.to_numpy()
        self._list_starts = lengths_to_offsets(self._frequencies)
        self._positions = np.frombuffer(batch["positions"][row_idx].as_buffer(), "<u4")
        postings = (
            lengths_to_sequence_ids(self._frequencies) << _POSITION_BITS
        ) + self._positions
        self._postings = np.append(postings, np.iinfo(np.int64).max)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, positions, "right") - 1

    def spans(self, items: np.ndarray, windows: np.ndarray, slop: int) -> np.ndarray:
        """Return each matched span's item, start and end. Terms not in the segment have ID -1."""
        has_all_terms = (windows >= 0).all(axis=1)
        matches = self._intersect(items[has_all_terms], windows[has_all_terms], slop)
        return _merge_overlaps(
            *np.concatenate([np.empty((3, 0), np.int64), *matches], axis=1)
        )

    def _intersect(
        self, items: np.ndarray, windows: np.ndarray, slop: int
    ) -> Iterator[np.ndarray]:
        freq_order = np.argsort(self._frequencies[windows], axis=1)
        rarest = windows[np.arange(len(windows)), freq_order[:, 0]]
        counts = self._frequencies[rarest]
        for chunk in slice_by_weight(
            counts, max(_CANDIDATES_PER_STEP // (slop + 1), 1)
        ):
            window_idx = chunk.start + lengths_to_sequence_ids(counts[chunk])
            anchor = self._positions[
                concat_ranges(self._list_starts[rarest[chunk]], counts[chunk])
            ]
            start = anchor - freq_order[window_idx, 0]
            # Every other term must have a posting within `slop` of `start + offset`.
            for rank in range(1, windows.shape[1]):
                offset = freq_order[window_idx, rank]
                next_pos = self._next(
                    windows[window_idx, offset], start + offset - slop
                )
                in_range = next_pos <= start + offset + slop
                window_idx = window_idx[in_range]
                start = start[in_range]
            end = start + windows.shape[1]
            if slop:
                window_idx, start, end = self._in_order(
                    windows, window_idx, start, slop
                )
            same_doc = self.document_at(start) == self.document_at(end - 1)
            yield _merge_overlaps(
                items[window_idx[same_doc]], start[same_doc], end[same_doc]
            )

    def _in_order(
        self,
        windows: np.ndarray,
        window_idx: np.ndarray,
        max_start: np.ndarray,
        slop: int,
    ):
        """Greedily match the terms in order from each start position that `slop` allows."""
        window_idx = np.repeat(window_idx, slop + 1)
        start = end = (max_start[:, None] - np.arange(slop + 1)).ravel()
        for offset in range(windows.shape[1]):
            next_pos = self._next(windows[window_idx, offset], end)
            in_range = next_pos <= start + offset + (slop if offset else 0)
            window_idx = window_idx[in_range]
            start = start[in_range]
            end = next_pos[in_range] + 1
        return window_idx, start, end

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or an out-of-range value."""
        base = term_ids << _POSITION_BITS
        return self._postings[np.searchsorted(self._postings, base + positions)] - base


def _merge_overlaps(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    order = np.lexsort((starts, items))
    items = items[order]
    starts = starts[order]
    ends = ends[order]
    base = items << _POSITION_BITS
    is_new_span = np.ones(len(items), bool)
    is_new_span[1:] = (base + starts)[1:] >= np.maximum.accumulate(base + ends)[:-1]
    first_idx = np.flatnonzero(is_new_span)
    return np.stack(
        [items[first_idx], starts[first_idx], np.maximum.reduceat(ends, first_idx)]
    )
