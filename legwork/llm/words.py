"""Vectorized word splitting and hashing for text columns, with no Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from legwork.llm.arrays import distinct, mix64, lengths_to_offsets, concat_ranges

# Sets of word separator bytes. All are ASCII, so a multi-byte UTF-8 character is never split.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in order, as spans of `data`. Text i has `counts[i]` words."""

    data: bytes
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def strings(self) -> pa.Array:
        word_bytes = np.frombuffer(self.data, np.uint8)[self.inside]
        offsets = lengths_to_offsets(self.lengths).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        return pa.Array.from_buffers(pa.string(), len(self.lengths), buffers)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def split_words(texts: pa.Array, separators: bytes, lower: bool = True) -> Words:
    """Split texts into words on separator bytes. Only A-Z are lowercased; NULL yields no words."""
    encoded_texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    data = b" ".join([b"", *encoded_texts, b" " * 8])
    data = data.lower() if lower else data
    is_word_byte = bytes(code not in separators for code in range(256))
    word_mask = np.frombuffer(data.translate(is_word_byte), bool)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts = boundaries[0::2] + 1
    lengths = boundaries[1::2] - boundaries[0::2]
    word_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded_texts])
    )
    return Words(data, word_mask, starts, lengths, np.diff(word_offsets))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each full span. `data` must end with eight bytes of padding."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * _HASH_MULTIPLIER
    long_spans = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, block_counts)
    block_offsets = 8 * concat_ranges(1, block_counts)
    tail_blocks = uint64_view[starts[span_ids] + block_offsets]
    tail_blocks &= _BYTE_MASKS[np.minimum(lengths[span_ids] - block_offsets, 8)]
    tail_blocks = mix64(
        mix64(tail_blocks) + block_offsets.astype(np.uint64) * _HASH_MULTIPLIER
    )
    hashes[long_spans] += np.add.reduceat(
        tail_blocks, lengths_to_offsets(block_counts)[:-1]
    )
    return hashes


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct hashes of shingles of `width` whitespace-separated words.

    A text with fewer words yields one shingle of all its words; a text with no words yields none.
    """
    words = split_words(texts, WHITE_SPACE)
    # Zero-pad each text so that shingles never cross into the next one.
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        shingles *= _HASH_MULTIPLIER
        shingles += padded[shift : shift + len(shingles)]
    shingles = mix64(shingles)
    sizes = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return [
        distinct(shingles[start : start + size]) for start, size in zip(offsets, sizes)
    ]
