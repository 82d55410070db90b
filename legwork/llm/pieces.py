"""Pre-tokenization: split text into the pieces that byte-level BPE encodes independently."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from legwork.llm.arrays import slice_by_weight, bytes_and_offsets, pack_rows

# Pre-tokenization pattern used by the 50k byte-level vocabularies.
PIECE_RE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Larger slices have a higher share of duplicate pieces, so deduplication saves more work.
PIECE_SLICE_BYTES = 1 << 22

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_SPLIT_BYTES = 1 << 18


def all_characters() -> str:
    """Return a string of every Unicode code point, in order."""
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


class PieceSplitter:
    """Vectorized equivalent of `PIECE_RE` that splits a whole column using character classes.

    Characters in `unassigned` are treated as neither letters nor digits.
    """

    def __init__(self, unassigned: str = ""):
        characters = all_characters()
        self._classes = np.full(len(characters), _OTHER, np.uint8)
        for char_class, pattern in {
            _LETTER: r"\p{L}+",
            _NUMBER: r"\p{N}+",
            _SPACE: r"\s+",
        }.items():
            for match in regex.finditer(pattern, characters):
                self._classes[match.start() : match.end()] = char_class
        self._classes[np.frombuffer(unassigned.encode("utf-32-le"), "<u4")] = _OTHER

    def map(self, texts: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Apply `func` to the pieces and concatenate the resulting bytes for each text.

        `func` is called once, with the distinct pieces.
        """
        chunks = slice_by_weight(pc.binary_length(texts).to_numpy(), _SPLIT_BYTES)
        pieces, offsets_by_chunk = zip(*(self.split(texts[chunk]) for chunk in chunks))
        encoded = pa.concat_arrays(pieces).dictionary_encode()
        results = func(encoded.dictionary)
        outputs = []
        start = 0
        for text_offsets in offsets_by_chunk:
            data, offsets = bytes_and_offsets(
                results.take(encoded.indices.slice(start, text_offsets[-1]))
            )
            outputs.append(pack_rows(data, offsets[text_offsets]))
            start += text_offsets[-1]
        return pa.concat_arrays(outputs)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pieces in order and each text's offset into them, ending with the total."""
        data, offsets = bytes_and_offsets(texts)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        code_points = np.frombuffer(
            (str(data, "utf-8") + "  ").encode("utf-32-le"), "<u4"
        )
        classes = self._classes.take(code_points)
        is_text_start = np.zeros(len(code_points), bool)
        is_text_start[np.searchsorted(char_offsets, offsets)] = True

        # A piece starts where the character class changes. The last whitespace character before a
        # word is split from its run, and is prepended to the word if it is a plain space.
        is_piece_start = is_text_start.copy()
        is_piece_start[1:] |= classes[1:] != classes[:-1]
        is_last_whitespace = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_start[1:]
        )
        is_piece_start[:-1] |= is_last_whitespace
        is_piece_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start)
        for suffix in _CONTRACTIONS if len(apostrophes) else ():
            matches = apostrophes
            for i, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + i] == letter) & ~is_text_start[matches + i]
                ]
            is_piece_start[matches + 1] = False
            is_piece_start[matches + 1 + len(suffix)] = True

        starts = char_offsets[np.flatnonzero(is_piece_start)]
        return pack_rows(data, starts), np.searchsorted(starts, offsets)
