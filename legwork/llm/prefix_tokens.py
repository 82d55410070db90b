"""Byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that
re-encoding the pair leaves it unchanged. So every prefix has one valid last token: the one
compatible with the preceding prefix's last token. A table of last tokens encodes all prefixes.
"""

from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from legwork.llm.arrays import bytes_and_offsets
from legwork.llm.vocabulary import Vocabulary

# Below this many unfinished pieces, vectorization overhead outweighs the speedup.
_MIN_VECTORIZED_PIECES = 200


class PrefixTokenizer:
    """Builds tables in which entry i is the last token of the first i + 1 bytes of a piece.

    `tables` is vectorized across pieces, one byte per step. `extend` handles a single piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.lengths = np.array([len(token) for token in vocabulary.tokens])
        self._steps = pd.Index(vocabulary.steps)
        self._merges = np.flatnonzero(self.lengths > 1)
        self._merged = pd.Index(self._pair(*vocabulary.halves[:, self._merges]))
        self._may_follow = lru_cache(1 << 17)(self._pair_stays_apart)

    def tables(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated last-token tables and their offsets. Pieces must be non-empty."""
        data, offsets = bytes_and_offsets(pieces)
        last_tokens = np.zeros(len(data), np.int32)
        pos, ends = offsets[:-1], offsets[1:]
        prefix_ids = state = np.zeros(len(pos), np.int64)
        prefix_len = 0
        while len(pos) > _MIN_VECTORIZED_PIECES:
            # Deduplicate by prefix so that each shared entry is computed once.
            prefix_ids, unique_prefixes = pd.factorize(prefix_ids << 8 | data[pos])
            unique_idx = np.empty(len(unique_prefixes), np.int64)
            unique_idx[prefix_ids] = np.arange(len(pos))
            state = self._advance(state[unique_idx], data[pos[unique_idx]])
            prefix_len += 1
            last_tokens[pos] = self._valid_tokens(
                state, pos[unique_idx], prefix_len, last_tokens
            )[prefix_ids]
            active = np.flatnonzero(pos + 1 < ends)
            pos = pos[active] + 1
            ends = ends[active]
            prefix_ids = prefix_ids[active]
            state = state[prefix_ids]
        for start, end in zip(pos - prefix_len, ends):
            prefix_table = last_tokens[start : start + prefix_len].tolist()
            last_tokens[start:end] = self.extend(
                data[start:end].tobytes(), prefix_table
            )
        return last_tokens, offsets

    def extend(self, piece: bytes, prefix_table: Sequence[int] = ()) -> list[int]:
        """Build a piece's last-token table, resuming from the entries in `prefix_table`."""
        table, token_to_id = list(prefix_table), self._ids
        for end in range(len(table) + 1, len(piece) + 1):
            for start in reversed(range(end)):
                token = token_to_id.get(piece[start:end])
                if token is not None and (
                    not start or self._may_follow(table[start - 1], token)
                ):
                    table.append(token)
                    break
            else:
                raise ValueError(
                    "The table does not belong to this text and vocabulary."
                )
        return table

    def read_tokens(
        self, last_tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack from the end of each table and return all tokens with per-piece offsets."""
        is_token_end = np.zeros(len(last_tokens), bool)
        starts, pos = offsets[:-1], offsets[1:] - 1
        while (active := pos >= starts).any():
            starts, pos = starts[active], pos[active]
            is_token_end[pos] = True
            pos = pos - self.lengths[last_tokens[pos]]
        token_ends = np.flatnonzero(is_token_end)
        return last_tokens[token_ends], np.searchsorted(token_ends, offsets)

    def _advance(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        next_state = self._steps.get_indexer(state << 8 | byte)
        if len(misses := np.flatnonzero(next_state < 0)):
            next_state[misses] = self._advance(
                self._vocabulary.fallback[state[misses]], byte[misses]
            )
        return next_state

    def _valid_tokens(
        self,
        state: np.ndarray,
        pos: np.ndarray,
        prefix_len: int,
        last_tokens: np.ndarray,
    ):
        """Find the valid last token of each `prefix_len`-byte prefix, trying the longest first."""
        tokens = self._vocabulary.longest[state]
        pending = np.flatnonzero(self.lengths[tokens] < prefix_len)
        while len(pending):
            right = tokens[pending]
            left = last_tokens[pos[pending] - self.lengths[right]].astype(np.int64)
            codes, pairs = pd.factorize(self._pair(left, right))
            pending = pending[
                ~self._stay_apart(*np.divmod(pairs, len(self.lengths)))[codes]
            ]
            tokens[pending] = self._vocabulary.shorter[tokens[pending]]
        return tokens

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair is compatible.

        Undo both tokens' merges, latest first, checking that no cross-boundary merge has priority.
        """
        left_child, right_child = self._vocabulary.halves
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = len(self.lengths)
        while len(pending):
            merge_idx = self._merged.get_indexer(self._pair(left, right))
            compatible[pending] = (merge_idx < 0) | (
                self._merges[merge_idx] >= rank_limit
            )
            active = compatible[pending] & (
                self.lengths[left] + self.lengths[right] > 2
            )
            pending = pending[active]
            left = left[active]
            right = right[active]
            undo_left = (self.lengths[left] > 1) & (
                (left > right) | (self.lengths[right] == 1)
            )
            # Equal-rank merges apply left to right, so a boundary merge wins a tie with `right`.
            rank_limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, right_child[left], left)
            right = np.where(undo_left, right, left_child[right])
        return compatible

    def _pair_stays_apart(self, left: int, right: int) -> bool:
        tokens, (left_child, right_child) = (
            self._vocabulary.tokens,
            self._vocabulary.halves,
        )
        rank_limit = len(tokens)
        while self._ids.get(tokens[left] + tokens[right], rank_limit) >= rank_limit:
            if len(tokens[left]) > 1 and (left > right or len(tokens[right]) == 1):
                rank_limit, left = left, right_child.item(left)
            elif len(tokens[right]) > 1:
                rank_limit = right + 1
                right = left_child.item(right)
            else:
                return True
        return False

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * len(self.lengths) + right

    @cached_property
    def _ids(self) -> dict[bytes, int]:
        return {
            token: token_id for token_id, token in enumerate(self._vocabulary.tokens)
        }
