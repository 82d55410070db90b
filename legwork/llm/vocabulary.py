"""Load byte-level BPE vocabularies from rank files and `tokenizers` JSON files."""

import base64
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import regex
import tiktoken
import tokenizers

from legwork.llm.pieces import all_characters

_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary with tokens indexed by id, which is also their merge rank.

    `specials` are strings that each map to one token and are excluded from merges. The two rows of
    `halves` hold the ids of each token's merge pair; a single-byte token has its own id.
    `unassigned` holds the letters and digits that are newer than the Unicode tables of the file
    format's tokenizer library, which therefore splits them like symbols.

    The other arrays form an Aho-Corasick automaton that finds the tokens ending a text. Each state
    is a token prefix, and `steps` packs its parent state and transition byte into one integer.
    `fallback` is a state's failure link (its longest proper suffix that is a state), and `longest`
    its longest suffix that is a token. `shorter` is a token's longest proper suffix that is a token.
    """

    tokens: list[bytes]
    specials: dict[str, int]
    unassigned: str
    halves: np.ndarray
    steps: np.ndarray
    fallback: np.ndarray
    longest: np.ndarray
    shorter: np.ndarray


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a `.tiktoken` or `.json` file from `directory`, which defaults to TOKENIZER_DIR.

    The file is read on the driver and sent to the tasks, so executors need no local copy.
    """
    return _load(Path(directory or os.environ["TOKENIZER_DIR"], filename))


@lru_cache(maxsize=4)
def _load(path: Path) -> Vocabulary:
    ranks, special_tokens = (
        _read_json(path) if path.suffix == ".json" else (_read_ranks(path), {})
    )
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError(
            f"{path.name}: ordinary tokens must be numbered from 0 without gaps."
        )
    if any(bytes([code]) not in ranks for code in range(256)):
        raise ValueError(
            f"{path.name}: a byte-level vocabulary has a token for every byte."
        )
    prefixes = sorted(
        {token[:end] for token in tokens for end in range(len(token) + 1)}
    )
    states = {prefix: i for i, prefix in enumerate(prefixes)}
    return Vocabulary(
        tokens,
        special_tokens,
        _find_unassigned_chars(path),
        halves=np.array([_find_merge_pair(token, ranks) for token in tokens]).T.copy(),
        steps=np.array(
            [-1, *(states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:])]
        ),
        fallback=np.array([_longest_suffix(prefix[1:], states) for prefix in prefixes]),
        longest=np.array([_longest_suffix(prefix, ranks) for prefix in prefixes]),
        shorter=np.array([_longest_suffix(token[1:], ranks) for token in tokens]),
    )


def _find_unassigned_chars(path: Path) -> str:
    """Return the letters and digits unknown to the tokenizer library's regex engine."""
    alphanumerics = regex.sub(_NON_ALPHANUMERIC_PATTERN, "", all_characters())
    if path.suffix == ".json":
        pattern = tokenizers.Regex(_NON_ALPHANUMERIC_PATTERN)
        matcher = tokenizers.pre_tokenizers.Split(pattern, "removed", invert=True)
        return "".join(match for match, _ in matcher.pre_tokenize_str(alphanumerics))
    # Without merges, an encoding is just the bytes of the pattern's matches.
    byte_ranks = {bytes([code]): code for code in range(256)}
    matcher = tiktoken.Encoding(
        "bytes",
        pat_str=_NON_ALPHANUMERIC_PATTERN,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return bytes(matcher.encode_ordinary(alphanumerics)).decode()


def _longest_suffix(data: bytes, ids: dict[bytes, int]) -> int:
    while data and data not in ids:
        data = data[1:]
    return ids.get(data, -1)


def _read_ranks(path: Path) -> dict[bytes, int]:
    lines = map(bytes.split, path.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _read_json(path: Path) -> tuple[dict[bytes, int], dict[str, int]]:
    config = json.loads(path.read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError(
            f"{path.name}: only byte-level BPE on unchanged text is supported."
        )
    # The format stores printable bytes as is and maps the rest to code points starting at U+0100.
    printable = [
        code for code in range(256) if chr(code).isprintable() and chr(code) != " "
    ]
    non_printable = [code for code in range(256) if code not in printable]
    char_to_byte = {chr(code): code for code in printable}
    char_to_byte |= {chr(256 + i): code for i, code in enumerate(non_printable)}
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in special_tokens
    }
    return ranks, special_tokens


def _find_merge_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Find a token's merge pair by replaying earlier merges on its bytes; two parts must remain."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        merge_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        i = merge_ranks.index(min(merge_ranks))
        if merge_ranks[i] >= token_rank:
            raise ValueError(
                f"Token {token_rank} is not a merge of two earlier tokens."
            )
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[-1]]
