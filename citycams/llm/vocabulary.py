"""Byte-level BPE vocabularies read from a tokenizer's JSON file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: How byte-level BPE cuts a text before merging: contractions, words, numbers,
#: other signs (each with one leading space at most) and white space.
PIECE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DEFAULT_FILE = "byte_bpe_50k.json"


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves and number
    the other bytes upward from character 256."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, merge rules by rank, and the special tokens."""

    token_bytes: list[bytes]
    special: dict[str, int]
    byte_ids: np.ndarray
    left: list[int]
    right: list[int]
    merged: list[int]

    def ranks(self) -> dict[bytes, int]:
        """Ids of all ordinary tokens by their bytes."""
        specials = set(self.special.values())
        return {token: i for i, token in enumerate(self.token_bytes) if i not in specials}


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    to_byte = _byte_of_character()
    ids = data["model"]["vocab"]
    special = {token["content"]: token["id"] for token in data["added_tokens"]}
    token_bytes = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, i in ids.items():
        token_bytes[i] = bytes(to_byte[c] for c in token)
    for token, i in special.items():
        token_bytes[i] = token.encode()
    rules = [rule.split(" ") if isinstance(rule, str) else rule for rule in data["model"]["merges"]]
    byte_ids = np.zeros(256, np.int64)
    for character, byte in to_byte.items():
        byte_ids[byte] = ids[character]
    return Vocabulary(
        token_bytes,
        special,
        byte_ids,
        [ids[a] for a, _ in rules],
        [ids[b] for _, b in rules],
        [ids[a + b] for a, b in rules],
    )
