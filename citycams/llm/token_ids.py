"""Fast token ids for whole texts."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken

from citycams.llm.pair_index_bpe import encoder
from citycams.llm.vocabulary import PIECE_PATTERN, load_vocabulary

#: ``tiktoken`` cuts texts with a pattern that runs out of stack on white space of about ten
#: times this length.
LONG_BLANKS = 100_000
_BLANKS = re.compile(r"\s+")


@lru_cache(maxsize=2)
def token_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids under a tokenizer's JSON file.

    The ids are those of the ``tokenizers`` library for the same file without
    added special tokens.  The rules run in ``tiktoken``, which takes a quarter of
    the time on texts with many rare words.  Texts with very long white space take the
    encoder that cuts texts without looking back.
    """
    vocabulary = load_vocabulary(path)
    encoding = tiktoken.Encoding(
        path, pat_str=PIECE_PATTERN, mergeable_ranks=vocabulary.ranks(), special_tokens=vocabulary.special
    )

    def encode(text: str) -> np.ndarray:
        if len(text) >= LONG_BLANKS and any(m.end() - m.start() >= LONG_BLANKS for m in _BLANKS.finditer(text)):
            return np.frombuffer(encoder(path).encode([text])[0], "<u4")
        return encoding.encode_to_numpy(text, allowed_special="all")

    return encode
