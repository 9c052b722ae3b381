"""Words, shingles and their 64-bit hashes, computed from Arrow text buffers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything but ASCII letters, digits and characters beyond ASCII parts terms.
_SIGN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


#: One random value per byte; A to Z share those of a to z.
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE[65:91] = _BYTE[97:123]


def _power(base: np.uint64, size: int) -> np.ndarray:
    """``base`` to the powers 0, 1, .. size - 1, modulo 2**64."""
    if len(_powers[base]) < size:
        factors = np.full(size, base)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:size]


@dataclass(frozen=True)
class Words:
    """The words of several texts: hashes, byte spans, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_bytes: np.ndarray
    _sums: np.ndarray

    def beginnings(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word."""
        return _run_hashes(self._sums, self.starts, np.minimum(self.starts + size, self.ends))


def _run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte runs from running sums of byte values times powers."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def hashes_of_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs of values from each start up to its end (exclusive)."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return _run_hashes(sums, starts, ends)


def words_of(texts: pa.Array) -> Words:
    """The words of texts that ASCII white space parts."""
    return _runs_outside(texts, _SPACE)


def terms_of(texts: pa.Array) -> Words:
    """The words of texts without the signs around them."""
    return _runs_outside(texts, _SIGN)


def signs_of(texts: pa.Array) -> Words:
    """The runs of signs and white space between the words of texts."""
    return _runs_outside(texts, ~_SIGN)


def _runs_outside(texts: pa.Array, parting: np.ndarray) -> Words:
    """Cut texts at the bytes marked in ``parting`` and hash each run between them,
    with A to Z in lower case.

    Null texts have no words.  Byte spans count from the first text's first byte;
    ``text_bytes`` holds where each text begins, and the end of the last one.
    """
    texts = pc.fill_null(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, "")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    text = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    inside = ~parting[text]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = edges[:-1][edges[:-1] < len(text)]
    first[begins] = inside[begins]
    closes = edges[1:][edges[1:] > 0] - 1
    last[closes] = inside[closes]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE[text] * _power(_BASE, len(text)), out=sums[1:])
    return Words(_run_hashes(sums, starts, ends), starts, ends, np.searchsorted(starts, edges), edges, sums)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the bounds of each text's runs.

    A text with fewer words is one run; a text without words has none.
    """
    counts = np.diff(words.bounds)
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    runs = padded[: len(words.hashes)].copy()
    room = np.repeat(words.bounds[1:], counts) - np.arange(len(runs))  # words left in the text
    for step in range(1, size):
        following = padded[step : step + len(runs)]
        runs = np.where(room > step, runs * _BASE + following, runs * _INVERSE)
    whole = (room >= size) | (room == np.repeat(counts, counts))
    bounds = np.append(0, np.cumsum(np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)))
    return mix(runs[whole]), bounds


def distinct_sets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text, one after another, and their bounds."""
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    return (
        np.concatenate(sets) if sets else np.zeros(0, np.uint64),
        np.append(0, np.cumsum([len(s) for s in sets], dtype=np.int64)),
    )
