"""Sets of hashed shingles for a batch of texts, computed with numpy.

Texts are lower-cased in A-Z only and hashed as UTF-8. A word is a run of
characters other than space and the control characters tab to carriage return.
Hashes have 64 bits; two different shingles of one corpus share a hash with a
chance of about n^2 / 2^65 for n shingles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_EMPTY = np.empty(0, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up, self.down = _powers(_BASE, _SLICE + 1), _powers(_INVERSE, _SLICE + 1)

    def reach(self, n: int) -> None:
        if n >= len(self.up):
            self.up, self.down = _powers(_BASE, n + 1), _powers(_INVERSE, n + 1)


_powers_table: _Powers | None = None


def _table(n: int) -> _Powers:
    global _powers_table
    if _powers_table is None:
        _powers_table = _Powers()
    _powers_table.reach(n)
    return _powers_table


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums of the byte codes times the powers of the base, before each position."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _table(len(data)).up[: len(data)], out=sums[1:])
    return sums


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _table(len(sums)).down[starts] + (ends - starts).astype(np.uint64))


def _word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word of a lower-cased text, in order."""
    found, at = [], 0
    while at < len(text):
        data = np.frombuffer(text, np.uint8, min(_SLICE, len(text) - at), at)
        space = _IS_SPACE[data]
        if at + len(data) < len(text):  # end the slice after a word
            gaps = np.flatnonzero(space)
            if not len(gaps):  # one word fills the slice: take it whole
                end = next((i for i in range(at + len(data), len(text)) if _IS_SPACE[text[i]]), len(text))
                data = np.frombuffer(text, np.uint8, end - at, at)
                space = _IS_SPACE[data]
            else:
                data, space = data[: gaps[-1] + 1], space[: gaps[-1] + 1]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True]))))
        found.append(_span_hashes(_prefix_sums(data), edges[0::2], edges[1::2]))
        at += len(data)
    return np.concatenate(found) if found else _EMPTY


def _combine(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of `width` words."""
    n = len(words) - width + 1
    total = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(_powers(_BASE, width + 1)[1:]):
        total += words[i : i + n] * factor
    return mix(total)


def _batches(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as lower-cased bytes in groups of about one slice, with each group's first index."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass").lower()
        if group and size + len(raw) > _SLICE:
            yield first, group
            first, group, size = i, [], 0
        group.append(raw)
        size += len(raw) + 1
    if group:
        yield first, group


def word_shingle_sets(texts: Sequence[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's `width`-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words, or null, has none.
    """
    for _, group in _batches(texts):
        words = _word_hashes(b" ".join(group))
        bounds = np.cumsum([0, *(len(raw.split()) for raw in group)])
        runs = _combine(words, width) if len(words) >= width else _EMPTY
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - start >= width:
                yield np.unique(runs[start : end - width + 1])
            elif end > start:
                yield _combine(words[start:end], end - start) ^ np.uint64(end - start)
            else:
                yield _EMPTY


def min_hashes(lines: Sequence[bytes], width: int, count: int) -> np.ndarray:
    """`count` MinHash values for each line, over its runs of `width` bytes.

    Every line must have at least `width` bytes.
    """
    data = np.frombuffer(b"".join(lines), np.uint8)
    ends = np.cumsum([len(x) for x in lines])
    starts = np.concatenate(([0], ends[:-1]))
    sums = _prefix_sums(data)
    runs = (mix((sums[width:] - sums[:-width]) * _table(len(data)).down[: len(sums) - width]) >> np.uint64(32)).astype(np.uint32)
    # Runs that cross from one line to the next are left out.
    inside = np.ones(len(runs), dtype=bool)
    for i in range(1, width):
        inside[ends[:-1] - i] = False
    runs, starts = runs[inside], starts - np.arange(len(lines)) * (width - 1)
    factors = np.random.default_rng(21).integers(1, 1 << 32, count, dtype=np.uint32) | np.uint32(1)
    found, hashed = np.empty((count, len(lines)), dtype=np.uint32), np.empty_like(runs)
    for factor, least in zip(factors, found, strict=True):
        np.multiply(runs, factor, out=hashed)
        np.minimum.reduceat(hashed, starts, out=least)
    return found.T
