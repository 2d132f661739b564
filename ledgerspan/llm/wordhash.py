"""Hashes of all words and word windows of a batch of texts, computed with numpy.

Texts are joined into one byte array, in slices of bounded size, and every
step works on the whole slice. Word hashes are differences of a running
polynomial sum, so their cost does not depend on word length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

#: A slice ends once it holds so many characters; a longer text forms a slice of its own.
SLICE_CHARS = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)

#: Byte classes: white space separates words; runs of letters and digits, and of other symbols, can be told apart.
SPACE, LETTER, SYMBOL = 0, 1, 2
_CLASS = np.full(256, SYMBOL, np.uint8)
_CLASS[[32, 9, 10, 11, 12, 13]] = SPACE
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _CLASS[_low:_high] = LETTER
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """The words of some texts in order: hash, number of the text, and byte span within the joined slice."""

    first: int
    texts: int
    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    sums: np.ndarray

    def bounds(self) -> np.ndarray:
        """Where each text's words begin, with one more entry for the end."""
        return np.searchsorted(self.text, np.arange(self.texts + 1))

    def prefixes(self, size: int) -> np.ndarray:
        """Hash of each word's first ``size`` bytes; the whole word's if it is shorter."""
        return _span_hash(self.sums, self.start, np.minimum(self.end, self.start + size))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a hash's entropy over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _running_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, len(values)), dtype=np.uint64)])


def _span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, len(sums))[start])


def slices(texts: Iterable[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Texts in order, as lists of bounded size with the number of their first; null becomes empty."""
    part, size, first = [], 0, 0
    for i, text in enumerate(texts):
        part.append(text if isinstance(text, str) else "")
        size += len(part[-1])
        if size >= SLICE_CHARS:
            yield first, part
            part, size, first = [], 0, i + 1
    if part:
        yield first, part


def hashed_words(texts: Iterable[str | None], lower: bool = True, split_symbols: bool = False) -> Iterator[Words]:
    """The words of each slice of texts.

    A word is a run of bytes that are not ASCII white space; with
    ``split_symbols``, runs of letters and digits and runs of symbols are
    words of their own. ``lower`` turns A-Z into a-z first.
    """
    for first, part in slices(texts):
        encoded = [text.encode("utf-8", "surrogatepass") for text in part]
        data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
        data = _LOWER[data] if lower else data
        kind = _CLASS[data]
        if not split_symbols:
            kind = np.minimum(kind, 1)
        start = np.flatnonzero(np.diff(kind, prepend=np.uint8(SPACE)) != 0)
        end = np.append(start[1:], len(data))
        start, end = (x[kind[start] != SPACE] for x in (start, end))
        sums = _running_sums(_VALUES[data])
        ends = np.cumsum([len(text) + 1 for text in encoded])
        yield Words(
            first, len(part), _span_hash(sums, start, end), np.searchsorted(ends, start, "right"), start, end, kind[start], sums
        )


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; empty if there are fewer."""
    count = max(0, len(words) - size + 1)
    start = np.arange(count)
    return _span_hash(_running_sums(words), start, start + size)
