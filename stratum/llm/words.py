"""Words and rolling hashes of many texts at once, on numpy byte arrays.

Words are the longest runs without space, tab, line feed, vertical tab, form
feed or carriage return. These characters are single bytes in UTF-8 and never
part of another character, so the UTF-8 bytes can be split directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np

BLANKS = " \t\n\x0b\x0c\r"
_BLANK = np.isin(np.arange(256), np.frombuffer(BLANKS.encode(), np.uint8))
_BASE = np.uint64(0x5851F42D4C957F2D)
#: Bytes hashed at once, which bounds the working memory of a very long text.
_BLOCK = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    h = h.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h ^= h >> np.uint64(shift)
        h *= np.uint64(factor)
    h ^= h >> np.uint64(31)
    return h


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of values; runs follow each other without a gap."""
    sizes = np.diff(starts, append=len(values))
    terms = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    terms ^= terms >> np.uint64(29)
    place = np.arange(len(values), dtype=np.int32) - np.repeat(starts.astype(np.int32), sizes)
    terms *= _powers(int(sizes.max(initial=1)))[place]
    return mix(np.add.reduceat(terms, starts) + sizes.astype(np.uint64)) if len(starts) else np.empty(0, np.uint64)


@dataclass
class Words:
    """The words of several texts in order; text i has words first[i] to first[i + 1]."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``prefix`` characters."""
        data, out = np.frombuffer(self.data, np.uint8), np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            to = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + _BLOCK)))
            block = data[self.starts[at] : self.ends[to - 1]]
            sizes = self.ends[at:to] - self.starts[at:to]
            begins = np.cumsum(sizes) - sizes
            inner = block[~_BLANK[block]]
            place = np.arange(len(inner)) - np.repeat(begins, sizes)
            terms = _BYTE[inner] * _powers(int(sizes.max()))[place]
            if prefix is not None:
                lead = np.cumsum((inner & 0xC0) != 0x80)
                terms[lead - np.repeat(lead[begins] - 1, sizes) > prefix] = 0
            out[at:to] = np.add.reduceat(terms, begins)
            at = to
        return mix(out)

    def kept(self, keep: np.ndarray) -> list[bytes]:
        """Each text's kept words, joined by one space."""
        out = []
        for i, (a, b) in enumerate(zip(self.first[:-1].tolist(), self.first[1:].tolist(), strict=True)):
            words = self.data[self.offsets[i] : self.offsets[i + 1]].split()
            out.append(b" ".join(words if keep[a:b].all() else compress(words, keep[a:b].tolist())))
        return out


def split_words(texts: Iterable[str | None]) -> Words:
    """Find the words of each text; a null text has none."""
    parts = [(t or "").encode() for t in texts]
    data = b" ".join(parts)
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = _BLANK[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([0, *(len(p) + 1 for p in parts)])
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def rolling(values: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` neighbouring values, by doubling."""
    if len(values) < n:
        return np.empty(0, np.uint64)
    out, done, run, size, power = None, 0, values.astype(np.uint64), 1, _BASE
    while True:
        if n & size:
            if out is None:
                out = run
            else:
                count = len(values) - done - size + 1
                out = out[:count] * power + run[done : done + count]
            done += size
        if done == n:
            return mix(out)
        run = run[:-size] * power + run[size:]
        power, size = np.uint64(int(power) ** 2 % 2**64), size * 2


def chunks(batch: list, weight, most: int = 1_000_000) -> Iterator[slice]:
    """Cut a list into neighbouring parts of about ``most`` total weight."""
    at, total = 0, 0
    for i, x in enumerate(batch):
        total += weight(x)
        if total >= most:
            yield slice(at, i + 1)
            at, total = i + 1, 0
    if at < len(batch):
        yield slice(at, len(batch))
