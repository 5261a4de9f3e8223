"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

Texts are cut into pieces without a regular expression. Every character has a
class, each class is a function from scanner state to scanner state, and such
functions compose associatively. So all blocks of a text run side by side, the
blocks' functions are combined by a prefix scan, and a second pass marks where
pieces begin. Pieces go through a cache; new ones are merged together in numpy,
always the pair of lowest rank first.

The pieces are those of this pattern, with ``\\s`` as Unicode white space::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Null texts encode as empty texts, an empty text has no ids, and strings that
look like special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stratum.llm.shared import with_fields
from stratum.llm.words import chunks, hash_runs

# Classes of characters: letter, number, other, inner white space, a space that
# joins what follows, another last white space, an apostrophe before a one- or
# two-letter ending, the gap between texts.
LETTER, NUMBER, OTHER, INNER, JOINING, LAST, SHORT, LONG, GAP = range(9)
# States: at a piece's start, within a run of each kind, after a joining space,
# one or two letters before the end of a contraction.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, JOINED, ONE_MORE, TWO_MORE = range(8)
_WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_LANE = 256
_NEVER = np.int32(2**31 - 1)
#: Characters or ids handled at once, which bounds the working memory of a very long text.
_AT_ONCE = 1 << 20
#: A piece always begins at a single space between other characters, so a text can be cut there.
_JOINT = re.compile(r"(?<=\S) (?=\S)")
#: Places for known pieces. A piece whose place is taken replaces the piece there.
_PLACES = 1 << 21


def _machine() -> tuple[list[int], list[bool]]:
    """For class * 8 + state: the next state, and whether a piece begins here."""
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, INNER: IN_BLANKS}
    begins = runs | {JOINING: JOINED, LAST: FRESH, SHORT: ONE_MORE, LONG: TWO_MORE, GAP: FRESH}
    step, cut = [0] * 72, [True] * 72
    for kind in range(9):
        run = IN_OTHERS if kind in (SHORT, LONG) else runs.get(kind)
        for state in range(8):
            at = kind * 8 + state
            step[at] = begins[kind]
            if kind == GAP:
                continue
            if state in (ONE_MORE, TWO_MORE):
                step[at], cut[at] = (FRESH if state == ONE_MORE else ONE_MORE), False
            elif run is not None and (state == run or state == JOINED and kind != INNER):
                step[at], cut[at] = run, False
    return step, cut


_STEP, _CUT = (bytes(x).ljust(256, b"\0") for x in _machine())


def _apply(table: bytes, at: np.ndarray) -> np.ndarray:
    """table[at] for arrays of bytes."""
    return np.frombuffer(bytearray(at.tobytes().translate(table)), np.uint8).reshape(at.shape)


@lru_cache(1)
def _character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    out[_WHITE] = INNER
    return out


def piece_bounds(points: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Where pieces begin in an array of code points; ``gaps`` are places between texts."""
    kinds = _character_classes()[points]
    kinds[gaps] = GAP
    after = np.append(kinds[1:], np.uint8(GAP))
    last = (kinds == INNER) & (after != INNER) & (after != GAP)
    kinds[last] = np.where(points[last] == 0x20, JOINING, LAST)
    quotes = np.flatnonzero(points == 0x27)
    if len(quotes):
        ahead = np.append(np.where(kinds == GAP, 0, points), [0, 0])
        one, two = ahead[quotes + 1], ahead[quotes + 2]
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        kinds[quotes[pairs]] = LONG

    lanes = -(-len(kinds) // _LANE)
    padded = np.full(lanes * _LANE, GAP, np.uint8)
    padded[: len(kinds)] = kinds
    steps = np.ascontiguousarray(padded.reshape(lanes, _LANE).T) * np.uint8(8)
    # What each lane makes of each state, then of the lanes before it together.
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], lanes, 1)
    for row in steps:
        maps = _apply(_STEP, maps + row)
    reach = 1
    while reach < lanes:
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].astype(np.intp), 0)
        reach *= 2
    state = np.append(np.uint8(FRESH), maps[FRESH, :-1])
    cuts = np.empty((_LANE, lanes), np.uint8)
    for i, row in enumerate(steps):
        at = state + row
        cuts[i], state = _apply(_CUT, at), _apply(_STEP, at)
    return np.flatnonzero(cuts.T.reshape(-1)[: len(kinds)])


def parts_of(text: str, most: int = _AT_ONCE) -> Iterator[str]:
    """Cut a text into parts that have the same pieces as the whole. A part is longer than ``most`` only where no cut is possible."""
    at = 0
    while len(text) - at > most and (found := _JOINT.search(text, at + most)):
        yield text[at : found.start()]
        at = found.start()
    yield text[at:]


class Codec:
    """Encodes and decodes by one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        self.of_bytes = np.array([ranks.get(bytes(x), _NEVER) for x in np.ndindex(256, 256)], np.int32).reshape(256, 256)
        by_id = dict(sorted((r, t) for t, r in ranks.items()))
        sizes = np.zeros(max(by_id) + 2, np.int64)
        for r, t in by_id.items():
            sizes[r + 1] = len(t)
        self.vocabulary, self.begins = np.frombuffer(b"".join(by_id.values()), np.uint8), np.cumsum(sizes)
        self.forget()

    def forget(self) -> None:
        """Empty the cache: the hash and number of the piece at each place, and all pieces' ids in a row."""
        self.known, self.number = np.zeros(_PLACES, np.uint64), np.zeros(_PLACES, np.int32)
        self.pool, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that two neighbours make, or _NEVER."""
        pair = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.merged[at], _NEVER)

    def _merge_long(self, piece: bytes) -> list[int]:
        ids = self.bytes[np.frombuffer(piece, np.uint8)]
        ranks = self.rank(ids[:-1], ids[1:])
        heap = [(r, i) for i, r in enumerate(ranks.tolist()) if r < _NEVER]
        heapq.heapify(heap)
        never = int(_NEVER)
        ids, n = ids.tolist(), len(ids)
        before, after, current = list(range(-1, n - 1)), list(range(1, n + 1)), [*ranks.tolist(), never]
        known: dict[tuple[int, int], int] = {}

        def pair(i: int) -> None:
            if i < 0:
                return
            current[i] = never
            if after[i] < n:
                key = (ids[i], ids[after[i]])
                if key not in known:
                    known[key] = int(self.rank(np.array(key[:1]), np.array(key[1:]))[0])
                current[i] = known[key]
                if current[i] < never:
                    heapq.heappush(heap, (current[i], i))

        while heap:
            r, i = heapq.heappop(heap)
            if ids[i] < 0 or current[i] != r:
                continue
            gone = after[i]
            ids[i], ids[gone], current[gone], after[i] = r, -1, -1, after[gone]
            if after[i] < n:
                before[after[i]] = i
            pair(i)
            pair(before[i])
        return [x for x in ids if x >= 0]

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge short pieces of similar length side by side, one pair of each at a time. Returns all ids, and each piece's number of them."""
        width = len(pieces[-1])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.full((len(pieces), width + 3), -1, np.int32)
        ids[:, 1:-2] = np.where(np.arange(width) < sizes[:, None], self.bytes[raw], -1)
        ranks = np.full(ids.shape, _NEVER)
        ranks[:, 1:-3] = np.where(np.arange(1, width) < sizes[:, None], self.of_bytes[raw[:, :-1], raw[:, 1:]], _NEVER)
        done, rows, columns = np.full((len(pieces), width), -1, np.int32), np.arange(len(pieces)), np.arange(width + 3)
        while len(rows):
            row = np.arange(len(rows))
            at = ranks.argmin(1)
            lowest = ranks[row, at]
            over = lowest == _NEVER
            if over.mean() > 0.2 or over.all():
                done[rows[over], : ids.shape[1] - 3] = ids[over, 1:-2]
                left = ~over
                longest = int((ids[left] >= 0).sum(1).max(initial=0)) + 3
                rows, ids, ranks, at, lowest, over = rows[left], ids[left, :longest], ranks[left, :longest], at[left], lowest[left], over[left]
                row, columns = np.arange(len(rows)), columns[:longest]
                if not len(rows):
                    break
            at = np.where(over, len(columns) - 2, at)  # these have nothing left to merge
            moved = columns[None, :-1] > at[:, None]
            ids[:, :-1] = np.where(moved, ids[:, 1:], ids[:, :-1])
            ranks[:, :-1] = np.where(moved, ranks[:, 1:], ranks[:, :-1])
            ids[row, at] = np.where(over, -1, lowest)
            near = self.rank(np.concatenate([ids[row, at], ids[row, at - 1]]), np.concatenate([ids[row, at + 1], ids[row, at]]))
            ranks[row, at], ranks[row, at - 1] = near[: len(row)], near[len(row) :]
        return done[done >= 0], (done >= 0).sum(1)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> np.ndarray:
        """Put new pieces into the cache; returns their numbers."""
        raw = [p.encode() for p in pieces]
        order = np.argsort(np.fromiter(map(len, raw), np.int64, len(raw)), kind="stable")
        raw = [raw[i] for i in order.tolist()]
        short = next((i for i, p in enumerate(raw) if len(p) > 64), len(raw))
        merged = [self._merge(raw[i : min(i + 4096, short)]) for i in range(0, short, 4096)]
        merged += [(x := np.array(self._merge_long(p), np.int32), [len(x)]) for p in raw[short:]]
        numbers = np.empty(len(raw), np.int64)
        numbers[order] = np.arange(len(self.ends) - 1, len(self.ends) - 1 + len(raw))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.concatenate([n for _, n in merged])))
        self.pool = np.concatenate([self.pool, *(x for x, _ in merged)])
        places = (hashes % np.uint64(_PLACES)).astype(np.int64)
        self.known[places], self.number[places] = hashes, numbers
        # Of pieces that share a place, one is known from now on.
        return numbers

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin in it. Long texts are encoded in parts."""
        texts = [t or "" for t in texts]
        if not any(len(t) > 2 * _AT_ONCE for t in texts):
            return self._encode(texts)
        found, at = [], [0]
        for text in texts:
            own = [self._encode([part])[0] for part in parts_of(text)]
            found += own
            at.append(at[-1] + sum(map(len, own)))
        return np.concatenate(found), np.array(at)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "\0".join([*texts, ""])
        gaps = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        bounds = piece_bounds(points, gaps)
        if len(self.ends) > _PLACES:
            self.forget()
        hashes = hash_runs(points, bounds)
        places = (hashes % np.uint64(_PLACES)).astype(np.int64)
        at = self.number[places].astype(np.int64)
        if len(new := np.flatnonzero(self.known[places] != hashes)):
            fresh, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            starts = bounds[new[first]].tolist()
            ends = np.append(bounds, len(joined))[new[first] + 1].tolist()
            at[new] = self._learn(fresh, [joined[a:b] for a, b in zip(starts, ends, strict=True)])[which]
        begins = self.ends[at]
        counts = self.ends[at + 1] - begins
        counts[np.searchsorted(bounds, gaps)] = 0
        total = np.append(0, np.cumsum(counts))
        ids = self.pool[np.repeat(begins - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[np.searchsorted(bounds, np.append(0, gaps + 1))]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and where each id's bytes begin."""
        begins = self.begins[ids]
        at = np.append(0, np.cumsum(self.begins[ids + 1] - begins))
        out = np.empty(at[-1], np.uint8)
        for i in range(0, len(ids), _AT_ONCE // 4):
            own = at[i : i + _AT_ONCE // 4 + 1]
            out[own[0] : own[-1]] = self.vocabulary[np.repeat(begins[i : i + len(own) - 1] - own[:-1], np.diff(own)) + np.arange(own[0], own[-1])]
        return out, at


@lru_cache(2)
def codec(table: bytes) -> Codec:
    """The codec of a rank table, made once in each Python process."""
    return Codec({base64.b64decode(a): int(b) for a, b in (line.split() for line in table.splitlines() if line)})


def read_ranks(path: str) -> bytes:
    """The rank table at a path on the driver; it goes to the executors with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the text column by an array of token ids; all other columns stay."""
    table = docs.sparkSession.sparkContext.broadcast(ranks)
    others = [c for c in docs.columns if c not in (text, ids)]
    fields = [docs.schema[c] for c in others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(table.value)
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for part in chunks(texts, lambda t: len(t or "") + 50):
                found, at = own.encode(texts[part])
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(found, pa.int32()))], names=[*others, ids])

    return docs.select(*others, text).mapInArrow(run, T.StructType([*fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(rows: DataFrame, ranks: bytes, ids: str = "ids", data: str = "decoded") -> DataFrame:
    """Add the bytes that each row's ids stand for; null ids give no bytes."""
    table = rows.sparkSession.sparkContext.broadcast(ranks)
    others = [c for c in rows.columns if c != data]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(table.value)
        for batch in batches:
            column = batch.column(ids)
            at = np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
            made, begins = own.decode(column.flatten().to_numpy(zero_copy_only=False))
            ends = pa.array(begins[at], pa.int32()).buffers()[1]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.Array.from_buffers(pa.binary(), len(batch), [None, ends, pa.py_buffer(made)])], names=[*others, data])

    return rows.select(*others).mapInArrow(run, T.StructType([*(rows.schema[c] for c in others), T.StructField(data, T.BinaryType())]))


def round_trip_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document the number of its ids and digests of the ids and of the decoded bytes.

    One step encodes, decodes and hashes, so that a task holds the tables once.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(table.value)
        numbers = [str(i) for i in range(len(own.begins))]
        for batch in batches:
            texts, counts, digests = batch.column("text").to_pylist(), [], ([], [])
            for part in chunks(texts, lambda t: len(t or "") + 50):
                ids, at = own.encode(texts[part])
                data, begins = own.decode(ids)
                for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                    written = hashlib.sha256()
                    for i in range(a, b, _AT_ONCE):
                        written.update((" " * (i > a) + " ".join([numbers[x] for x in ids[i : min(b, i + _AT_ONCE)].tolist()])).encode())
                    counts.append(b - a)
                    digests[0].append(written.hexdigest())
                    digests[1].append(hashlib.sha256(data[begins[a] : begins[b]]).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), *(pa.array(d, pa.string()) for d in digests)], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, with_fields(docs, ["doc_id"], "n_tokens long, ids_sha256 string, decoded_sha256 string"))
