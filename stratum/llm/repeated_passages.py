"""Remove passages that occur more than once, word for word.

A window of words is repeated if the same words start anywhere else, in the
same document or in another. The search has two steps, so that only windows
near a match are compared in full:

1. Every document is cut into blocks of a third of a window, without overlap,
   which serve as anchors. A rolling window of that length looks for them. Of
   two equal windows each holds two neighbouring blocks of the other, wherever
   it lies. So it is enough to look from every other stretch of a block's
   length: from one of the two places the block there is found.
2. Matches are extended: every window that holds a matched run is compared
   with all such windows. Words of repeated windows go.

Lookups travel packed. A task sorts the hashes of about a million words, cuts
the hash space into ranges and sends each range one row of byte strings. Hashes
that repeat within these words are answered on the spot, so a very common
passage reaches its range once for each such batch, not once for each copy.

A null text has no words. Texts shorter than a window stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.shared import partitions, with_fields
from stratum.llm.words import Words, chunks, rolling, split_words

_REQUEST = "part int, answered boolean, hashes binary, places binary, anchors binary, keys binary, begins binary"
#: Bytes of a hash that are sent: a false match of an anchor costs a comparison, one of a window would cost text.
_ANCHOR_BYTES, _WINDOW_BYTES = 5, 8
_NO_PLACE = 2**32 - 1


def _planes(values: np.ndarray, size: int) -> bytes:
    """The lowest ``size`` bytes of each step between rising values, all lowest bytes first; high ones compress to nothing."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _values(planes: bytes, size: int) -> np.ndarray:
    out = np.zeros((len(planes) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(planes, np.uint8).reshape(size, -1).T
    return np.cumsum(out.view(np.uint64).ravel(), dtype=np.uint64)


def _plain(values: np.ndarray) -> bytes:
    """Numbers under 2^32 as four planes."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _requests(hashes: np.ndarray, places: np.ndarray, anchors: np.ndarray, keys: np.ndarray, first: np.ndarray, parts: int, size: int) -> Iterator[tuple]:
    """Rows of _REQUEST for runs of words that begin at ``places``; ``first`` is where each document's words begin."""

    def owners(at: np.ndarray) -> tuple[bytes, bytes]:
        there = np.unique(np.searchsorted(first, at, "right") - 1)
        return keys[there].tobytes(), first[there].astype("<i4").tobytes()

    order = np.argsort(hashes)
    hashes, places, anchors = hashes[order], places[order], anchors[order]
    new = np.append(True, hashes[1:] != hashes[:-1])
    groups = np.flatnonzero(new)
    counts = np.diff(groups, append=len(hashes))
    again = np.repeat(counts > 1, counts)
    if again.any():
        here = np.sort(places[again & (places < _NO_PLACE)])
        yield int(hashes[0] % np.uint64(parts)), True, None, _planes(here, 4), None, *owners(here)
    # One entry speaks for all equal ones; those need no answer, which _NO_PLACE says.
    anchors = np.logical_or.reduceat(anchors, groups)
    hashes, places = hashes[groups], np.where(counts > 1, _NO_PLACE, places[groups])
    bounds = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
    for part, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if a < b:
            asking = places[a:b][places[a:b] < _NO_PLACE]
            yield part, False, _planes(hashes[a:b] >> np.uint64(64 - 8 * size), size), _plain(places[a:b]), np.packbits(anchors[a:b]).tobytes(), *owners(asking)


def _answers(size: int, parts: int) -> Callable[[pa.Table], pa.Table]:
    """For each asking entry with an equal anchor elsewhere, its document and place there, packed by where the documents are gathered."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        asked = [r for r in rows if not r["answered"]]
        found = [_values(r["places"], 4).astype(np.int64) for r in rows if r["answered"]]
        rows = [r for r in rows if r["answered"]] + asked
        if asked:
            hashes = [_values(r["hashes"], size) for r in asked]
            anchors = np.concatenate([np.unpackbits(np.frombuffer(r["anchors"], np.uint8), count=len(h)) for r, h in zip(asked, hashes, strict=True)])
            _, which = np.unique(np.concatenate(hashes), return_inverse=True)
            others = np.bincount(which, anchors)[which] - anchors >= 1
            ends = np.cumsum([len(h) for h in hashes])[:-1]
            for r, hit in zip(asked, np.split(others, ends), strict=True):
                places = _numbers(r["places"])
                found.append(np.sort(places[hit & (places < _NO_PLACE)]))
        keys, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for r, at in zip(rows, found, strict=True):
            if len(at):
                begins = np.frombuffer(r["begins"], "<i4")
                owner = np.searchsorted(begins, at, "right") - 1
                keys.append(np.frombuffer(r["keys"], np.int64)[owner])
                places.append(at - begins[owner])
        all_keys, all_places = np.concatenate(keys), np.concatenate(places).astype("<i4")
        homes = all_keys % parts
        order = np.lexsort((all_places, all_keys, homes))
        bounds = np.searchsorted(homes[order], np.arange(parts + 1))
        out = [(home, all_keys[order[a:b]].tobytes(), all_places[order[a:b]].tobytes()) for home, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)) if a < b]
        return pa.table({n: pa.array([x[i] for x in out], t) for i, (n, t) in enumerate((("home", pa.int32()), ("keys", pa.binary()), ("places", pa.binary())))})

    return run


def _by_document(table: pa.Table) -> pa.Table:
    """One row for each document with matches, from the packed answers of all ranges."""
    keys, places = (np.frombuffer(b"".join(table[n].to_pylist()), t) for n, t in (("keys", np.int64), ("places", "<i4")))
    order = np.argsort(keys, kind="stable")
    own, first = np.unique(keys[order], return_index=True)
    return pa.table({"key": pa.array(own), "matches": pa.ListArray.from_arrays(pa.array(np.append(first, len(keys)), pa.int32()), pa.array(places[order], pa.int32()))})


def _ask(rows: DataFrame, parts: int, size: int, runs: Callable[[Words, list], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """Send the runs that ``runs`` picks (hashes, places, whether anchors) to their ranges, and gather the matches of each document."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in chunks(texts, lambda t: len(t or "") + 1, 6_000_000):
                words = split_words(texts[part])
                known = batch.column("matches")[part.start : part.stop] if "matches" in batch.schema.names else None
                hashes, places, anchors = runs(words, known)
                if len(hashes):
                    keys = batch.column("key")[part.start : part.stop].to_numpy()
                    out = list(_requests(hashes, places, anchors, keys, words.first[:-1], parts, size))
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.int32(), pa.bool_(), *[pa.binary()] * 5), strict=True)], names=["part", "answered", "hashes", "places", "anchors", "keys", "begins"])

    answers = rows.mapInArrow(send, _REQUEST).groupBy("part").applyInArrow(_answers(size, parts), "home int, keys binary, places binary")
    return answers.groupBy("home").applyInArrow(_by_document, "key long, matches array<int>")


def _marked(known: pa.Array, words: Words) -> np.ndarray:
    """For each word, whether a match begins there."""
    out = np.zeros(len(words.starts) + 1, bool)
    counts = known.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    out[known.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], counts)] = True
    return out[:-1]


def _within(words: Words, n: int) -> np.ndarray:
    """Places where a run of ``n`` words fits into its document."""
    ends = np.repeat(words.first[1:], np.diff(words.first))
    return np.flatnonzero(np.arange(len(ends)) + n <= ends)


def _near(marks: np.ndarray, before: int, after: int) -> np.ndarray:
    """For each place i, whether there is a mark from i - before to i + after."""
    total = np.append(0, np.cumsum(marks))
    i = np.arange(len(marks))
    return total[np.minimum(i + after + 1, len(marks))] > total[np.maximum(i - before, 0)]


def without_repeats(docs: DataFrame, window: int = 35, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with ``n_words``, ``n_removed`` and ``kept_text``, the words that stay, joined by one space. Columns of these names are replaced."""
    block = (window + 1) // 3
    parts = partitions(docs.sparkSession)
    others = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept_text")]
    # Rows with one id and one text have the same repeats, so they can share a key.
    carried = [c for c in others if c != text]
    rows = docs.select(F.xxhash64(id, text).alias("key"), F.col(text).alias("text"), F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carried)), F.lit(0).alias("filler")).alias("row"))

    def anchored(words: Words, _: list | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        places = _within(words, block)
        from_start = places - np.repeat(words.first[:-1], np.diff(words.first))[places]
        anchors, asking = from_start % block == 0, from_start // block % 2 == 0
        sent = anchors | asking
        return rolling(words.hashes(), block)[places[sent]], np.where(asking, places, _NO_PLACE)[sent], anchors[sent]

    def extended(words: Words, known: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        places = _within(words, window)
        places = places[_near(_marked(known, words), 0, window - block)[places]]
        return rolling(words.hashes(), window)[places], places, np.ones(len(places), bool)

    # Both joins take the same columns, so that Spark moves the texts once.
    matched = _ask(rows.select("key", "text"), parts, _ANCHOR_BYTES, anchored)
    repeated = _ask(rows.join(matched, "key"), parts, _WINDOW_BYTES, extended)
    schema = with_fields(rows, ["row", "text"], "n_words long, n_removed long, kept_text string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in chunks(texts, lambda t: len(t or "") + 1):
                words, own = split_words(texts[part]), batch.slice(part.start, part.stop - part.start)
                gone = _near(_marked(own.column("matches"), words), window - 1, 0)
                total = np.append(0, np.cumsum(gone))
                kept = pa.array(words.kept(~gone), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([own.column("row"), own.column("text"), pa.array(np.diff(words.first)), pa.array(np.diff(total[words.first])), kept], names=["row", "text", "n_words", "n_removed", "kept_text"])

    done = rows.join(repeated, "key", "left").select("row", "text", "matches").mapInArrow(cut, schema)
    return done.select(*(F.col("text").alias(c) if c == text else F.col("row")[f"c{carried.index(c)}"].alias(c) for c in others), "n_words", "n_removed", "kept_text")
