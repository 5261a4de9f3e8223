"""Phrases whose words occur together more than apart, by prefix-free parsing.

Texts are cut into chunks wherever three neighbouring words hash to a trigger, so
equal passages give equal chunks wherever they stand. A chunk also holds the
trigger that ends it, with which the next one begins. Equal chunks are stored once
with their number, and phrases are counted inside each different chunk, as often
as the chunk occurs. A phrase belongs to the chunk in which it begins before the
closing trigger, so none is counted twice and none is lost.

A phrase can't be more common than its parts. So words are counted first, then
pairs of common words, then triples of common pairs. These counts go by hash, and
a bitmap of fixed size carries the common hashes to the next step. Different
phrases on one bit only leave more to count: all final counts go by the words
themselves.

A null text has no words and a null language counts as one of its own. Repeated
rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.shared import Scratch
from stratum.llm.words import Words, chunks, mix, rolling, split_words

LONGEST = 4
_TRIGGER, _EVERY = LONGEST - 1, 32
#: Bits of the map of common phrases of one length.
_BITS = 1 << 26
#: Rows that a task sums up before it hands them on.
_HELD = 1 << 20
_FOLDED = bytes(10 if c in b".,;:!?\x0a\x0b\x0c\x0d" else c for c in range(256))


def _joined(words: Words, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words from ``begins`` up to ``ends`` of each phrase, with single spaces between them."""
    sizes = words.ends - words.starts
    place = np.append(0, np.cumsum(sizes + 1))
    data = np.frombuffer(words.data, np.uint8)
    spaced = np.full(place[-1], 32, np.uint8)
    spaced[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = data[np.repeat(words.starts - np.append(0, np.cumsum(sizes))[:-1], sizes) + np.arange(sizes.sum())]
    lengths = place[ends] - place[begins] - 1
    at = np.append(0, np.cumsum(lengths))
    out = spaced[np.repeat(place[begins] - at[:-1], lengths) + np.arange(at[-1])]
    return pa.Array.from_buffers(pa.string(), len(begins), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(out)])


def cut_chunks(texts: list[str | None], every: int = _EVERY) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of the texts, where chunks begin and end, and which of them end with the next one's trigger."""
    words = split_words((t or "").encode().lower().translate(_FOLDED).decode() for t in texts)
    count = len(words.starts)
    if not count:
        nothing = np.empty(0, np.int64)
        return words, nothing, nothing, nothing.astype(bool)
    breaks = np.cumsum(np.frombuffer(words.data, np.uint8) == 10)[words.starts]
    opens = np.append(True, breaks[1:] != breaks[:-1])
    opens[words.first[:-1][np.diff(words.first) > 0]] = True
    piece = np.cumsum(opens)
    triggers = np.zeros(count, bool)
    if count >= _TRIGGER:
        triggers[: 1 - _TRIGGER] = (rolling(words.hashes(), _TRIGGER) % np.uint64(every) == 0) & (piece[_TRIGGER - 1 :] == piece[: 1 - _TRIGGER])
    begins = np.flatnonzero(opens | triggers)
    ends = np.append(begins[1:], count)
    more = np.append(~opens[begins[1:]], False)
    return words, begins, ends + _TRIGGER * more, more


def parse(docs: DataFrame, text: str = "text", lang: str = "lang", every: int = _EVERY) -> DataFrame:
    """All different chunks: ``lang``, ``chunk``, ``more`` (ends with the next one's trigger), ``words`` before that trigger and ``times``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in chunks(texts, lambda t: len(t or "") + 1):
                words, begins, ends, more = cut_chunks(texts[part], every)
                rows = np.searchsorted(words.first, begins, "right") - 1 + part.start
                yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(rows)), _joined(words, begins, ends), pa.array(more), pa.array((ends - begins - _TRIGGER * more).astype(np.int32))], names=["lang", "chunk", "more", "words"])

    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "lang string, chunk string, more boolean, words int").groupBy("lang", "chunk", "more", "words").agg(F.count("*").alias("times"))


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys, where each first stands, and its total."""
    if not len(keys):
        return keys, np.empty(0, np.int64), np.empty(0, np.int64)
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    return ranked[starts], order[starts], np.add.reduceat(times[order], starts)


def _places(keys: np.ndarray) -> np.ndarray:
    return (keys % np.uint64(_BITS)).astype(np.int64)


def _is_common(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = _places(keys)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def _phrases(batch: pa.RecordBatch, common: list[np.ndarray]) -> tuple[Words, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """For each length up to one more than ``common`` covers: where phrases begin, their hashes and times.

    Both parts without the first and without the last word must be common.
    """
    words = split_words(batch.column("chunk").to_pylist())
    sizes = np.diff(words.first)
    own = batch.column("words").to_numpy()
    times = np.repeat(batch.column("times").to_numpy(), sizes)
    language = np.repeat(mix(batch.column("language").to_numpy().view(np.uint64)), sizes)
    place = np.arange(len(words.starts)) - np.repeat(words.first[:-1], sizes)
    owned, left = place < np.repeat(own, sizes), np.repeat(sizes, sizes) - place
    hashes, out = words.hashes(), []
    known = np.ones(len(hashes), bool)  # whether the phrase one shorter that begins here is common
    for length in range(1, len(common) + 2):
        if length > 1:
            known = np.append(known[:-1] & known[1:], False)
        at = np.flatnonzero(known & (left >= length))
        keys = np.zeros(len(hashes), np.uint64)
        rolled = rolling(hashes, length)
        keys[: len(rolled)] = rolled
        keys = mix(keys ^ language)
        mine = at[owned[at]]
        out.append((mine, keys[mine], times[mine]))
        if length <= len(common):
            known = np.zeros(len(hashes), bool)
            known[at] = _is_common(common[length - 1], keys[at])
    return words, out


def _hash_counts(chunked: DataFrame, common: list) -> DataFrame:
    """Phrases one longer than ``common`` covers, counted by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def out() -> pa.RecordBatch:
            keys, _, times = _summed(*(np.concatenate(x) for x in zip(*held, strict=True)))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], names=["key", "times"])

        maps = [b.value for b in common]
        for batch in batches:
            held.append(_phrases(batch, maps)[1][-1][1:])
            if sum(len(k) for k, _ in held) > _HELD:
                yield out()
        if held:
            yield out()

    return chunked.mapInArrow(run, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))


def _bitmap(counts: DataFrame) -> np.ndarray:
    """One bit for each common hash. Its size is fixed, however many there are."""
    place = F.pmod(F.col("key"), F.lit(_BITS)) + 1
    rows = counts.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    out = np.zeros(_BITS // 8, np.uint8)
    for row in rows.toLocalIterator():
        part = np.frombuffer(row.bits, np.uint8)
        out[(row.part - 1) * 4096 : (row.part - 1) * 4096 + len(part)] = part
    return out


def common_phrases(chunked: DataFrame, least: int) -> DataFrame:
    """All phrases of up to four words that occur at least ``least`` times: ``lang``, ``phrase``, ``size``, ``f``."""
    spark = chunked.sparkSession
    source = chunked.withColumn("language", F.xxhash64("lang"))
    common = []
    for _ in range(1, LONGEST):
        bits = _bitmap(_hash_counts(source, common).where(F.col("times") >= least))
        common.append(spark.sparkContext.broadcast(bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps = [b.value for b in common]
        for batch in batches:
            words, found = _phrases(batch, maps)
            for size, (at, keys, times) in enumerate(found, 1):
                if size < LONGEST:
                    kept = _is_common(maps[size - 1], keys)
                    at, keys, times = at[kept], keys[kept], times[kept]
                _, first, totals = _summed(keys, times)
                begins = at[first]
                rows = np.searchsorted(words.first, begins, "right") - 1
                yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(rows)), _joined(words, begins, begins + size), pa.array(np.full(len(begins), size, np.int32)), pa.array(totals)], names=["lang", "phrase", "size", "f"])

    return source.mapInArrow(run, "lang string, phrase string, size int, f long").groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(20,0)")


def _inner_phrases(phrase: Column, size: Column) -> Column:
    """All phrases of at least two words inside a longer one."""
    words = F.split(phrase, " ")
    spans = [(begin, length) for length in range(2, LONGEST) for begin in range(1, LONGEST - length + 2)]
    return F.array_distinct(F.array_compact(F.array(*(F.when((size > length) & (size >= begin + length - 1), F.array_join(F.slice(words, begin, length), " ")) for begin, length in spans))))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how often their weakest two parts occur together.

    A phrase of ``a`` occurrences, cut into parts with ``l`` and ``r``, scores
    2,000,000 * a / (l + r), rounded down. The cut with the lowest score counts, the
    first one if several do. Phrases go that lie within a longer one with at least
    ``covered`` percent of their occurrences. ``n`` is the language's number of words.
    """
    scratch = Scratch(docs.sparkSession)
    chunked = scratch.keep(parse(docs, text, lang), "chunks")
    counts = scratch.keep(common_phrases(chunked, least), "phrases")
    totals = scratch.keep(chunked.groupBy("lang").agg(F.sum(F.col("words") * F.col("times")).alias("n")), "totals")
    scratch.drop("chunks")

    phrases = counts.where(F.col("size") > 1).withColumnRenamed("f", "a")
    cuts = phrases.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - size)").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    score = F.expr("cast(2000000 as decimal(8,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where(F.col("size") > 2).select("lang", F.explode(_inner_phrases(F.col("phrase"), F.col("size"))).alias("phrase"), "a")
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * _exact("around") < covered * _exact("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
