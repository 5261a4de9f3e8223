"""Groups of near-duplicate documents by weighted MinHash with darts.

A document is a set of weighted elements, here its runs of five words, each a
region as wide as its weight, which is how often the text has the run. Darts fall on all regions at random, but always
the same darts on the same region. Each dart carries a rank and a coordinate,
and a signature keeps the earliest dart of each coordinate. Two documents keep
the same dart with a probability of their weighted Jaccard similarity, and a
signature takes time for the elements and the darts, not for their product.

Signatures are cut into bands. All pairs of documents with an equal band are
compared by all their runs of words; signatures only propose them. In a large
bucket, its members first meet one of them, so that most of a large group is
known before pairs are formed. What is left is compared block by block: documents
that share buckets lie in blocks of some hundreds, two blocks are compared as a
whole by one task, and each block of a known group skips the others of its group.

Equal texts are one node from the start. Texts without a word are left alone:
each is a group of its own. Texts of fewer than five words are one element.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from stratum.llm.shared import Scratch
from stratum.llm.words import mix, rolling, split_words

COORDINATES, ROWS = 252, 6
#: Darts fall in slabs of ranks of this height; on one slab of a region of width 1 falls half a dart on average.
_SLAB = 0.5
_COUNTS = np.cumsum([0.6065306597, 0.3032653299, 0.0758163325, 0.0126360554, 0.0015795069, 0.0001579507, 0.0000131626])
_UNIT = 2.0**-53
#: A bucket or group with more members is large. A block has about so many documents, or so many bytes of runs, at most.
_LARGE, _BLOCK, _BLOCK_BYTES = 100, 500, 1 << 20


def dart_signature(elements: np.ndarray, weights: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each coordinate, as 64-bit names. Needs at least one element with a weight over zero."""
    units = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), units)
    unit = np.arange(len(owner)) - np.repeat(np.cumsum(units) - units, units)
    region = mix(elements[owner] + unit.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    room = weights[owner] - unit
    slabs = max(1, round(coordinates * (log(coordinates) + 3) / weights.sum() / _SLAB))
    while True:
        slab = np.arange(slabs, dtype=np.uint64)
        cells = mix((region[:, None] + slab * np.uint64(0x9E3779B97F4A7C15)).ravel())
        count = np.searchsorted(_COUNTS, (cells >> np.uint64(11)) * _UNIT)
        cell = np.repeat(np.arange(len(cells)), count)
        place = np.arange(len(cell)) - np.repeat(np.cumsum(count) - count, count)
        darts = mix(cells[cell] + (place + 1).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
        more = mix(darts + np.uint64(1))
        rank = cell % slabs + (more >> np.uint64(11)) * _UNIT
        inside = (mix(darts + np.uint64(2)) >> np.uint64(11)) * _UNIT < room[cell // slabs]
        darts, rank = darts[inside], rank[inside]
        latest_first = np.argsort(-rank, kind="stable")
        out, filled = np.zeros(coordinates, np.uint64), np.zeros(coordinates, bool)
        coordinate = (darts[latest_first] % np.uint64(coordinates)).astype(np.int64)
        out[coordinate], filled[coordinate] = darts[latest_first], True
        if filled.all():
            return out
        slabs *= 2


def word_runs(text: str | None, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different runs of ``n`` words, or of all words if they are fewer, and how often the text has each."""
    words = split_words([text]).hashes()
    return np.unique(rolling(words, min(n, len(words))) if len(words) else words, return_counts=True)


def signatures(docs: DataFrame, coordinates: int = COORDINATES) -> DataFrame:
    """Per document ``doc_id``, ``node`` (a hash of its text) and ``signature``, two bytes for each coordinate; null if it has no words."""

    def one(text: str | None) -> bytes | None:
        runs, counts = word_runs(text)
        return (dart_signature(runs, counts.astype(np.float64), coordinates) >> np.uint64(48)).astype("<u2").tobytes() if len(runs) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("node"), pa.array([one(t.as_py()) for t in batch.column("text")], pa.binary())], names=["doc_id", "node", "signature"])

    return docs.select("doc_id", F.xxhash64("text").alias("node"), "text").mapInArrow(run, "doc_id long, node long, signature binary")


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The groups of an edge list (``a``, ``b``): each node but the smallest of its group as ``node``, and that smallest one as ``label``.

    Each round hangs all larger neighbours of a node, and then all smaller
    ones, on the smallest, until all nodes hang on the smallest of their group.
    The result is the table ``labels`` of ``scratch``; the edges may come from its
    older version.
    """

    def smallest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("a").agg(F.min("b").alias("low"))

    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        large = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        lows = large.join(smallest(large), "a")
        hung = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = scratch.keep(lows.select(F.explode(hung).alias("e")).select("e.*").where("a != b").distinct(), "labels")
        # Done when no node hangs on two, or on one that hangs itself.
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(2).alias("weight")), F.struct(F.col("b").alias("node"), F.lit(0).alias("weight")))).alias("e"))
        if ends.groupBy("e.node").agg(F.sum("e.weight").alias("hangs"), F.min("e.weight").alias("holds")).where("hangs > 2 or hangs = 2 and holds = 0").isEmpty():
            return edges.withColumnsRenamed({"a": "node", "b": "label"})


@F.pandas_udf(BinaryType())
def _packed_runs(texts: pd.Series) -> pd.Series:
    """The runs of words of each text as sorted hashes of four bytes, each run's first, second and later occurrence under names of their own.

    What two such sets have in common is then the weight that the texts have in common.
    """

    def one(text: str | None) -> bytes:
        runs, counts = word_runs(text)
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        named = mix(np.repeat(runs, counts) + nth.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        return np.unique((named >> np.uint64(32)).astype("<u4")).tobytes()

    return pd.Series([one(t) for t in texts], dtype=object)


@F.pandas_udf(DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    def jaccard(x: bytes, y: bytes) -> float:
        x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
        both = len(np.intersect1d(x, y, assume_unique=True))
        return both / (len(x) + len(y) - both)

    return pd.Series([jaccard(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")


def _alike(pairs: DataFrame, runs: DataFrame, threshold: float) -> DataFrame:
    """The pairs of nodes whose texts are as similar as asked, by all their words."""
    for end, value in (("a", "x"), ("b", "y")):
        pairs = pairs.join(runs.select(F.col("node").alias(end), F.col("runs").alias(value)), end)
    return pairs.where(_similarity("x", "y") >= threshold).select("a", "b")


def _labelled(rows: DataFrame, labels: DataFrame | None, node: str, label: str) -> DataFrame:
    """Add the group of a column's nodes; a node that no link has reached is its own."""
    if labels is None:
        return rows.withColumn(label, F.col(node))
    known = labels.select(F.col("node").alias(node), F.col("label").alias("known"))
    return rows.join(known, node, "left").withColumn(label, F.coalesce("known", node)).drop("known")


def _blocks(members: DataFrame, runs: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Per node its ``label``, ``block`` and ``whole``, the label of a large group whose blocks hold nothing else.

    All other nodes lie with those that have the same largest bucket.
    """
    homes = members.groupBy("node").agg(F.max(F.struct("size", "bucket")).alias("home")).select("node", F.col("home.bucket").alias("home"))
    placed = _labelled(homes.join(runs.select("node", F.octet_length("runs").alias("bytes")), "node"), labels, "node", "label")
    if labels is None:
        placed = placed.withColumn("whole", F.lit(None).cast("long"))
    else:
        large = labels.groupBy("label").count().where(F.col("count") >= _BLOCK).select("label", F.col("label").alias("whole"))
        placed = placed.join(large, "label", "left")
    placed = placed.withColumn("cell", F.xxhash64(F.col("whole").isNull(), F.coalesce("whole", "home")))
    parts = F.ceil(F.greatest(F.count("*") / _BLOCK, F.sum("bytes") / _BLOCK_BYTES))
    cells = placed.groupBy("cell").agg(parts.alias("parts"))
    return placed.join(cells, "cell").select("node", "label", "whole", F.xxhash64("cell", F.pmod(F.xxhash64("node"), "parts")).alias("block"))


def _block_pairs(members: DataFrame, placed: DataFrame) -> DataFrame:
    """The pairs of blocks (``a``, ``b``) with documents of different groups in one bucket; a block pairs with itself too."""
    found = members.select("bucket", "node").join(placed, "node").groupBy("bucket")
    found = found.agg(F.collect_set(F.struct("block", "whole")).alias("blocks"), F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    # Buckets with the same blocks would give the same pairs.
    ends = found.select(F.array_sort("blocks").alias("blocks")).distinct().select("blocks", F.posexplode("blocks").alias("i", "x"))
    pairs = ends.select("x", F.explode(F.expr("filter(slice(blocks, i + 1, size(blocks)), y -> x.whole is null or y.whole is null or x.whole != y.whole)")).alias("y"))
    return pairs.select(F.col("x.block").alias("a"), F.col("y.block").alias("b")).distinct()


def _common(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """How many runs each document of one list has in common with each of another."""
    own, other = np.concatenate(x), np.concatenate(y)
    shared = np.intersect1d(own, other)
    out = np.zeros((len(x), len(y)), np.float32)

    def cells(values: np.ndarray, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        column = np.minimum(np.searchsorted(shared, values), len(shared) - 1)
        hit = shared[column] == values
        column, row = column[hit], np.repeat(np.arange(len(docs)), [len(d) for d in docs])[hit]
        order = np.argsort(column, kind="stable")
        return column[order], row[order]

    if len(shared):
        sides = [(*cells(own, x), len(x)), (*cells(other, y), len(y))]
        for start in range(0, len(shared), 2048):
            width, tables = min(2048, len(shared) - start), []
            for column, row, n in sides:
                part = slice(*np.searchsorted(column, (start, start + width)))
                table = np.zeros((n, width), np.float32)
                table[row[part], column[part] - start] = 1
                tables.append(table)
            out += tables[0] @ tables[1].T
    return out


def _stars(linked: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """One node of each group of a symmetric table of links, with all others of the group."""
    left = linked.any(1)
    while left.any():
        first = int(left.argmax())
        group = np.zeros(len(left), bool)
        new = np.arange(len(left)) == first
        while new.any():
            group |= new
            new = linked[new].any(0) & ~group
        left &= ~group
        group[first] = False
        yield first, np.flatnonzero(group)


def _links_of_blocks(pairs: DataFrame, blocks: DataFrame, threshold: float) -> DataFrame:
    """Links between documents of different groups that join all that are as similar as asked in each pair of blocks."""

    def compare(nodes: list[np.ndarray], labels: list[np.ndarray], runs: list[list[np.ndarray]]) -> Iterator[tuple[int, int]]:
        both = _common(*runs).astype(float)
        sizes = [np.array([len(r) for r in side]) for side in runs]
        near = both / (sizes[0][:, None] + sizes[1] - both) >= threshold
        n = len(near)
        linked = np.zeros((n + near.shape[1],) * 2, bool)
        linked[:n, n:], linked[n:, :n] = near, near.T
        node, label = np.concatenate(nodes), np.concatenate(labels)
        for first, others in _stars(linked):
            others = others[label[others] != label[first]]
            yield from ((int(node[first]), int(x)) for x in node[others])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for i in range(len(batch)):
                sides = [batch.column(c)[i].values for c in ("x", "y")]
                nodes, labels = ([s.field(f).to_numpy() for s in sides] for f in ("node", "label"))
                links += compare(nodes, labels, [[np.frombuffer(r, "<u4") for r in s.field("runs").to_pylist()] for s in sides])
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    for end, value in (("a", "x"), ("b", "y")):
        pairs = pairs.join(blocks.select(F.col("block").alias(end), F.col("docs").alias(value)), end)
    return pairs.select("x", "y").mapInArrow(run, "a long, b long").where("a != b").distinct()


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, coordinates: int = COORDINATES, rows: int = ROWS) -> DataFrame:
    """Per document ``doc_id``, ``node`` (a hash of its text), ``class_id``, the smallest doc_id of its group, and ``bare`` if it has no words."""
    scratch = Scratch(docs.sparkSession)
    signed = scratch.keep(signatures(docs, coordinates), "signed")
    nodes = signed.where("signature is not null").groupBy("node").agg(F.first("signature").alias("signature"))
    bands = F.array(*(F.xxhash64(F.lit(i), F.substring("signature", 2 * i + 1, 2 * rows)) for i in range(0, coordinates, rows)))
    nodes = scratch.keep(nodes, "nodes")
    banded = nodes.select("node", F.explode(bands).alias("bucket"))
    first = F.min(F.struct(F.xxhash64("node"), "node"))["node"]
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size"), first.alias("first")).where("size > 1")
    members = scratch.keep(banded.join(shared, "bucket"), "members")
    # Most documents share no bucket. Only the others' words are looked at from here on.
    texts = docs.select(F.xxhash64("text").alias("node"), "text").join(members.select("node").distinct(), "node", "semi")
    runs = scratch.keep(texts.groupBy("node").agg(F.first("text").alias("text")).select("node", _packed_runs("text").alias("runs")), "runs")

    labels = None
    met = members.where((F.col("size") > _LARGE) & (F.col("node") != F.col("first"))).select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    links = scratch.keep(_alike(met, runs, threshold), "links")
    if not links.isEmpty():
        labels = components(links, scratch)
    placed = scratch.keep(_blocks(members, runs, labels), "placed")
    blocks = scratch.keep(placed.join(runs, "node").groupBy("block").agg(F.collect_list(F.struct("node", "label", "runs")).alias("docs")), "blocks")
    links = scratch.keep(_links_of_blocks(_block_pairs(members, placed), blocks, threshold), "links")
    if not links.isEmpty():
        labels = components(links if labels is None else links.union(labels), scratch)
    scratch.drop("nodes", "members", "runs", "links", "placed", "blocks")
    named = _labelled(signed.select("doc_id", "node", F.col("signature").isNull().alias("bare")), labels, "node", "label")
    lowest = named.where("not bare").groupBy("label").agg(F.min("doc_id").alias("lowest"))
    return named.join(lowest, "label", "left").select("doc_id", "node", F.when(F.col("bare"), F.col("doc_id")).otherwise(F.col("lowest")).alias("class_id"), "bare")


def first_of_each_group(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep one document of each group, the one with the smallest id, and all documents without words. Of repeated rows one stays. Columns stay as they are."""
    groups = near_duplicate_groups(docs, threshold)
    kept = groups.where(F.col("bare") | F.col("doc_id").eqNullSafe(F.col("class_id")))
    # Repeated rows, and different texts of a group under one id, would each stay.
    one = kept.where("not bare").groupBy("class_id").agg(F.min(F.struct("doc_id", "node")).alias("first")).select("first.*")
    keys = one.union(kept.where("bare").select("doc_id", "node").distinct()).select(F.col("doc_id").alias("kept_id"), F.col("node").alias("kept_node"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_node"))
    joined = rows.join(keys, F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_node") == F.col("kept_node")))
    return joined.dropDuplicates(["own_id", "own_node"]).select("row.*")
