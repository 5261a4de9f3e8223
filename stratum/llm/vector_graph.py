"""Approximate nearest neighbours by graphs with robust pruning.

Vectors are dealt into shards, and each shard gets a directed graph. To add
vectors, greedy searches from the middle of the shard propose neighbours, and
pruning keeps a neighbour only if no kept one is much closer to it, so edges
point in different directions. Queries then walk the graph of every shard, with
a beam of the best vectors found so far, and the best of all shards are kept.

Nearness is the inner product. One more coordinate gives all vectors of a shard
the same length, so that the largest inner product is also the least distance.

Vectors that are null or zero, hold null or non-finite components or have
another dimension than most take no part. Equal vectors are one node, which
lists as many of its smallest ids as a result can show.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.shared import checkpointed, partitions

DEGREE, BEAM, RELAXED = 28, 72, 1.2
_BLOCK = 256


def beam_search(graph: np.ndarray, vectors: np.ndarray, start: int, queries: np.ndarray, beam: int, at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The best vectors found for each query and their inner products, best first. Queries walk side by side; missing ones are -1."""
    count, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((count, len(vectors) + 1), bool)
    seen[:, [start, -1]] = True
    best = np.full((count, beam), -1)
    best[:, 0] = start
    near = np.full((count, beam), -np.inf, np.float32)
    near[:, 0] = queries @ vectors[start]
    open_ = best >= 0
    while open_.any():
        ahead = np.argsort(~open_, 1, kind="stable")[:, :at_once]
        going = np.take_along_axis(open_, ahead, 1)
        open_[rows, ahead] = False
        next_ = np.where(going[:, :, None], graph[np.take_along_axis(best, ahead, 1)], -1).reshape(count, -1)
        next_ = np.sort(next_, 1)
        next_[:, 1:][next_[:, 1:] == next_[:, :-1]] = -1
        next_[seen[rows, next_]] = -1
        seen[rows, next_] = True
        found = np.matmul(vectors[next_], queries[:, :, None])[:, :, 0]
        found[next_ < 0] = -np.inf
        all_near, all_best = np.hstack([near, found]), np.hstack([best, next_])
        order = np.argsort(-all_near, 1, kind="stable")[:, :beam]
        near, best = np.take_along_axis(all_near, order, 1), np.take_along_axis(all_best, order, 1)
        open_ = np.take_along_axis(np.hstack([open_, next_ >= 0]), order, 1) & (best >= 0)
    return best, near


def robust_prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
    """Up to ``degree`` neighbours of each point: the nearest candidate, then the nearest not much closer to a chosen one, and so on."""
    candidates = np.sort(candidates, 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == points[:, None]] = -1
    own, theirs = vectors[points], vectors[candidates]
    length = float(vectors[0] @ vectors[0])
    away = 2 * (length - np.matmul(theirs, own[:, :, None])[:, :, 0])
    away[candidates < 0] = np.inf
    between = 2 * (length - np.matmul(theirs, theirs.transpose(0, 2, 1)))
    out, rows = np.full((len(points), degree), -1), np.arange(len(points))
    for i in range(degree):
        at = away.argmin(1)
        some = np.isfinite(away[rows, at])
        if not some.any():
            break
        out[some, i] = candidates[rows, at][some]
        # Distances are squared here, and so is what relaxes them.
        away[relaxed**2 * between[rows, at] <= away] = np.inf
        away[rows, at] = np.inf
    return out


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relaxed: float = RELAXED, seed: int = 3) -> tuple[np.ndarray, int]:
    """The neighbours of each vector, and the vector where searches start. All vectors have one length."""
    count, random = len(vectors), np.random.default_rng(seed)
    start = int(np.argmax(vectors @ vectors.mean(0)))
    graph = np.full((count, degree), -1)
    if count > 1:
        few = min(degree, 8)
        graph[:, :few] = (np.arange(count)[:, None] + random.integers(1, count, (count, few))) % count
    for points in np.array_split(random.permutation(count), -(-count // _BLOCK)):
        found, _ = beam_search(graph, vectors, start, vectors[points], beam)
        graph[points] = robust_prune(vectors, points, np.hstack([found, graph[points]]), degree, relaxed)
        source, target = np.repeat(points, degree), graph[points].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        ends, first, many = np.unique(target[order], return_index=True, return_counts=True)
        back = np.full((len(ends), many.max(initial=0)), -1)
        back[np.repeat(np.arange(len(ends)), many), np.arange(len(order)) - np.repeat(first, many)] = source[order]
        for part in np.array_split(np.arange(len(ends)), -(-len(ends) // _BLOCK) or 1):
            if len(part):
                graph[ends[part]] = robust_prune(vectors, ends[part], np.hstack([graph[ends[part]], back[part][:, : many[part].max()]]), degree, relaxed)
    return graph, start


def usable(vector: Column) -> Column:
    """Whether a vector takes part in a search."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(rows: DataFrame, k: int, shard_rows: int) -> DataFrame:
    """One row for each shard with its graph, vectors and ids as byte strings. ``rows`` have ``vec_id`` and ``embedding``."""
    slices = partitions(rows.sparkSession)
    numbered = rows.withColumn("node", F.xxhash64("embedding")).withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)))
    # The smallest ids of equal vectors, first within slices, so that no task has all rows of a very common vector.
    for keys in (["node", "slice"], ["node"]):
        numbered = numbered.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("vec_id"))).where(F.col("place") <= k + 1)
    nodes = checkpointed(numbered.groupBy("node").agg(F.first("embedding").alias("embedding"), F.sort_array(F.collect_list("vec_id")).alias("ids")))
    shards = max(1, -(-nodes.count() // shard_rows))

    def build(table: pa.Table) -> pa.Table:
        vectors = np.array(table["embedding"].to_pylist(), np.float32)
        squares = (vectors.astype(np.float64) ** 2).sum(1)
        level = np.column_stack([vectors, np.sqrt(squares.max() - squares)]).astype(np.float32)
        graph, start = build_graph(level)
        ids = np.full((len(vectors), k + 1), -1)
        known = np.full((len(vectors), k + 1), False)
        for i, own in enumerate(table["ids"].to_pylist()):
            ids[i, : len(own)], known[i, : len(own)] = own, True
        return pa.table({"shard": table["shard"][:1], "start": pa.array([start], pa.int32()), "size": pa.array([len(vectors)], pa.int32()), **{n: pa.array([x.tobytes()], pa.binary()) for n, x in (("graph", graph.astype(np.int32)), ("vectors", vectors), ("ids", ids), ("known", known))}})

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64(F.lit(5), "node"), F.lit(shards)).cast("int")).select("shard", "embedding", "ids")
    return checkpointed(dealt.groupBy("shard").applyInArrow(build, "shard int, start int, size int, graph binary, vectors binary, ids binary, known binary"))


def nearest(embeddings: DataFrame, queries: Column, k: int = 20, shard_rows: int = 16_384, query_rows: int = 32_768, beam: int = 2 * BEAM) -> DataFrame:
    """For each row that meets ``queries``, the ``k`` nearest other rows: query_id, rank, vec_id, score."""
    rows = embeddings.select("vec_id", "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("embedding") == (common.size if common else 0))
    index = build_index(rows, k, shard_rows)
    shards = [r.shard for r in index.select("shard").collect()]

    def search(queries_: pa.Table, shard: pa.Table) -> pa.Table:
        names, out = queries_["vec_id"].to_numpy(), []
        for row in shard.to_pylist() if len(names) else []:
            asked = queries_["embedding"].combine_chunks().flatten().to_numpy().reshape(len(names), -1).astype(np.float32)
            vectors = np.frombuffer(row["vectors"], np.float32).reshape(row["size"], -1)
            graph = np.frombuffer(row["graph"], np.int32).reshape(row["size"], -1)
            ids, known = (np.frombuffer(row[n], t).reshape(row["size"], -1) for n, t in (("ids", np.int64), ("known", bool)))
            for at in range(0, len(asked), _BLOCK):
                part, own = asked[at : at + _BLOCK], names[at : at + _BLOCK]
                best, _ = beam_search(graph, vectors, row["start"], part, max(beam, k + 1))
                scores = (vectors[best].astype(np.float64) * part[:, None].astype(np.float64)).sum(2)
                valid = (known[best] & (best >= 0)[:, :, None] & (ids[best] != own[:, None, None])).reshape(len(part), -1)
                found, scores = ids[best].reshape(len(part), -1), np.repeat(scores, k + 1, 1)
                order = np.lexsort((found, np.where(valid, -scores, np.inf)))[:, :k]
                chosen = np.take_along_axis(valid, order, 1)
                out.append((np.repeat(own, chosen.sum(1)), np.take_along_axis(found, order, 1)[chosen], np.take_along_axis(scores, order, 1)[chosen]))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] or [np.empty(0, t) for t in (np.int64, np.int64, np.float64)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    # A task holds one shard's graph and one block of queries. Blocks are larger than a graph, so that copies of graphs are the smaller part of what moves.
    chosen = rows.where(queries)
    blocks = max(1, -(-chosen.count() // query_rows))
    asked = chosen.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "embedding", F.explode(F.array(*map(F.lit, shards)).cast("array<int>")).alias("shard"))
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = asked.groupBy("shard", "block").cogroup(graphs.groupBy("shard", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
