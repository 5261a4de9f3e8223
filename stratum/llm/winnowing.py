"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed, and of every ``window`` neighbouring
hashes the smallest is kept with its position, the rightmost if several are
equal. Two texts that share any passage of ``gram + window - 1`` characters
therefore share a fingerprint entry.

A text shorter than that keeps the smallest of the hashes that it has, one
shorter than a run the hash of all of it, and an empty or null text nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.shared import partitions
from stratum.llm.words import mix, rolling

GRAM, WINDOW = 16, 16
_LOWEST = -(2**63)


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the kept hashes, rising, and the hashes."""
    points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
    if not len(points):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = rolling(mix(points.astype(np.uint64) + np.uint64(1)), min(gram, len(points)))
    best, at = hashes, np.arange(len(hashes))
    width, target = 1, min(window, len(hashes))
    while width < target:  # the minimum of two windows of this width that overlap or touch
        step = min(width, target - width)
        right = best[step:] <= best[:-step]
        best, at = np.where(right, best[step:], best[:-step]), np.where(right, at[step:], at[:-step])
        width += step
    positions = at[np.append(True, at[1:] != at[:-1])]
    return positions, hashes[positions]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of two fingerprints' different hashes that both hold (Dice); two empty ones are alike."""
    a, b = np.unique(a), np.unique(b)
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b)) if len(a) + len(b) else 1.0


def written(hashes: np.ndarray) -> str:
    """A fingerprint as text: the upper 32 bits of each hash in hexadecimal, in the order of positions."""
    return (hashes >> np.uint64(32)).astype(">u4").tobytes().hex()


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Per document its id and the ``positions`` and ``hashes`` of its fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [winnow(t.as_py(), gram, window) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([p for p, _ in kept], pa.list_(pa.int64())), pa.array([h.view(np.int64) for _, h in kept], pa.list_(pa.int64()))], names=["id", "positions", "hashes"])

    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {docs.schema[id].dataType.simpleString()}, positions array<long>, hashes array<long>").withColumnRenamed("id", id)


def next_documents(docs: DataFrame) -> DataFrame:
    """Rows in neighbouring runs of falling doc_id, each run followed by the first row of the next one.

    Adds ``run`` and ``guest``, which marks the row that only follows. The runs'
    upper ends, one number for each run, are all that the driver sees. The
    last run is followed by the very first row. A null id counts as the lowest.
    """
    parts = 4 * partitions(docs.sparkSession)
    key = F.coalesce(F.col("doc_id"), F.lit(_LOWEST))
    tops = docs.select(key.alias("key")).repartitionByRange(parts, F.desc("key")).groupBy(F.spark_partition_id()).agg(F.max("key").alias("top")).collect()
    edges = np.array(sorted({r.top for r in tops}), np.int64)

    @F.pandas_udf("array<int>")
    def runs(keys: pd.Series) -> pd.Series:
        at = np.searchsorted(edges, keys.to_numpy())
        above = (at + 1) % len(edges)
        return pd.Series([[a, -1 - b] if top else [a] for a, b, top in zip(at.tolist(), above.tolist(), (edges[at] == keys).tolist(), strict=True)])

    rows = docs.select("doc_id", "text", key.alias("key"), F.explode(runs(key)).alias("at"))
    rows = rows.select("doc_id", "text", "key", F.when(F.col("at") < 0, -1 - F.col("at")).otherwise(F.col("at")).alias("run"), (F.col("at") < 0).alias("guest"))
    return rows.repartition(parts, "run").sortWithinPartitions("run", "guest", F.desc("key"), "text")


def compare_edits(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint each document and its edited text, and compare them and the next document.

    The edited text has its last third, rounded down, replaced by as many
    characters from the start of the next document in falling order of doc_id
    (after the last one: the first). ``positions`` are those of the document's own
    fingerprint. Only neighbouring rows are held at a time.
    """

    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "positions"]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.list_(pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for i in range(len(batch)):
                doc_id, text, at, guest = (column[i].as_py() for column in batch.columns)
                text = text or ""
                positions, hashes = winnow(text, gram, window)
                if before is not None and before[3] == at:
                    own_id, own, own_hashes, _, own_positions = before
                    cut = len(own) // 3
                    edited = own[: len(own) - cut] + text[:cut]
                    edited_hashes = winnow(edited, gram, window)[1]
                    out.append((own_id, len(own), edited, written(own_hashes), written(edited_hashes), likeness(own_hashes, edited_hashes), likeness(own_hashes, hashes), own_positions))
                before = None if guest else (doc_id, text, hashes, at, positions)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], kind) for i, kind in enumerate(types)], names=names)

    schema = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, positions array<long>"
    return next_documents(docs).select("doc_id", "text", "run", "guest").mapInArrow(run, schema)
