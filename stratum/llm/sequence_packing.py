"""Pack tokenised documents into few sequences of bounded length.

A document is its token ids and one end token. Longer documents are cut into
full sequences, the first piece taking what is left over. All shorter pieces
are dealt into groups and packed group by group, the longest piece first, each
into the fullest sequence with room. Dual-feasible functions give a lower bound
for the number of sequences that a group needs. A group that meets its bound is
done. The others hand in the pieces of sequences with room, which meet in new
groups and are packed again, until all groups meet their bound or nothing is won.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.byte_bpe import codec
from stratum.llm.shared import checkpointed, with_fields
from stratum.llm.words import chunks

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(docs: DataFrame, ranks: bytes, capacity: int = 1024, end: int = 2) -> DataFrame:
    """One row for each piece of each document; a null text is an empty one, whose only token is the end token."""
    table = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(table.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in chunks(texts, lambda t: len(t or "") + 50):
                ids, at = own.encode(texts[part])
                out: list[list[int]] = [[], [], [], []]
                docs_of = []
                for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True), part.start):
                    tokens = np.append(ids[a:b], end).astype("<u4")
                    cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                    for piece, (s, e) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        docs_of.append(i)
                        for column, value in zip(out, (piece, s, e - s, zlib.crc32(tokens[s:e].tobytes())), strict=True):
                            column.append(value)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(docs_of, pa.int64())), pa.array(out[0], pa.int32()), *(pa.array(x, pa.int64()) for x in out[1:])], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, _PIECES)


def sequences_needed(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound for the number of sequences, by two families of dual-feasible functions."""
    counts = np.bincount(sizes, minlength=capacity + 1)
    many, total = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * np.arange(capacity + 1)))
    best = -(-int(total[-1]) // capacity)
    # Sizes over capacity - k count as full ones, sizes under k not at all.
    k = np.arange(capacity // 2 + 1)
    full = many[-1] - many[capacity - k + 1]
    best = max(best, int(np.max(-(-(full * capacity + total[capacity - k + 1] - total[k]) // capacity))))
    size = np.arange(capacity + 1)
    for k in range(1, 33):
        # In units of 1 / k: a size stays when (k + 1) times it is whole, and else is rounded down.
        scaled = (k + 1) * size
        units = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        best = max(best, -(-int((counts * units).sum()) // (k * capacity)))
    return best


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each size's sequence and place there: longest first, into the fullest sequence with room."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, places = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    some, made = 0, 0  # bit r of some: a sequence has room for r tokens
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        if fits := some >> size:
            left = size + (fits & -fits).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                some &= ~(1 << left)
        else:
            left, at, made = capacity, made, made + 1
        bins[i], places[i] = at, capacity - left
        room[left - size].append(at)
        some |= 1 << (left - size)
    return bins, places


def pack(pieces: DataFrame, capacity: int = 1024, group_rows: int = 20_000, rounds: int = 4) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Groups have about ``group_rows`` pieces at any size of input. Equal pieces
    are told apart by their place in the checkpointed input.
    """
    names = pieces.columns
    full = F.col("length") == capacity
    number = F.monotonically_increasing_id()
    pieces = checkpointed(pieces)
    done = [pieces.where(full).select(*names, (-1 - number).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    left = pieces.where(~full).select(*names, number.alias("number"))
    schema = with_fields(pieces, names, "number long, sequence_id long, offset long, again boolean, spare int")

    def one_group(round_: int):
        def run(key: tuple, table: pa.Table) -> pa.Table:
            order = np.argsort(table["number"].to_numpy())
            sizes = table["length"].to_numpy()[order]
            bins, places = best_fit(sizes, capacity)
            spare = int(bins.max()) + 1 - sequences_needed(sizes, capacity)
            again = (np.bincount(bins, sizes)[bins] < capacity) & (spare > 0)
            out = table.take(pa.array(order)).drop_columns(["grp"])
            for name, values in (("sequence_id", (((round_ << 24) + key[0].as_py()) << 32) + bins), ("offset", places), ("again", again), ("spare", np.full(len(bins), spare, np.int32))):
                out = out.append_column(name, pa.array(values))
            return out

        return run

    best = None
    for round_ in range(rounds):
        rows = left.count()
        if not rows:
            break
        groups = -(-rows // group_rows)
        dealt = left.withColumn("grp", F.pmod(F.xxhash64(F.lit(round_), "number"), F.lit(groups)).cast("int"))
        packed = checkpointed(dealt.groupBy("grp").applyInArrow(one_group(round_), schema))
        spare = packed.groupBy(F.shiftright("sequence_id", 32)).agg(F.max("spare").alias("spare")).agg(F.sum("spare")).first()[0]
        last = round_ == rounds - 1 or not spare or groups == 1 or best is not None and spare >= best
        done.append(packed.where(F.lit(last) | ~F.col("again")).select(*names, "sequence_id", "offset"))
        if last:
            break
        best, left = spare, packed.where("again").select(*names, "number")
    return reduce(DataFrame.unionByName, done)


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = 1024) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens."""
    return pack(tokenized_pieces(docs, ranks, capacity), capacity)
