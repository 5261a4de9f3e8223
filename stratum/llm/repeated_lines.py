"""Drop lines that an earlier document already holds.

A line's key is the line without blanks at its ends and with A-Z lower-cased.
Keys are hashed to 128 bits, the hash space is cut into ranges, and each range
is sorted by key, document and position, so that a key's first occurrence comes
first. A very common line would fill one range: its occurrences are first
sorted within slices of the documents, and only the first document of every
slice goes on to the range that decides. What comes back to the documents are
bitmaps of the lines to keep, 64 lines a word, without the words that keep all.

A document is a row's id and text. A null text is one empty line and stays
null. Rows with a null id count as one document before all others. Rows that
share an id are one document when lines are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.shared import partitions
from stratum.llm.words import BLANKS

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line as it is compared. Lower-casing touches A-Z only; for ASCII lines that is what lower() does, and faster."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def keep_bitmaps(docs: DataFrame, id: str = "doc_id", text: str = "text", least: int = 10) -> DataFrame:
    """For each document that loses lines: ``id``, ``version`` (a hash of its text) and ``keep``, a map from word number to the word's bits."""
    parts = partitions(docs.sparkSession)
    lines = (
        docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("version"), F.posexplode(_lines(F.col(text))).alias("place", "line"))
        .withColumn("key", line_key(F.col("line")))
        .where(F.char_length("key") >= least)
        .select("id", "version", "place", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))
        .withColumn("range", F.floor((F.shiftrightunsigned("high", 32) * F.lit(4 * parts)) / F.lit(2**32)).cast("int"))
        .withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    )

    def first_document(rows: DataFrame, *within: str) -> DataFrame:
        order = Window.partitionBy(*within, "high", "low").orderBy("id", "place")
        return rows.repartition(parts, *within).withColumn("first", F.first("id").over(order))

    sliced = first_document(lines, "range", "slice")
    later = ~F.col("id").eqNullSafe(F.col("first"))
    decided = first_document(sliced.where(~later).drop("first"), "range")
    dropped = sliced.where(later).unionByName(decided.where(later))
    words = dropped.groupBy("id", "version", F.expr("place div 64").cast("int").alias("word")).agg(F.expr("~bit_or(shiftleft(1L, place % 64))").alias("bits"))
    return words.groupBy("id", "version").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", least: int = 10) -> DataFrame:
    """Documents with their remaining lines as text, and ``n_lines`` before and ``n_dropped``. Columns of these two names are replaced."""
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*others).alias("row"), F.col(id).alias("own_id"), F.xxhash64(text).alias("own_version"))
    maps = keep_bitmaps(docs, id, text, least)
    joined = rows.join(maps, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_version") == F.col("version")), "left")
    lines = _lines(F.col("row")[text])

    def stays(_: Column, i: Column) -> Column:
        bits = F.col("keep")[F.floor(i / 64).cast("int")]
        return bits.isNull() | (F.call_function("getbit", bits, F.pmod(i, F.lit(64))) == 1)

    cut = joined.withColumn("lines", F.size(lines).cast("long")).withColumn("left", F.when(F.col("keep").isNotNull(), F.filter(lines, stays)))
    new_text = F.when(F.col("left").isNull(), F.col("row")[text]).otherwise(F.array_join("left", "\n"))
    return cut.select(
        *(new_text.alias(c) if c == text else F.col("row")[c].alias(c) for c in others),
        F.col("lines").alias("n_lines"),
        F.coalesce(F.col("lines") - F.size("left"), F.lit(0)).cast("long").alias("n_dropped"),
    )
