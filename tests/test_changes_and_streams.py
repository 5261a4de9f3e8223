"""Change merge and streams: one run equals many runs with restarts, against
brute-force results computed directly from the inputs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratum import jobs
from stratum.sources.io import SourceSet
from stratum.sources.schemas import LINE_COLUMNS, LINEITEM
from stratum.streaming.lines import ingest_lines, run_ship_month_revenue
from stratum.context import RunContext
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def brute_merge(lines, changes):
    """Replay: per key keep the last distinct change by (batch_id, loaded_at)."""
    d = changes.dropDuplicates()
    w = Window.partitionBy("l_orderkey", "l_linenumber").orderBy(F.col("batch_id").desc(), F.col("loaded_at").desc())
    last = d.withColumn("rn", F.row_number().over(w)).where("rn = 1")
    changed = last.select("l_orderkey", "l_linenumber").withColumn("hit", F.lit(True))
    kept = lines.join(changed, ["l_orderkey", "l_linenumber"], "left").where(F.col("hit").isNull())
    ups = last.where(F.upper(F.trim("change_op")) == "UPSERT")
    return kept.select(*LINE_COLUMNS).unionByName(ups.select(*LINE_COLUMNS))


def test_compaction_counts_distinct_changes(spark):
    folder = data_dir("sf0.01")
    out = jobs.lineitem_change_compaction(spark, folder)
    d = jobs.read_changes(spark, folder).dropDuplicates()
    expected = d.groupBy("l_orderkey", "l_linenumber").agg(F.count(F.lit(1)).alias("changes"),
                                                            F.max("batch_id").alias("batch_id"))
    assert_same_rows(out.select("l_orderkey", "l_linenumber", "changes", "batch_id").collect(), expected.collect())


def split_lines(spark, scratch, parts=5):
    """Write the line source as several files, one per arriving chunk."""
    src = SourceSet(spark, data_dir("sf0.001"))["src_lineitem"]
    folder = os.path.join(scratch, "incoming")
    src.repartition(parts).write.parquet(folder)
    return src, folder


def test_stream_ingest_survives_restarts(spark, scratch_dir):
    src, folder = split_lines(spark, scratch_dir)
    out, ckpt = os.path.join(scratch_dir, "bronze"), os.path.join(scratch_dir, "ckpt")
    ctx = RunContext(scale_label="s", source_label="files")
    # Three stops and restarts over the same checkpoint, one file per micro-batch.
    for _ in range(3):
        table = ingest_lines(spark, folder, out, ckpt, ctx, max_files_per_trigger=1)
    assert_same_rows(table.select(*LINEITEM.fieldNames()).collect(), src.collect())
    assert table.select("_scale_factor", "_source_system").distinct().collect() == [("s", "files")]


def test_stream_ship_month_revenue_matches_batch(spark, scratch_dir):
    src, folder = split_lines(spark, scratch_dir)
    out, ckpt = os.path.join(scratch_dir, "months"), os.path.join(scratch_dir, "ckpt2")
    first = run_ship_month_revenue(spark, folder, out, ckpt, max_files_per_trigger=2)
    # A restart with no new files leaves the table as it was.
    again = run_ship_month_revenue(spark, folder, out, ckpt, max_files_per_trigger=2)
    valid = src.where("l_orderkey IS NOT NULL AND l_quantity > 0 AND l_extendedprice > 0 "
                      "AND l_shipdate <= l_receiptdate")
    fp = F.col("l_extendedprice") * (1 - F.col("l_discount")) * (1 + F.col("l_tax"))
    expected = valid.groupBy(F.trunc("l_shipdate", "month")).agg(
        F.count(F.lit(1)), F.sum("l_quantity").cast("double"), F.sum("l_extendedprice").cast("double"),
        F.sum(fp).cast("double"), F.count_if(F.upper(F.trim("l_returnflag")) == "R"))
    assert_same_rows(first.collect(), expected.collect())
    assert_same_rows(again.collect(), expected.collect())
