"""A warehouse that follows line corrections equals a full rebuild, and is released as a whole."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratum import jobs
from stratum.context import RunContext
from stratum.sources.schemas import LINE_COLUMNS
from tests.fixture import fixture_sources


def corrections(spark, lines):
    """Made-up changes to the fixture: one line gets a new price, one goes, one is new, and one loses to an older batch."""
    def change(order, number, op, batch, **values):
        row = lines.where((F.col("l_orderkey") == order) & (F.col("l_linenumber") == number)) if order else lines.where("l_orderkey = 101")
        row = row.limit(1).withColumns({k: F.lit(v).cast(lines.schema[k].dataType) for k, v in values.items()})
        return row.select(*LINE_COLUMNS, F.lit(op).alias("change_op"), F.lit(batch).cast("long").alias("batch_id"), F.lit(dt.datetime(1998, 9, batch)).cast("timestamp_ntz").alias("loaded_at"))

    return [change(100, 1, "upsert ", 3, l_extendedprice=9000).unionByName(change(999, 1, "DELETE", 3)),
            change(100, 1, "DELETE", 2).unionByName(change(None, 1, "UPSERT", 2, l_orderkey=102, l_linenumber=8))]


def test_a_release_waits_for_its_checks(spark):
    sources = fixture_sources(spark)
    ctx = RunContext(scale_label="released_fixture")
    worse = corrections(spark, sources["src_lineitem"])[0].withColumn("l_quantity", F.lit(-1).cast("decimal(15,2)"))
    report = jobs.warehouse_release(spark, "unused", sources=sources, changes=worse, ctx=ctx).collect()
    assert len(report) == 158 and not any(r.released for r in report)
    assert {(r.table_name, r.column_name) for r in report if r.regressed} >= {("bronze_lineitem", "l_quantity")}
    in_force = jobs.released_warehouse(spark, "unused", sources, ctx)["bronze_lineitem"]
    assert in_force.where("l_quantity < 0").count() == 0 and in_force.count() == 5
