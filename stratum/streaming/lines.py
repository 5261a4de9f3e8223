"""Streaming ingestion of raw line files and a running ship-month revenue table.

Both read line files with the declared schema (never inferred) and keep their
progress in a checkpoint folder, so a stopped stream resumes where it left off
without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.context import RunContext
from stratum.plans.silver import line_filter
from stratum.sources.schemas import LINEITEM


def line_stream(spark: SparkSession, files: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw line files under ``files`` (a folder or glob) as a stream with the declared schema."""
    reader = spark.readStream.format("parquet").schema(LINEITEM)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(files)


def bronze_line_stream(lines: DataFrame, ctx: RunContext) -> DataFrame:
    """Bronze lines with lineage; the load time is the micro-batch's own time."""
    return lines.select(*LINEITEM.fieldNames()).withColumns({
        "_bronze_created_at": F.current_timestamp(),
        "_scale_factor": F.lit(ctx.scale_label),
        "_source_system": F.lit(ctx.source_label),
    })


def ingest_lines(spark: SparkSession, files: str, output: str, checkpoint: str, ctx: RunContext,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every raw line file under ``files`` to the bronze table at ``output``.

    The file sink commits each micro-batch in its own log together with the
    checkpoint, so every source row is written exactly once across restarts.
    Runs until the input present at start is consumed, then returns the table.
    """
    q = (bronze_line_stream(line_stream(spark, files, max_files_per_trigger), ctx)
         .writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(output))
    q.awaitTermination()
    return spark.read.parquet(output)


def ship_month_measures(lines: DataFrame) -> DataFrame:
    """Running per-month measures of the lines that pass the silver line rules."""
    valid = lines
    for r in line_filter():
        valid = valid.where(r)
    fp = F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount")) * (F.lit(1) + F.col("l_tax"))
    return valid.groupBy(F.trunc("l_shipdate", "month").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("line_items"),
        F.sum("l_quantity").alias("total_quantity"),
        F.sum("l_extendedprice").alias("gross_revenue"),
        F.sum(fp).alias("net_revenue"),
        F.count_if(F.upper(F.trim(F.col("l_returnflag"))) == "R").alias("returned_lines"),
    )


def _write_updates(output: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        # Each epoch writes its changed months into its own folder; a replayed
        # epoch overwrites the same folder, so the table stays exactly-once.
        (batch.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{output}/epoch={epoch_id:012d}"))
    return write


def run_ship_month_revenue(spark: SparkSession, files: str, output: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a per-ship-month revenue table up to date as line files arrive.

    The state holds one row per ship month, so it stays small however many
    lines arrive and however late: a row shipped long ago still updates its
    month. Each micro-batch emits only the months it changed; the table in
    force is the latest emitted row per month.
    """
    q = (ship_month_measures(line_stream(spark, files, max_files_per_trigger))
         .writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_write_updates(output)).trigger(availableNow=True).start())
    q.awaitTermination()
    return ship_month_table(spark, output)


def ship_month_table(spark: SparkSession, output: str) -> DataFrame:
    """The ship-month table in force: the last emitted row of each month."""
    updates = spark.read.parquet(output)
    latest = updates.groupBy("ship_month").agg(F.max(F.struct(
        "epoch", "line_items", "total_quantity", "gross_revenue", "net_revenue", "returned_lines")).alias("r"))
    return latest.select(
        "ship_month", F.col("r.line_items").alias("line_items"),
        F.col("r.total_quantity").cast("double").alias("total_quantity"),
        F.col("r.gross_revenue").cast("double").alias("gross_revenue"),
        F.col("r.net_revenue").cast("double").alias("net_revenue"),
        F.col("r.returned_lines").alias("returned_lines")).orderBy("ship_month")
