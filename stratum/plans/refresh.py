"""Keeping a built warehouse up to date with line corrections, and releasing it.

A refresh reads the corrections that are newer than what is in force, replaces the
changed lines in the bronze and silver line tables bucket by bucket, and finds the
groups of each mart that lost or gained a line. Only these groups are computed
again, from all of their lines; all others are copied. Tables without lines are not
written. At the end one record puts all tables and the applied batches in force, so
a refresh that stops has no effect and can be run again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.context import RunContext
from stratum.operators.changes import BUCKETS, KEY, MARKS, named, newer_changes, parts_of, pending_batches, upserts
from stratum.operators.relational import group_with_unknown
from stratum.plans import gold as G
from stratum.plans import silver as S
from stratum.plans.bronze import bronze_table
from stratum.plans.quality import quality_run
from stratum.plans.warehouse import ALL_TABLES, in_force
from stratum.sources.io import Buckets, Warehouse, changed_rows, new_version, shuffles_removed

_LINE = ["order_key", "line_number"]


def tables(spark: SparkSession, record: Mapping[str, str], names: Iterable[str] = ALL_TABLES) -> dict[str, DataFrame]:
    """The tables that a record names."""
    return {t: spark.read.parquet(*([record[t]] if t in record else parts_of(record, t).values())) for t in names}


def _matching(rows: DataFrame, keys: DataFrame, how: str, columns: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows with one of the keys (``left_semi``) or with none (``left_anti``), where nulls are equal."""
    other = keys.select(*(F.col(k).alias(f"__{k}") for k in keys.columns))
    return rows.join(other, reduce(Column.__and__, ((columns or {}).get(k, F.col(k)).eqNullSafe(F.col(f"__{k}")) for k in keys.columns)), how)


def refreshed_marts(old: Mapping[str, DataFrame], changed: DataFrame, lines: DataFrame, ctx: RunContext) -> dict[str, DataFrame]:
    """The five marts after a change of lines.

    ``old`` holds the tables before, ``changed`` the silver lines that went or came
    and ``lines`` all silver lines after it.
    """
    derived = {"order_year", "order_quarter", "order_month", "ship_quarter"}
    region = dict(zip(G.REGION_KEYS, (F.coalesce(F.col(k), F.lit("UNKNOWN")) for k in G.REGION_KEYS), strict=True))
    month = {"report_month": F.trunc("order_date", "month")}

    def touched(*keys: Column | str) -> DataFrame:
        return changed.select(*keys).distinct()

    def renewed(mart: str, keys: DataFrame, build: Callable[[DataFrame], DataFrame], columns: Mapping[str, Column] | None = None) -> DataFrame:
        return _matching(old[mart], keys, "left_anti").unionByName(build(_matching(lines, keys, "left_semi", columns)))

    customers, suppliers = touched("customer_key"), touched("supplier_key")
    months = touched(month["report_month"].alias("report_month"))
    monthly = _matching(old["gold_monthly_kpis"], months, "left_anti")
    monthly_now = G.monthly_aggregates(_matching(lines, months, "left_semi", month))
    return {
        "gold_customer_analytics": renewed("gold_customer_analytics", customers, lambda own: G.gold_customer_analytics(
            *(_matching(old[t], customers, "left_semi") for t in ("silver_customer", "silver_orders")), own, ctx)),
        "gold_sales_analytics": renewed("gold_sales_analytics", touched(*(k for k in G.SALES_KEYS if k not in derived)), lambda own: G.gold_sales_analytics(own, ctx)),
        "gold_supplier_performance": renewed("gold_supplier_performance", suppliers, lambda own: G.gold_supplier_performance(
            *(_matching(old[t], suppliers, "left_semi") for t in ("silver_supplier", "silver_partsupp")), own, ctx)),
        "gold_regional_analysis": renewed("gold_regional_analysis", touched(*group_with_unknown(changed, G.REGION_KEYS), "trade_type", "order_year"), lambda own: G.gold_regional_analysis(
            own, old["silver_customer"], old["silver_partsupp"], ctx), region),
        # Growth compares neighbouring months, so it is worked out again for all of these few rows.
        "gold_monthly_kpis": G.with_growth(monthly.select(*monthly_now.columns).unionByName(monthly_now), ctx),
    }


def refresh(wh: Warehouse, changes: DataFrame, ctx: RunContext, max_batches: int | None = None, buckets: int = BUCKETS) -> dict[str, str]:
    """Apply the pending batches of a feed to the last full build; the record of the tables after it.

    The build itself stays in force beside the refreshed tables. After a new build
    all corrections are applied again, so the feed must then hold all of them.
    """
    spark, built, state = wh.spark, in_force(wh), in_force(wh, "refreshed")
    record, build = state.read(), built.version()
    if record.get("build") != build:
        record = built.read() | {"build": build}
    applied = {name.split("/")[1]: text for name, text in record.items() if name.startswith("batch/")}
    pending = pending_batches(changes, applied, max_batches)
    if not pending:
        return record
    own = Warehouse(spark, f"{wh.dataset}/refreshed", wh.root)
    old = tables(spark, record)

    def kept(rows: DataFrame, name: str) -> DataFrame:
        path = f"{own.path('changes', name)}/{new_version()}"
        with shuffles_removed(spark):
            rows.write.parquet(path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(path)

    def store(table: str) -> Buckets:
        return Buckets(spark, own.path("buckets", table), buckets)

    def changed_parts(table: str, gone: DataFrame, key: list[str], spread: str, came: DataFrame) -> dict[int, str]:
        """The table's buckets after a change. A table that was built whole is dealt into them in the same write."""
        if table in record:
            return store(table).write(changed_rows(old[table], gone, key, came), key[0], spread)
        return store(table).replace(parts_of(record, table), old[table].schema, gone, key, spread, came)

    todo = changes.where(F.col("batch_id").isin([int(b) for b in pending]))
    newer = kept(newer_changes(todo, store("marks").read(parts_of(record, "marks"), MARKS)), "newer")
    keys = newer.select(*(F.col(a).alias(b) for a, b in zip(KEY, _LINE, strict=True)))
    raw = bronze_table(upserts(newer), "src_lineitem", ctx)
    added = S.silver_lineitem(raw, old["silver_orders"], old["silver_part"], old["silver_supplier"], ctx)
    changed = kept(old["silver_lineitem"].join(keys, _LINE, "left_semi").withColumn("__new", F.lit(False)).unionByName(added.withColumn("__new", F.lit(True))), "lines")
    added = changed.where("__new").drop("__new")

    lines = {
        "bronze_lineitem": changed_parts("bronze_lineitem", newer, KEY, "l_partkey", raw),
        "silver_lineitem": changed_parts("silver_lineitem", keys, _LINE, "part_key", added),
        "marks": store("marks").replace(parts_of(record, "marks"), MARKS, newer, KEY, "l_orderkey", newer),
    }
    now = store("silver_lineitem").read(lines["silver_lineitem"], old["silver_lineitem"].schema)
    for table, rows in refreshed_marts(old, changed.drop("__new"), now, ctx).items():
        own.write(rows, "gold", table)
    replaced = {*lines, *own.written}
    record = {name: value for name, value in record.items() if name.split("/")[0] not in replaced}
    for table, folders in lines.items():
        record |= named(table, folders)
    record |= own.written | {f"batch/{b}": text for b, text in pending.items()}
    state.write(record)
    return record


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines and revenue of each month in two versions of the monthly KPIs; 0 where a month is missing."""
    sides = [kpis.select("report_month", *(F.when(F.lit(side == own), F.col(c)).alias(f"{name}_{side}") for side in ("before", "after") for name, c in (("lines", "total_line_items"), ("revenue", "net_revenue"))))
             for own, kpis in (("before", before), ("after", after))]
    found = sides[0].unionByName(sides[1]).groupBy("report_month")
    return found.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in (("lines_before", "long"), ("lines_after", "long"), ("revenue_before", "double"), ("revenue_after", "double")))).orderBy("report_month")


def release(wh: Warehouse, before: Mapping[str, str], after: Mapping[str, str]) -> DataFrame:
    """Run all declared checks on two builds, and put the second in force for readers if no check newly fails.

    One row for each check. The first build is in force until then, and stays if a check regresses.
    """
    spark, state = wh.spark, in_force(wh, "released")
    if not state.read():
        state.write(before)
    check = ["layer", "table_name", "column_name", "check_name"]
    old, new = (quality_run(tables(spark, record)).select(*check, F.col("failures").alias(name)) for record, name in ((before, "failures_before"), (after, "failures_after")))
    regressed = (F.col("failures_before") == 0) & (F.col("failures_after") > 0)
    # One row for each declared check, kept so that the verdict and the report agree.
    rows = old.join(new, check).withColumn("regressed", regressed).collect()
    released = not any(r.regressed for r in rows)
    if released:
        state.write(after)
    report = spark.createDataFrame(rows, "layer string, table_name string, column_name string, check_name string, failures_before long, failures_after long, regressed boolean")
    return report.withColumn("released", F.lit(released))
