"""Runnable jobs: each takes a Spark session and the folder of raw sources.

A job reads the eight raw sources (``src_*.parquet``) from ``source_dir``,
runs one model, report, check or build and returns its result as a
DataFrame. Jobs whose purpose is to store tables write them under the
warehouse root (see :func:`stratum.sources.io.warehouse_root`), in a folder
named after the data set, and return what was stored. Parameters default to
the values the reports and checks are usually run with.

``sources`` may replace the raw sources with DataFrames in hand (a
:class:`~stratum.sources.io.SourceSet`), for example when a source is
produced by another system.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.context import RunContext
from stratum.operators import checks as T
from stratum.operators import rules as Q
from stratum.operators.changes import BatchMerge, compact_changes, version_history
from stratum.plans import catalog as C
from stratum.plans import gold as G
from stratum.plans import insights as I
from stratum.plans import monitoring as M
from stratum.plans import quality as QS
from stratum.plans import refresh as R
from stratum.plans import reports as A
from stratum.plans import warehouse as W
from stratum.plans.warehouse import (
    ALL_TABLES,
    BRONZE_ORDER,
    GOLD_ORDER,
    SILVER_ORDER,
    build,
    lazy_tables,
    row_counts,
)
from stratum.sources.io import SourceSet, Warehouse, conform, enough_partitions, spread, state_root
from stratum.sources.schemas import CHANGE_FEED, LINE_COLUMNS, LINEITEM_CHANGES, SOURCES
from stratum.streaming.lines import ingest_lines, run_ship_month_revenue


def _setup(spark: SparkSession, source_dir: str, sources: SourceSet | None = None,
           ctx: RunContext | None = None) -> tuple[SourceSet, RunContext, Warehouse]:
    src = sources or SourceSet(spark, source_dir)
    run = ctx or RunContext(scale_label=src.scale_label)
    return src, run, Warehouse(spark, src.dataset_named(run.scale_label))


def _lazy(spark, source_dir, sources, tables, ctx=None, grain="joined"):
    src, run, _ = _setup(spark, source_dir, sources, ctx)
    return lazy_tables(src, run, tables, grain)


# ----- sources and bronze -----------------------------------------------------

def source_row_counts(spark: SparkSession, source_dir: str, sources: SourceSet | None = None) -> DataFrame:
    """Rows of each raw source; a missing source fails the job."""
    src, _, _ = _setup(spark, source_dir, sources)
    return M.source_row_counts(src)


def source_volume_profile(spark: SparkSession, source_dir: str, sources: SourceSet | None = None) -> DataFrame:
    """Volume, distinct rows, NULL keys and repeated keys of each raw source."""
    src, _, _ = _setup(spark, source_dir, sources)
    return M.source_volume_profile(src)


def _bronze_one(table: str):
    def job(spark: SparkSession, source_dir: str, sources: SourceSet | None = None,
            ctx: RunContext | None = None) -> DataFrame:
        src, run, wh = _setup(spark, source_dir, sources, ctx)
        return build([table], src, run, wh)[table]
    job.__name__ = table
    job.__doc__ = f"Land the raw source as {table} (unchanged rows plus lineage) and return the stored table."
    return job


bronze_region = _bronze_one("bronze_region")
bronze_nation = _bronze_one("bronze_nation")
bronze_customer = _bronze_one("bronze_customer")
bronze_supplier = _bronze_one("bronze_supplier")
bronze_part = _bronze_one("bronze_part")
bronze_partsupp = _bronze_one("bronze_partsupp")
bronze_orders = _bronze_one("bronze_orders")
bronze_lineitem = _bronze_one("bronze_lineitem")


def bronze_layer_load(spark: SparkSession, source_dir: str, sources: SourceSet | None = None,
                      ctx: RunContext | None = None) -> DataFrame:
    """Store all eight bronze tables; report source and stored rows of each."""
    src, run, wh = _setup(spark, source_dir, sources, ctx)
    stored = build(BRONZE_ORDER, src, run, wh)
    parts = []
    for s in SOURCES:
        b = "bronze_" + s[len("src_"):]
        n_src = src[s].agg(F.count(F.lit(1)).alias("source_rows"))
        n_out = stored[b].agg(F.count(F.lit(1)).alias("written_rows"))
        parts.append(n_src.unionByName(n_out, allowMissingColumns=True)
                     .agg(F.max("source_rows").alias("source_rows"), F.max("written_rows").alias("written_rows"))
                     .select(F.lit(b).alias("table_name"), "source_rows", "written_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----- silver -------------------------------------------------------------------

def _silver_one(table: str):
    def job(spark: SparkSession, source_dir: str, sources: SourceSet | None = None,
            ctx: RunContext | None = None) -> DataFrame:
        src, run, wh = _setup(spark, source_dir, sources, ctx)
        plans = lazy_tables(src, run, [table])
        return wh.write(plans[table], "silver", table)
    job.__name__ = table
    job.__doc__ = f"Build and store {table} from the raw sources; return the stored table."
    return job


silver_region = _silver_one("silver_region")
silver_nation = _silver_one("silver_nation")
silver_customer = _silver_one("silver_customer")
silver_supplier = _silver_one("silver_supplier")
silver_part = _silver_one("silver_part")
silver_partsupp = _silver_one("silver_partsupp")
silver_orders = _silver_one("silver_orders")
silver_lineitem = _silver_one("silver_lineitem")


def silver_layer_build(spark: SparkSession, source_dir: str, sources: SourceSet | None = None,
                       ctx: RunContext | None = None) -> DataFrame:
    """Store bronze and the eight silver tables, parents first; report input, written and dropped rows."""
    src, run, wh = _setup(spark, source_dir, sources, ctx)
    stored = build(BRONZE_ORDER + SILVER_ORDER, src, run, wh)
    parts = []
    for t in SILVER_ORDER:
        b = "bronze_" + t[len("silver_"):]
        i = stored[b].agg(F.count(F.lit(1)).alias("input_rows"))
        w = stored[t].agg(F.count(F.lit(1)).alias("written_rows"))
        parts.append(i.unionByName(w, allowMissingColumns=True)
                     .agg(F.max("input_rows").alias("input_rows"), F.max("written_rows").alias("written_rows"))
                     .select(F.lit(t).alias("table_name"), "input_rows", "written_rows",
                             (F.col("input_rows") - F.col("written_rows")).alias("dropped_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_lineitem_rejects(spark: SparkSession, source_dir: str, sources: SourceSet | None = None,
                            ctx: RunContext | None = None) -> DataFrame:
    """Store the raw lines the silver filter drops, with reasons, as a quarantine table."""
    src, run, wh = _setup(spark, source_dir, sources, ctx)
    rejects = M.lineitem_rejects(src["src_lineitem"])
    return wh.write(rejects, "quarantine", "silver_lineitem_rejects")


def partitioned_lineitem_export(spark: SparkSession, source_dir: str, sources: SourceSet | None = None,
                                ctx: RunContext | None = None) -> DataFrame:
    """Store silver lines partitioned by order year, sorted by order date; count rows per year."""
    src, run, wh = _setup(spark, source_dir, sources, ctx)
    lines = lazy_tables(src, run, ["silver_lineitem"])["silver_lineitem"]
    stored = wh.write(lines, "export", "silver_lineitem_by_year", partition_by=["order_year"],
                      sort_within=["order_date", "order_key"])
    return (stored.groupBy(F.col("order_year").cast("int").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("row_count")))


# ----- gold ---------------------------------------------------------------------

def _silver_with_stored_lines(spark: SparkSession, src: SourceSet, run: RunContext, wh: Warehouse, folder: str,
                              columns: list[str]) -> dict[str, DataFrame]:
    """The silver tables as plans, but for the line table: it is stored once for all its readers, with the given columns."""
    with enough_partitions(spark, src.values()):
        silver = lazy_tables(src, run, SILVER_ORDER)
        return silver | {"silver_lineitem": wh.write(silver["silver_lineitem"].select(*columns), folder, "silver_lineitem")}


def _gold_one(table: str):
    def job(spark: SparkSession, source_dir: str, sources: SourceSet | None = None,
            ctx: RunContext | None = None) -> DataFrame:
        return _lazy(spark, source_dir, sources, [table], ctx)[table]
    job.__name__ = table
    job.__doc__ = f"{table} from the raw sources (joined grain)."
    return job


def _gold_entity_grain(table: str):
    def job(spark: SparkSession, source_dir: str, sources: SourceSet | None = None,
            ctx: RunContext | None = None) -> DataFrame:
        src, run, wh = _setup(spark, source_dir, sources, ctx)
        with enough_partitions(spark, src.values()):
            return wh.write(lazy_tables(src, run, [table], "entity")[table], "entity_grain", table)
    job.__name__ = f"{table}_entity_grain"
    job.__doc__ = f"Build and store {table} from the raw sources (entity grain); return the stored table."
    return job


def gold_customer_analytics(spark: SparkSession, source_dir: str, sources: SourceSet | None = None, ctx: RunContext | None = None,
                            year_basis: str = "elapsed") -> DataFrame:
    """gold_customer_analytics from the raw sources (joined grain).

    ``year_basis`` says what orders per year are divided by: "elapsed" years or
    "calendar" years touched.
    """
    src, run, _ = _setup(spark, source_dir, sources, ctx)
    silver = lazy_tables(src, run, ["silver_lineitem"])
    return G.gold_customer_analytics(*(silver[t] for t in ("silver_customer", "silver_orders", "silver_lineitem")), run, year_basis=year_basis)


gold_customer_analytics_entity_grain = _gold_entity_grain("gold_customer_analytics")
gold_sales_analytics = _gold_one("gold_sales_analytics")
gold_supplier_performance = _gold_one("gold_supplier_performance")
gold_supplier_performance_entity_grain = _gold_entity_grain("gold_supplier_performance")


def gold_regional_analysis(spark: SparkSession, source_dir: str, sources: SourceSet | None = None, ctx: RunContext | None = None) -> DataFrame:
    """gold_regional_analysis from the raw sources (joined grain). Its lines are stored once, as measures and distinct counts both read them."""
    src, run, wh = _setup(spark, source_dir, sources, ctx)
    silver = _silver_with_stored_lines(spark, src, run, wh, "regional_analysis", G.REGION_LINES)
    return G.gold_regional_analysis(silver["silver_lineitem"], silver["silver_customer"], silver["silver_partsupp"], run)


gold_monthly_kpis = _gold_one("gold_monthly_kpis")


def gold_layer_build(spark: SparkSession, source_dir: str, sources: SourceSet | None = None,
                     ctx: RunContext | None = None) -> DataFrame:
    """Store silver, then the five marts from the stored silver; report each mart's rows."""
    src, run, wh = _setup(spark, source_dir, sources, ctx)
    cores = spark.sparkContext.defaultParallelism
    # Bronze stays a plan over the sources; the large ones are spread over the
    # cores as a stored bronze table would be, so the stored silver tables and
    # the marts that read them are not limited to the sources' split count.
    bronze = {t: spread(df, cores) if t in W.SPREAD_ON_LANDING else df
              for t, df in lazy_tables(src, run, BRONZE_ORDER).items()}
    stored = build(SILVER_ORDER + GOLD_ORDER, src, run, wh, given=bronze)
    return row_counts(stored, GOLD_ORDER)


def warehouse_build(spark: SparkSession, source_dir: str, sources: SourceSet | None = None,
                    ctx: RunContext | None = None) -> DataFrame:
    """Full rebuild of all 21 warehouse tables; report layer, table and stored rows."""
    src, run, wh = _setup(spark, source_dir, sources, ctx)
    return W.warehouse_build(src, run, wh)


def build_selected_models(spark: SparkSession, source_dir: str, target: str = "gold_monthly_kpis",
                          sources: SourceSet | None = None, ctx: RunContext | None = None) -> DataFrame:
    """Store ``target`` and every table it depends on, nothing else; report their rows."""
    src, run, wh = _setup(spark, source_dir, sources, ctx)
    return W.build_selected(target, src, run, wh)


# ----- reports ------------------------------------------------------------------

def pricing_summary(spark: SparkSession, source_dir: str, anchor: str = "1998-12-01", days: int = 90,
                    sources: SourceSet | None = None) -> DataFrame:
    """Pricing summary of shipped lines up to ``anchor - days``."""
    t = _lazy(spark, source_dir, sources, ["silver_lineitem"])
    return A.pricing_summary(t["silver_lineitem"], anchor, days)


def top_customers(spark: SparkSession, source_dir: str, min_value: float = 100000, n: int = 20,
                  sources: SourceSet | None = None) -> DataFrame:
    """Top customers by total order value."""
    t = _lazy(spark, source_dir, sources, ["gold_customer_analytics"])
    return A.top_customers(t["gold_customer_analytics"], min_value, n)


def regional_trade(spark: SparkSession, source_dir: str, year: int = 1996,
                   sources: SourceSet | None = None) -> DataFrame:
    """One year's trade flows between regions, by nation pair."""
    t = _lazy(spark, source_dir, sources, ["gold_regional_analysis"])
    return A.regional_trade(t["gold_regional_analysis"], year)


def top_suppliers(spark: SparkSession, source_dir: str, min_revenue: float = 50000, n: int = 15,
                  sources: SourceSet | None = None) -> DataFrame:
    """Top suppliers by revenue."""
    t = _lazy(spark, source_dir, sources, ["gold_supplier_performance"])
    return A.top_suppliers(t["gold_supplier_performance"], min_revenue, n)


def monthly_trends(spark: SparkSession, source_dir: str, sources: SourceSet | None = None) -> DataFrame:
    """Month-by-month trends from the monthly KPIs."""
    t = _lazy(spark, source_dir, sources, ["gold_monthly_kpis"])
    return A.monthly_trends(t["gold_monthly_kpis"])


def product_sales(spark: SparkSession, source_dir: str, year: int = 1996, min_revenue: float = 10000,
                  sources: SourceSet | None = None) -> DataFrame:
    """One order year's product sales above a revenue floor."""
    t = _lazy(spark, source_dir, sources, ["silver_lineitem"])
    return A.product_sales(t["silver_lineitem"], t["silver_part"], year, min_revenue)


def customer_concentration_by_region(spark: SparkSession, source_dir: str,
                                     sources: SourceSet | None = None) -> DataFrame:
    """Each customer's share of and rank in its region's revenue."""
    t = _lazy(spark, source_dir, sources, ["silver_lineitem"])
    return M.customer_concentration(t["silver_lineitem"])


def approx_monthly_activity(spark: SparkSession, source_dir: str, sources: SourceSet | None = None) -> DataFrame:
    """Monthly activity with sketch-based distinct counts."""
    t = _lazy(spark, source_dir, sources, ["silver_lineitem"])
    return M.approx_monthly_activity(t["silver_lineitem"])


# ----- declared checks ------------------------------------------------------------

def unique_value_check(spark: SparkSession, source_dir: str, table: str = "bronze_orders",
                       column: str = "o_orderkey", sources: SourceSet | None = None) -> DataFrame:
    """Values of ``table.column`` held by more than one row."""
    return T.unique_violations(_lazy(spark, source_dir, sources, [table])[table], column)


def not_null_check(spark: SparkSession, source_dir: str, table: str = "bronze_orders", column: str = "o_custkey",
                   sources: SourceSet | None = None) -> DataFrame:
    """Rows of ``table`` whose ``column`` is NULL, with the source columns."""
    df = _lazy(spark, source_dir, sources, [table])[table]
    return T.not_null_violations(df, column).select(*_source_columns(table, df))


def accepted_values_check(spark: SparkSession, source_dir: str, table: str = "bronze_region",
                          column: str = "r_name", values=QS.REGIONS,
                          sources: SourceSet | None = None) -> DataFrame:
    """Non-NULL values of ``table.column`` outside ``values``, with row counts."""
    return T.accepted_values_violations(_lazy(spark, source_dir, sources, [table])[table], column, values)


def relationship_check(spark: SparkSession, source_dir: str, child: str = "bronze_lineitem",
                       column: str = "l_orderkey", parent: str = "bronze_orders", field: str = "o_orderkey",
                       sources: SourceSet | None = None) -> DataFrame:
    """Child keys with no parent."""
    t = _lazy(spark, source_dir, sources, [child, parent])
    return T.relationship_violations(t[child], column, t[parent], field)


def accepted_range_check(spark: SparkSession, source_dir: str, table: str = "bronze_lineitem",
                         column: str = "l_quantity", min_value=0, max_value=None, inclusive: bool = False,
                         sources: SourceSet | None = None) -> DataFrame:
    """Rows of ``table`` outside the range, with the source columns."""
    df = _lazy(spark, source_dir, sources, [table])[table]
    return T.accepted_range_violations(df, column, min_value, max_value, inclusive).select(
        *_source_columns(table, df))


def _source_columns(table: str, df: DataFrame) -> list[str]:
    if table.startswith("bronze_"):
        return SOURCES["src_" + table[len("bronze_"):]].fieldNames()
    return df.columns


def quality_bronze_report(spark: SparkSession, source_dir: str, sources: SourceSet | None = None) -> DataFrame:
    """The 46 declared bronze checks, one row each."""
    return QS.layer_report("bronze", _lazy(spark, source_dir, sources, BRONZE_ORDER))


def quality_silver_report(spark: SparkSession, source_dir: str, sources: SourceSet | None = None) -> DataFrame:
    """The 61 declared silver checks over the silver tables of the raw sources.

    All checks run as one query, so the lookups and shuffles they share are
    computed once and no intermediate table is written.
    """
    return QS.layer_report("silver", _lazy(spark, source_dir, sources, SILVER_ORDER))


def quality_gold_report(spark: SparkSession, source_dir: str, sources: SourceSet | None = None) -> DataFrame:
    """The 51 declared gold checks over the marts of the raw sources. The line table is stored once, as all five marts read it."""
    src, run, wh = _setup(spark, source_dir, sources)
    silver = _silver_with_stored_lines(spark, src, run, wh, "checks", G.MART_LINES)
    return QS.layer_report("gold", build(GOLD_ORDER, src, run, None, given=silver))


def stored_warehouse(spark: SparkSession, source_dir: str, sources: SourceSet | None = None,
                     ctx: RunContext | None = None, rebuild: bool = False) -> dict[str, DataFrame]:
    """The 21 tables of this data set's last full build, whatever single-table jobs stored since.

    Before the first one, or with ``rebuild=True``, the whole warehouse is built
    (see :func:`warehouse_build`).
    """
    src, run, wh = _setup(spark, source_dir, sources, ctx)
    record = {} if rebuild else W.in_force(wh).read()
    return R.tables(spark, record) if record else W.build_all(src, run, wh)


def warehouse_quality_run(spark: SparkSession, source_dir: str, sources: SourceSet | None = None,
                          ctx: RunContext | None = None, rebuild: bool = False) -> DataFrame:
    """Run all 158 declared checks over the stored warehouse tables.

    The checks read what :func:`warehouse_build` stored for this data set; a
    warehouse not built yet is built first, and ``rebuild=True`` always
    rebuilds before checking.
    """
    return QS.quality_run(stored_warehouse(spark, source_dir, sources, ctx, rebuild))


def quality_score_summary(spark: SparkSession, source_dir: str, sources: SourceSet | None = None,
                          rebuild: bool = False) -> DataFrame:
    """Checks run, passed, failed rows and pass score per layer of the stored warehouse."""
    return QS.quality_scores(warehouse_quality_run(spark, source_dir, sources, rebuild=rebuild))


# ----- business rules ---------------------------------------------------------------

def _rule(name: str, fn, tables: list[str]):
    def job(spark: SparkSession, source_dir: str, sources: SourceSet | None = None, **bounds) -> DataFrame:
        return fn(_lazy(spark, source_dir, sources, tables), **bounds)
    job.__name__ = name
    job.__doc__ = f"Violations of the {name.replace('_', ' ')} rule on silver data. Range rules take their bounds as ``lo`` and ``hi``."
    return job


line_price_calculation_check = _rule("line_price_calculation_check",
                                     lambda t: Q.line_price_calculation(t["silver_lineitem"]), ["silver_lineitem"])
order_total_reconciliation_check = _rule(
    "order_total_reconciliation_check",
    lambda t: Q.order_total_reconciliation(t["silver_orders"], t["silver_lineitem"]), ["silver_lineitem"])
ship_date_logic_check = _rule("ship_date_logic_check", lambda t: Q.ship_date_logic(t["silver_lineitem"]),
                              ["silver_lineitem"])
receipt_date_logic_check = _rule("receipt_date_logic_check", lambda t: Q.receipt_date_logic(t["silver_lineitem"]),
                                 ["silver_lineitem"])
commit_date_logic_check = _rule("commit_date_logic_check", lambda t: Q.commit_date_logic(t["silver_lineitem"]),
                                ["silver_lineitem"])
discount_rate_range_check = _rule("discount_rate_range_check",
                                  lambda t, **bounds: Q.discount_rate_range(t["silver_lineitem"], **bounds), ["silver_lineitem"])
tax_rate_range_check = _rule("tax_rate_range_check", lambda t, **bounds: Q.tax_rate_range(t["silver_lineitem"], **bounds),
                             ["silver_lineitem"])
profit_margin_logic_check = _rule("profit_margin_logic_check",
                                  lambda t, **bounds: Q.profit_margin_logic(t["silver_partsupp"], **bounds), ["silver_partsupp"])
order_date_range_check = _rule("order_date_range_check", lambda t, **bounds: Q.date_range(t["silver_orders"], **bounds),
                               ["silver_orders"])
customer_nation_consistency_check = _rule(
    "customer_nation_consistency_check", lambda t: Q.customer_nation_consistency(t["silver_customer"]),
    ["silver_customer"])
orphaned_lines_check = _rule("orphaned_lines_check",
                             lambda t: Q.orphaned_lines(t["silver_lineitem"], t["silver_orders"]), ["silver_lineitem"])
partsupp_uniqueness_check = _rule("partsupp_uniqueness_check",
                                  lambda t: Q.partsupp_uniqueness(t["silver_partsupp"]), ["silver_partsupp"])
quantity_reasonableness_check = _rule("quantity_reasonableness_check",
                                      lambda t, **bounds: Q.quantity_reasonableness(t["silver_lineitem"], **bounds), ["silver_lineitem"])
revenue_consistency_check = _rule("revenue_consistency_check",
                                  lambda t: Q.revenue_consistency(t["silver_lineitem"]), ["silver_lineitem"])


def business_rule_checks(spark: SparkSession, source_dir: str, sources: SourceSet | None = None) -> DataFrame:
    """Violation counts of the fourteen business rules over the silver tables, run as one query."""
    return Q.rule_summary(_lazy(spark, source_dir, sources, SILVER_ORDER))


def phone_format_check(spark: SparkSession, source_dir: str, sources: SourceSet | None = None) -> DataFrame:
    """Customers and suppliers with a missing or malformed phone."""
    t = _lazy(spark, source_dir, sources, ["bronze_customer", "bronze_supplier"])
    return M.phone_format(t["bronze_customer"], t["bronze_supplier"])


def future_date_check(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(1998, 12, 31),
                      sources: SourceSet | None = None) -> DataFrame:
    """Order and line dates later than ``as_of``."""
    t = _lazy(spark, source_dir, sources, ["bronze_orders", "bronze_lineitem"])
    return M.future_dates(t["bronze_orders"], t["bronze_lineitem"], as_of)


# ----- change feed ------------------------------------------------------------------

def read_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The line change feed under its declared schema."""
    raw = spark.read.parquet(f"{source_dir.rstrip('/')}/{CHANGE_FEED}.parquet")
    return conform(raw, LINEITEM_CHANGES, CHANGE_FEED)


def lineitem_change_compaction(spark: SparkSession, source_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """The change in force per (order, line number)."""
    compacted = compact_changes(changes if changes is not None else read_changes(spark, source_dir))
    return compacted.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


def incremental_lineitem_merge(spark: SparkSession, source_dir: str, max_batches: int | None = None,
                               sources: SourceSet | None = None, changes: DataFrame | None = None,
                               state: str | None = None) -> DataFrame:
    """Apply pending change batches to the stored line table and return it.

    Progress is recorded per batch under ``state`` (default: a folder for
    this data set under :func:`stratum.sources.io.state_root`), so a rerun
    resumes and never reapplies a batch. A feed may hold new batches only.
    """
    src, run, _ = _setup(spark, source_dir, sources)
    folder = state or f"{state_root(spark)}/lineitem_merge/{src.dataset}"
    merge = BatchMerge(spark, f"{folder}/table", f"{folder}/applied_batches")
    feed = changes if changes is not None else read_changes(spark, source_dir)
    return merge.run(src["src_lineitem"], feed, max_batches).select(*LINE_COLUMNS)


def refreshed_warehouse(spark: SparkSession, source_dir: str, max_batches: int | None = None, sources: SourceSet | None = None,
                        changes: DataFrame | None = None, ctx: RunContext | None = None) -> tuple[dict[str, str], dict[str, str]]:
    """Bring the built warehouse up to date with the change feed; the records of the build and of the tables after it."""
    src, run, wh = _setup(spark, source_dir, sources, ctx)
    if not W.in_force(wh).read():
        W.build_all(src, run, wh)
    feed = changes if changes is not None else read_changes(spark, source_dir)
    return W.in_force(wh).read(), R.refresh(wh, feed, run, max_batches)


def incremental_warehouse_refresh(spark: SparkSession, source_dir: str, max_batches: int | None = None, sources: SourceSet | None = None,
                                  changes: DataFrame | None = None, ctx: RunContext | None = None) -> DataFrame:
    """Apply pending line corrections to the built warehouse; show each month's lines and revenue before and after all of them.

    The refreshed tables stand beside the build, which stays as it was.
    """
    before, after = refreshed_warehouse(spark, source_dir, max_batches, sources, changes, ctx)
    return R.restated_months(*(R.tables(spark, record, ["gold_monthly_kpis"])["gold_monthly_kpis"] for record in (before, after)))


def warehouse_release(spark: SparkSession, source_dir: str, sources: SourceSet | None = None,
                      changes: DataFrame | None = None, ctx: RunContext | None = None) -> DataFrame:
    """Check the refreshed warehouse against the build, and release it if no check newly fails.

    One record names the tables of a release, so readers (see
    :func:`released_warehouse`) have all 21 of one build at any time.
    """
    before, after = refreshed_warehouse(spark, source_dir, None, sources, changes, ctx)
    _, _, wh = _setup(spark, source_dir, sources, ctx)
    return R.release(wh, before, after)


def released_warehouse(spark: SparkSession, source_dir: str, sources: SourceSet | None = None, ctx: RunContext | None = None) -> dict[str, DataFrame]:
    """The 21 tables of the release in force."""
    _, _, wh = _setup(spark, source_dir, sources, ctx)
    return R.tables(spark, W.in_force(wh, "released").read())


def lineitem_version_history(spark: SparkSession, source_dir: str, sources: SourceSet | None = None,
                             changes: DataFrame | None = None) -> DataFrame:
    """Store every version of each line over all change batches, and return them."""
    src, _, wh = _setup(spark, source_dir, sources)
    feed = changes if changes is not None else read_changes(spark, source_dir)
    return wh.write(version_history(src["src_lineitem"], feed), "history", "lineitem_versions")


# ----- questions of sales and supply ---------------------------------------------------

def order_delay_attribution(spark: SparkSession, source_dir: str, sources: SourceSet | None = None) -> DataFrame:
    """Per supplier how often it alone held up a shared order."""
    src, _, _ = _setup(spark, source_dir, sources)
    return I.order_delay_attribution(src["src_lineitem"])


def inventory_cover(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(1998, 12, 31), days: int = 365,
                    sources: SourceSet | None = None) -> DataFrame:
    """Days for which each supplier's stock of a part lasts, and what ships without stock."""
    src, _, _ = _setup(spark, source_dir, sources)
    return I.inventory_cover(src["src_partsupp"], src["src_lineitem"], as_of, days)


def least_cost_sourcing(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(1998, 12, 31), days: int = 365,
                        sources: SourceSet | None = None) -> DataFrame:
    """From which suppliers to buy a year's need of every part at the least cost."""
    src, _, _ = _setup(spark, source_dir, sources)
    return I.least_cost_sourcing(src["src_partsupp"], src["src_lineitem"], as_of, days)


def late_shipment_prediction(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(1997, 1, 1), sources: SourceSet | None = None) -> DataFrame:
    """How likely each line ordered since ``cutoff`` is to ship late, judged when it was ordered."""
    src, _, _ = _setup(spark, source_dir, sources)
    return I.late_shipment_prediction(src["src_lineitem"], src["src_orders"], cutoff)


def revenue_reconciliation(spark: SparkSession, source_dir: str, sources: SourceSet | None = None, ctx: RunContext | None = None) -> DataFrame:
    """Explain each mart's revenue from the raw lines. The line table is stored once, as all five marts read it."""
    src, run, wh = _setup(spark, source_dir, sources, ctx)
    silver = _silver_with_stored_lines(spark, src, run, wh, "reconciliation", G.MART_LINES)
    lines = silver["silver_lineitem"]
    customer, supplier, offers = (silver[f"silver_{t}"] for t in ("customer", "supplier", "partsupp"))
    marts = {
        "gold_customer_analytics": G.gold_customer_analytics(customer, silver["silver_orders"], lines, run),
        "gold_sales_analytics": G.gold_sales_analytics(lines, run),
        "gold_supplier_performance": G.gold_supplier_performance(supplier, offers, lines, run),
        "gold_regional_analysis": G.gold_regional_analysis(lines, customer, offers, run),
        "gold_monthly_kpis": G.gold_monthly_kpis(lines, run),
    }
    return M.revenue_reconciliation(src["src_lineitem"], silver, marts)


def customer_cohort_retention(spark: SparkSession, source_dir: str, sources: SourceSet | None = None) -> DataFrame:
    """Retention and lifetime value of customers by the month of their first order."""
    src, _, _ = _setup(spark, source_dir, sources)
    return I.customer_cohort_retention(src["src_orders"])


def daily_order_backlog(spark: SparkSession, source_dir: str, sources: SourceSet | None = None) -> DataFrame:
    """Orders placed but not yet fully received, day by day."""
    src, _, _ = _setup(spark, source_dir, sources)
    return I.daily_order_backlog(src["src_orders"], src["src_lineitem"])


def parts_bought_together(spark: SparkSession, source_dir: str, min_orders: int = 2, sources: SourceSet | None = None) -> DataFrame:
    """Pairs of parts that customers order together, with their lift."""
    src, _, _ = _setup(spark, source_dir, sources)
    return I.parts_bought_together(src["src_lineitem"], min_orders)


def revenue_forecast(spark: SparkSession, source_dir: str, year: int = 1997, sources: SourceSet | None = None) -> DataFrame:
    """Monthly revenue of a year per customer region, forecast from the orders before it."""
    return I.revenue_forecast(_lazy(spark, source_dir, sources, ["silver_lineitem"])["silver_lineitem"], year)


# ----- named tables -----------------------------------------------------------------------

def catalog_warehouse_build(spark: SparkSession, source_dir: str, source_schema: str | None = None,
                            schemas: dict[str, str] | None = None, ctx: RunContext | None = None) -> DataFrame:
    """Build the warehouse from the named tables of ``source_schema`` into named tables; report their rows.

    Without a schema, the files of ``source_dir`` are first named in one of their
    own. ``schemas`` may rename the target schemas bronze, silver and gold.
    """
    src, run, _ = _setup(spark, source_dir, None, ctx)
    if source_schema is None:
        source_schema = "raw_" + "".join(c if c.isalnum() else "_" for c in src.dataset)
        C.register_sources(spark, source_dir, source_schema)
    return row_counts(C.build_named(spark, source_schema, run, schemas), ALL_TABLES, with_layer=True)


# ----- streams ------------------------------------------------------------------------

def lineitem_stream_ingest(spark: SparkSession, source_dir: str, files: str | None = None,
                           state: str | None = None, ctx: RunContext | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw line files into the bronze line table; return the table."""
    src, run, _ = _setup(spark, source_dir, None, ctx)
    folder = state or f"{state_root(spark)}/streams/{src.dataset}/lineitem_ingest"
    path = files or f"{source_dir.rstrip('/')}/src_lineitem*.parquet"
    return ingest_lines(spark, path, f"{folder}/table", f"{folder}/checkpoint", run, max_files_per_trigger)


def streaming_ship_month_revenue(spark: SparkSession, source_dir: str, files: str | None = None,
                                 state: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running ship-month revenue over the raw line files; return the table in force."""
    src, _, _ = _setup(spark, source_dir, None)
    folder = state or f"{state_root(spark)}/streams/{src.dataset}/ship_month_revenue"
    path = files or f"{source_dir.rstrip('/')}/src_lineitem*.parquet"
    return run_ship_month_revenue(spark, path, f"{folder}/table", f"{folder}/checkpoint", max_files_per_trigger)
