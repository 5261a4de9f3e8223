"""Declared-check suites and physical plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stratum import jobs
from stratum.context import RunContext
from stratum.operators.relational import distinct_counts, lookup_from_afar, lookup_join
from stratum.plans import quality as QS
from stratum.plans.warehouse import lazy_tables
from stratum.sources.io import SourceSet
from tests.conftest import data_dir
from tests.fixture import fixture_sources


@pytest.fixture(scope="module")
def fixture_tables(spark):
    return lazy_tables(fixture_sources(spark), RunContext())


def test_catalog_sizes():
    assert {k: len(v) for k, v in QS.CHECKS.items()} == {"bronze": 46, "silver": 61, "gold": 51}
    keys = [(c.table, c.column, c.kind) for c in QS.BRONZE_CHECKS + QS.SILVER_CHECKS + QS.GOLD_CHECKS]
    assert len(keys) == len(set(keys))


def test_suite_counts_match_direct_queries(spark, fixture_tables):
    res = {(r.table_name, r.column_name, r.check_name): r for r in QS.quality_run(fixture_tables).collect()}
    assert len(res) == 158
    t = fixture_tables
    # Region keys: one NULL; region names: ' africa ' is outside the labels.
    assert res[("bronze_region", "r_regionkey", "not_null")].failures == 1
    assert res[("bronze_region", "r_name", "accepted_values")].failures == 1
    # Nation 2 points at region 9, which does not exist.
    assert res[("bronze_nation", "n_regionkey", "relationships")].failures == 1
    # Quantity > 0 passes everywhere; the orphan line fails the order relationship.
    assert res[("bronze_lineitem", "l_quantity", "accepted_range")].passed
    assert res[("silver_lineitem", "order_key", "relationships")].failures == 1
    # Customers without orders have NULL value: the gold not-null check reports them.
    assert res[("gold_customer_analytics", "total_order_value", "not_null")].failures == 2
    direct = t["silver_customer"].where(F.col("account_balance").isNull()).count()
    assert res[("silver_customer", "account_balance", "not_null")].failures == direct
    scores = {r.layer: r for r in QS.quality_scores(QS.quality_run(fixture_tables)).collect()}
    assert scores["bronze"].checks_run == 46 and 0 <= scores["gold"].quality_score <= 1


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["gold_customer_analytics", "gold_sales_analytics", "gold_supplier_performance",
                                  "gold_regional_analysis", "gold_monthly_kpis", "pricing_summary",
                                  "customer_concentration_by_region", "product_sales"])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan has {bad}"


def test_distinct_counts_spread_the_rows_of_one_file(spark):
    rows = spark.range(0, 100, 1, 1).selectExpr("id % 2 as side", "id % 7 as a", "id % 5 as b")
    counts = distinct_counts(rows, ["side"], {"n_a": "a", "n_b": "b"})
    assert sorted(map(tuple, counts.collect())) == [(0, 7, 5), (1, 7, 5)]
    # From the scan upwards: the rows are dealt out before their values are gathered.
    steps = plan_text(counts).split("Range (")[0].splitlines()[::-1]
    first = next(step for step in steps if "Exchange" in step or "HashAggregate" in step)
    assert "Exchange hashpartitioning(a" in first


@pytest.mark.parametrize("name", ["gold_sales_analytics", "gold_regional_analysis", "gold_monthly_kpis"])
def test_distinct_counts_copy_no_measures(spark, name):
    # Spark plans several distinct counts as one copy of each line, measures included, per count.
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert "Expand" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_supplier_offers_never_join_lines(spark):
    t = lazy_tables(SourceSet(spark, data_dir("sf0.001")), RunContext(), ["gold_supplier_performance"])
    from stratum.plans import gold as G
    df = G.gold_supplier_performance(t["silver_supplier"], t["silver_partsupp"], t["silver_lineitem"], RunContext())
    # The offer and line sides are aggregated per supplier before any join.
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "CartesianProduct" not in optimized
    assert df.count() == t["silver_supplier"].select("supplier_key").distinct().count()


def test_filters_and_columns_reach_the_line_scan(spark):
    df = jobs.pricing_summary(spark, data_dir("sf0.001"))
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    scan = [b for b in text.split("\n\n") if "src_lineitem" in b and "Scan parquet" in b][0]
    assert "LessThanOrEqual(l_shipdate,1998-09-02)" in scan
    assert "l_comment" not in scan and "l_shipmode" not in scan


def test_quality_run_reads_the_stored_warehouse(spark):
    ctx = RunContext(scale_label="stored_fixture")
    src = fixture_sources(spark)
    jobs.warehouse_build(spark, "unused", sources=src, ctx=ctx).collect()
    stored = jobs.stored_warehouse(spark, "unused", sources=src, ctx=ctx)
    # The stored tables are read back, not planned again from the sources.
    for t, df in stored.items():
        folder = f"/{src.dataset_named('stored_fixture')}/{t.split('_', 1)[0]}/{t}/"
        assert df.inputFiles() and all(folder in f for f in df.inputFiles())
    from_store = {(r.table_name, r.column_name, r.check_name): r.failures
                  for r in jobs.warehouse_quality_run(spark, "unused", sources=src, ctx=ctx).collect()}
    fresh = {(r.table_name, r.column_name, r.check_name): r.failures
             for r in QS.quality_run(lazy_tables(src, ctx)).collect()}
    assert len(from_store) == 158 and from_store == fresh
    rebuilt = jobs.warehouse_quality_run(spark, "unused", sources=src, ctx=ctx, rebuild=True).collect()
    assert len(rebuilt) == 158


def test_missing_stored_table_triggers_a_build(spark):
    from stratum.sources.io import Warehouse
    ctx = RunContext(scale_label="never_built_fixture")
    wh = Warehouse(spark, fixture_sources(spark).dataset_named("never_built_fixture"))
    assert not wh.exists("gold", "gold_monthly_kpis")
    out = jobs.warehouse_quality_run(spark, "unused", sources=fixture_sources(spark), ctx=ctx).collect()
    assert len(out) == 158 and wh.exists("gold", "gold_monthly_kpis")


def test_lookups_from_afar_shuffle_a_wide_row_once(spark):
    lines = spark.createDataFrame([(1, 7, "a"), (1, 7, "a"), (1, 8, "b"), (2, None, "c"), (2, 9, "d"), (3, 7, "e")], "order long, part long, remark string")
    parts = spark.createDataFrame([(7, "x"), (7, "y"), (8, None), (None, "z")], "key long, name string")
    near = lookup_join(lines, parts, "part", "key", {"found": "name"}, "hit")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        far = lines.repartition("order")
        for n in (1, 2):
            far = lookup_from_afar(far, parts, "order", "part", "key", {f"found{n}": "name"}, f"hit{n}")
        plan = far._jdf.queryExecution().executedPlan().toString()
        rows = sorted(map(str, (tuple(r) for r in far.select("order", "part", "remark", "found1", "hit1").distinct().collect())))
        count = far.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert rows == sorted(map(str, (tuple(r) for r in near.distinct().collect())))
    assert count == 2 * 4 + 1 + 1 + 1 + 4
    # The rows themselves are dealt by their order alone; only their keys travel by more columns.
    wide = re.findall(r"Exchange [^\n]*\n[^\n]*remark#", plan)
    assert len(wide) == 1 and "hashpartitioning(order#" in wide[0] and "part#" not in wide[0].split("\n")[0]


def test_mart_checks_read_lines_stored_once(spark):
    files = jobs.quality_gold_report(spark, "unused", sources=fixture_sources(spark)).inputFiles()
    assert any("/checks/silver_lineitem/" in f for f in files)


def test_marts_shuffle_no_amounts_that_follow_from_others(spark, scratch_dir):
    from stratum.plans import gold as G
    from stratum.sources.io import Warehouse
    t = lazy_tables(fixture_sources(spark), RunContext())
    lines = Warehouse(spark, "one", scratch_dir).write(t["silver_lineitem"], "silver", "silver_lineitem")
    for mart in (G.gold_sales_analytics(lines, RunContext()), G.gold_regional_analysis(lines, t["silver_customer"], t["silver_partsupp"], RunContext())):
        text = plan_text(mart)
        assert "extended_price" in text and "discount_amount" not in text and "unit_price" not in text.replace("avg_unit_price", "")


@pytest.mark.parametrize(("job", "folder"), [(jobs.gold_regional_analysis, "regional_analysis"), (jobs.gold_supplier_performance_entity_grain, "entity_grain"),
                                             (jobs.gold_customer_analytics_entity_grain, "entity_grain")])
def test_marts_of_many_steps_read_stored_rows(spark, job, folder):
    assert any(f"/{folder}/" in f for f in job(spark, "unused", sources=fixture_sources(spark)).inputFiles())


def test_reconciled_lines_are_stored_without_their_texts(spark):
    files = jobs.revenue_reconciliation(spark, "unused", sources=fixture_sources(spark)).inputFiles()
    stored = spark.read.parquet(next(f for f in files if "/reconciliation/" in f))
    assert not {"line_comment", "part_name", "customer_name"} & set(stored.columns)
