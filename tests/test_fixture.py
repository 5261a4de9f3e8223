"""Hand-worked results on the fixture: silver filters and flags, the marts in
both grains, growth across a missing month and the business rules."""

from __future__ import annotations

import os

import pytest

from stratum.context import RunContext
from stratum.operators import rules as Q
from stratum.plans import gold as G
from stratum.plans.warehouse import lazy_tables
from stratum.sources.io import SourceSet
from stratum.sources.schemas import SOURCES
from tests.conftest import data_dir
from tests.fixture import fixture_sources


@pytest.fixture(scope="module")
def tables(spark):
    return lazy_tables(fixture_sources(spark), RunContext(scale_label="fixture"))


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_silver_row_counts(tables):
    counts = {t: tables[t].count() for t in tables if t.startswith("silver_")}
    assert counts == {"silver_region": 2, "silver_nation": 3, "silver_customer": 3, "silver_supplier": 3,
                      "silver_part": 2, "silver_partsupp": 2, "silver_orders": 3, "silver_lineitem": 4}


def test_silver_flags_and_bands(tables):
    n = by_key(tables["silver_nation"], "nation_key")
    assert n[2].is_missing_name and n[2].is_orphaned_region and n[0].region_name == "AFRICA"
    c = by_key(tables["silver_customer"], "customer_key")
    assert (c[1].balance_category, c[1].customer_tier) == ("POSITIVE", "HIGH_VALUE")
    assert (c[2].balance_category, c[2].customer_tier) == ("ZERO", "LOW_VALUE")
    assert (c[3].balance_category, c[3].customer_tier) == ("NEGATIVE", "DEFICIT")
    assert c[3].is_orphaned_nation and c[1].market_segment == "BUILDING"
    p = by_key(tables["silver_part"], "part_key")
    assert (p[1].type_category, p[1].type_modifier, p[1].type_material) == ("SMALL", "PLATED", "TIN")
    assert (p[2].type_category, p[2].type_modifier) == ("PROMO", None)
    ps = {(r.part_key, r.supplier_key): r for r in tables["silver_partsupp"].collect()}
    assert ps[(1, 1)].profit_margin_percent == 0.5 and ps[(1, 1)].margin_category == "HIGH_MARGIN"
    assert ps[(1, 1)].stock_level_category == "HIGH_STOCK"
    assert ps[(2, 1)].margin_category == "MEDIUM_MARGIN" and ps[(2, 1)].stock_level_category == "CRITICAL_STOCK"


def test_silver_lines(tables):
    rows = sorted(tables["silver_lineitem"].collect(), key=lambda r: (r.order_key, r.line_number))
    assert [float(r.final_price) for r in rows] == [945.0, 25000.0, 51300.0, 100.0]
    assert [r.delivery_category for r in rows] == ["ON_TIME", "SLIGHTLY_LATE", "VERY_LATE", "VERY_LATE"]
    assert rows[-1].is_orphaned_order and rows[-1].order_year is None
    assert rows[0].trade_type == "DOMESTIC" and rows[2].trade_type == "INTERNATIONAL"


@pytest.mark.parametrize("grain,value,mean,rate", [("joined", 451400, 112850, 0.25),
                                                   ("entity", 251400, 83800, 1 / 3)])
def test_customer_analytics(tables, grain, value, mean, rate):
    ctx = RunContext()
    g = by_key(G.gold_customer_analytics(tables["silver_customer"], tables["silver_orders"],
                                         tables["silver_lineitem"], ctx, grain), "customer_key")
    c1 = g[1]
    assert float(c1.total_order_value) == value and c1.avg_order_value == pytest.approx(mean)
    assert c1.on_time_delivery_rate == pytest.approx(rate) and float(c1.total_revenue) == 77245
    assert c1.customer_lifespan_days == 32 and c1.orders_per_year == 3.0 and c1.total_orders == 3
    for k in (2, 3):
        assert g[k].total_orders == 0 and g[k].total_order_value is None and g[k].on_time_delivery_rate == 0
        assert (g[k].customer_value_segment, g[k].purchase_frequency_segment) == ("BASIC", "ONE_TIME")


def test_calendar_year_basis(tables):
    g = by_key(G.gold_customer_analytics(tables["silver_customer"], tables["silver_orders"],
                                         tables["silver_lineitem"], RunContext(), year_basis="calendar"),
               "customer_key")
    assert g[1].orders_per_year == 1.5


@pytest.mark.parametrize("grain,inventory,revenue,tier", [("joined", 15297, 52090, "MEDIUM_PERFORMER"),
                                                          ("entity", 5099, 26045, "LOW_PERFORMER")])
def test_supplier_performance(tables, grain, inventory, revenue, tier):
    g = by_key(G.gold_supplier_performance(tables["silver_supplier"], tables["silver_partsupp"],
                                           tables["silver_lineitem"], RunContext(), grain), "supplier_key")
    assert g[1].total_inventory == inventory and float(g[1].total_revenue_generated) == revenue
    assert g[1].revenue_performance_tier == tier
    assert g[2].parts_supplied == 0 and g[2].total_inventory is None and g[2].high_risk_ratio == 0
    assert float(g[2].total_revenue_generated) == 51300
    assert g[3].total_revenue_generated is None and g[3].returned_quantity == 0
    assert (g[3].revenue_performance_tier, g[3].delivery_performance_tier) == ("LOW_PERFORMER", "POOR")


def test_sales_and_regional(tables):
    assert G.gold_sales_analytics(tables["silver_lineitem"], RunContext()).count() == 4
    r = G.gold_regional_analysis(tables["silver_lineitem"], tables["silver_customer"], tables["silver_partsupp"],
                                 RunContext()).collect()
    assert len(r) == 3
    unknown = [x for x in r if x.customer_region == "UNKNOWN"]
    assert len(unknown) == 1 and unknown[0].order_year is None and float(unknown[0].net_revenue) == 100
    assert float(unknown[0].domestic_trade_value) == 0 and float(unknown[0].international_trade_value) == 0


def test_monthly_growth_skips_empty_month(tables):
    m = {str(r.report_month): r for r in G.gold_monthly_kpis(tables["silver_lineitem"], RunContext()).collect()}
    assert set(m) == {"1995-12-01", "1996-02-01"}
    assert float(m["1995-12-01"].net_revenue) == 25945 and m["1995-12-01"].revenue_growth_pct is None
    assert m["1996-02-01"].revenue_growth_pct == pytest.approx(97.725959, abs=1e-6)


def test_rules(tables):
    rec = Q.order_total_reconciliation(tables["silver_orders"], tables["silver_lineitem"]).collect()
    assert [(r.order_key, float(r.difference)) for r in rec] == [(100, 174055.0)]
    orphans = Q.orphaned_lines(tables["silver_lineitem"], tables["silver_orders"]).collect()
    assert [r.order_key for r in orphans] == [999]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rule_summary_equals_each_rule_counted_alone(spark, folder):
    src = SourceSet(spark, data_dir(folder))
    if not os.path.exists(os.path.join(data_dir(folder), "src_partsupp.parquet")):
        # Offers are not needed by the line rules; an empty offers table stands in.
        src = src.with_table("src_partsupp", spark.createDataFrame([], SOURCES["src_partsupp"]))
    silver = lazy_tables(src, RunContext(), ["silver_lineitem", "silver_partsupp", "silver_customer"])
    summary = {r.check_name: (r.violations, r.passed) for r in Q.rule_summary(silver).collect()}
    alone = {name: df.count() for name, df in Q.business_rules(silver).items()}
    assert set(summary) == set(alone) and len(alone) == 14
    assert all(summary[n] == (alone[n], alone[n] == 0) for n in alone)
