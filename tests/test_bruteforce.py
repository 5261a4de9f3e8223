"""The weighted marts equal the literal repeated-row joins they stand for.

The brute-force side builds the joins exactly as defined (customers x orders
x lines, suppliers x offers x lines, lines x customers x offers) and averages
over the joined rows; the data sets carry exact repeats and orphans.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratum.context import RunContext
from stratum.plans import gold as G
from stratum.plans.warehouse import lazy_tables
from stratum.sources.io import SourceSet
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CTX = RunContext(scale_label="t")


def tables(spark, scale):
    return lazy_tables(SourceSet(spark, data_dir(scale)), CTX)


def avg(c):
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def rate(p):
    return F.avg(F.when(p, 1.0).otherwise(0.0))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_customer_analytics_equals_literal_join(spark, scale):
    t = tables(spark, scale)
    c, o, l = t["silver_customer"].alias("c"), t["silver_orders"].alias("o"), t["silver_lineitem"].alias("l")
    j = c.join(o, F.col("c.customer_key") == F.col("o.customer_key"), "left").join(
        l, F.col("o.order_key") == F.col("l.order_key"), "left")
    brute = j.groupBy("c.customer_key").agg(
        F.count_distinct("o.order_key").alias("total_orders"),
        F.sum("o.total_price").alias("total_order_value"),
        avg(F.col("o.total_price")).alias("avg_order_value"),
        F.sum("l.quantity").alias("total_quantity_ordered"),
        F.sum("l.final_price").alias("total_revenue"),
        avg(F.col("l.discount_rate")).alias("avg_discount_rate"),
        rate(F.col("l.delivery_performance") == "ON_TIME").alias("on_time_delivery_rate"),
        avg(F.col("l.total_lead_time_days")).alias("avg_total_lead_time"),
        F.count_distinct("l.part_key").alias("unique_parts_ordered"),
    )
    mine = G.gold_customer_analytics(t["silver_customer"], t["silver_orders"], t["silver_lineitem"], CTX).select(
        "customer_key", "total_orders", "total_order_value", "avg_order_value", "total_quantity_ordered",
        "total_revenue", "avg_discount_rate", "on_time_delivery_rate", "avg_total_lead_time",
        "unique_parts_ordered")
    assert_same_rows(mine.collect(), brute.collect())


def test_supplier_performance_equals_literal_join(spark):
    t = tables(spark, "sf0.001")
    s, ps, l = t["silver_supplier"].alias("s"), t["silver_partsupp"].alias("ps"), t["silver_lineitem"].alias("l")
    j = s.join(ps, F.col("s.supplier_key") == F.col("ps.supplier_key"), "left").join(
        l, F.col("s.supplier_key") == F.col("l.supplier_key"), "left")
    brute = j.groupBy("s.supplier_key").agg(
        F.count_distinct("ps.part_key").alias("parts_supplied"),
        F.sum("ps.available_quantity").alias("total_inventory"),
        avg(F.col("ps.supply_cost")).alias("avg_supply_cost"),
        F.sum(F.when(F.col("ps.margin_category") == "HIGH_MARGIN", 1).otherwise(0)).alias("high_margin_parts"),
        rate(F.col("ps.supply_risk") == "HIGH_RISK").alias("high_risk_ratio"),
        F.count_distinct("l.order_key").alias("total_orders_fulfilled"),
        F.sum("l.final_price").alias("total_revenue_generated"),
        avg(F.col("l.quantity")).alias("avg_quantity_per_order"),
        rate(F.col("l.delivery_performance") == "ON_TIME").alias("on_time_delivery_rate"),
        F.count_distinct("l.customer_key").alias("customers_served"),
        F.sum(F.when(F.col("l.return_flag") == "R", F.col("l.final_price")).otherwise(0)).alias("returned_revenue"),
        rate(F.col("l.return_flag") == "R").alias("return_rate"),
    )
    mine = G.gold_supplier_performance(t["silver_supplier"], t["silver_partsupp"], t["silver_lineitem"], CTX).select(
        "supplier_key", "parts_supplied", "total_inventory", "avg_supply_cost", "high_margin_parts",
        "high_risk_ratio", "total_orders_fulfilled", "total_revenue_generated", "avg_quantity_per_order",
        "on_time_delivery_rate", "customers_served", "returned_revenue", "return_rate")
    assert_same_rows(mine.collect(), brute.collect())


def test_regional_analysis_equals_literal_join(spark):
    t = tables(spark, "sf0.001")
    l, c, ps = t["silver_lineitem"].alias("l"), t["silver_customer"].alias("c"), t["silver_partsupp"].alias("ps")
    j = l.join(c, F.col("l.customer_key") == F.col("c.customer_key"), "left").join(
        ps, (F.col("l.part_key") == F.col("ps.part_key")) & (F.col("l.supplier_key") == F.col("ps.supplier_key")),
        "left")
    keys = [F.coalesce(F.col(f"l.{k}"), F.lit("UNKNOWN")).alias(k) for k in G.REGION_KEYS]
    brute = j.groupBy(*keys, F.col("l.trade_type"), F.col("l.order_year")).agg(
        F.count(F.lit(1)).alias("total_line_items"),
        F.sum("l.final_price").alias("net_revenue"),
        avg(F.col("l.unit_price")).alias("avg_unit_price"),
        F.sum(F.when(F.col("l.customer_region") == F.col("l.supplier_region"), F.col("l.final_price"))
              .otherwise(0)).alias("domestic_trade_value"),
        rate(F.col("l.delivery_performance") == "ON_TIME").alias("on_time_delivery_rate"),
        F.sum(F.when(F.col("c.market_segment") == "BUILDING", F.col("l.final_price")).otherwise(0))
        .alias("building_segment_revenue"),
        avg(F.col("ps.supply_cost")).alias("avg_supply_cost"),
        avg(F.col("ps.profit_margin_percent")).alias("avg_profit_margin"),
    )
    mine = G.gold_regional_analysis(t["silver_lineitem"], t["silver_customer"], t["silver_partsupp"], CTX).select(
        *G.REGION_KEYS, "trade_type", "order_year", "total_line_items", "net_revenue", "avg_unit_price",
        "domestic_trade_value", "on_time_delivery_rate", "building_segment_revenue", "avg_supply_cost",
        "avg_profit_margin")
    assert_same_rows(mine.collect(), brute.collect(), digits=5)


def test_entity_grain_totals_equal_the_sources(spark):
    """Repeated suppliers, parts and orders multiply neither stock nor sales; repeated offers and lines count."""
    sources = SourceSet(spark, data_dir("odd"))
    mart = lazy_tables(sources, CTX, ["gold_supplier_performance"], "entity")["gold_supplier_performance"]
    stock = sources["src_partsupp"].where("ps_availqty >= 0 and ps_supplycost > 0").groupBy("ps_suppkey").agg(F.sum("ps_availqty"))
    sold = sources["src_lineitem"].where("l_orderkey is not null and l_quantity > 0 and l_extendedprice > 0 and l_shipdate <= l_receiptdate").groupBy("l_suppkey").agg(F.sum("l_quantity"))
    for column, totals in (("total_inventory", stock), ("total_quantity_sold", sold)):
        got, want = {r[0]: r[1] for r in mart.select("supplier_key", column).collect()}, dict(map(tuple, totals.collect()))
        assert got == {k: want.get(k) for k in got} and len(got) == 50
