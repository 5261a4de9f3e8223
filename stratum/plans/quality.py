"""Declared column checks of the warehouse and the suites that evaluate them.

The catalog lists every declared check per layer, table and column. A suite
evaluates all checks of a layer and returns one row per check with its failure
count. Row-level checks of one table (not NULL, accepted values, ranges) share
a single scan through one aggregate of conditional counts; uniqueness and
relationship checks each add one grouped or anti-join aggregate. Only counts
leave the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.checks import outside_range, outside_values
from stratum.operators.relational import anti_join


@dataclass(frozen=True)
class Check:
    layer: str
    table: str
    column: str
    kind: str  # unique | not_null | accepted_values | relationships | accepted_range
    values: tuple = ()
    parent: tuple[str, str] | None = None
    min_value: object = None
    max_value: object = None
    inclusive: bool = True
    args: dict = field(default_factory=dict)


def _cols(layer: str, table: str, spec: list[tuple]) -> list[Check]:
    out: list[Check] = []
    for column, *kinds in spec:
        for k in kinds:
            if isinstance(k, str):
                out.append(Check(layer, table, column, k))
            else:
                kind, arg = k
                if kind == "accepted_values":
                    out.append(Check(layer, table, column, kind, values=tuple(arg)))
                elif kind == "relationships":
                    out.append(Check(layer, table, column, kind, parent=arg))
                elif kind == "accepted_range":
                    lo, hi, inclusive = arg
                    out.append(Check(layer, table, column, kind, min_value=lo, max_value=hi, inclusive=inclusive))
    return out


U, NN = "unique", "not_null"


def AV(*values):
    return ("accepted_values", values)


def REL(table, column):
    return ("relationships", (table, column))


GT0 = ("accepted_range", (0, None, False))      # > 0
GE0 = ("accepted_range", (0, None, True))       # >= 0
UNIT = ("accepted_range", (0, 1, True))         # between 0 and 1

REGIONS = ("AFRICA", "AMERICA", "ASIA", "EUROPE", "MIDDLE EAST")
TIERS = ("HIGH_VALUE", "MEDIUM_VALUE", "LOW_VALUE", "DEFICIT")

BRONZE_CHECKS = (
    _cols("bronze", "bronze_region", [("r_regionkey", U, NN), ("r_name", NN, AV(*REGIONS))])
    + _cols("bronze", "bronze_nation", [("n_nationkey", U, NN),
                                        ("n_regionkey", NN, REL("bronze_region", "r_regionkey"))])
    + _cols("bronze", "bronze_customer", [("c_custkey", U, NN), ("c_acctbal", NN),
                                          ("c_nationkey", NN, REL("bronze_nation", "n_nationkey"))])
    + _cols("bronze", "bronze_supplier", [("s_suppkey", U, NN),
                                          ("s_nationkey", NN, REL("bronze_nation", "n_nationkey"))])
    + _cols("bronze", "bronze_part", [("p_partkey", U, NN), ("p_retailprice", NN, GT0)])
    + _cols("bronze", "bronze_orders", [("o_orderkey", U, NN),
                                        ("o_custkey", NN, REL("bronze_customer", "c_custkey")),
                                        ("o_totalprice", NN, GT0), ("o_orderdate", NN)])
    + _cols("bronze", "bronze_lineitem", [("l_orderkey", NN, REL("bronze_orders", "o_orderkey")),
                                          ("l_partkey", NN, REL("bronze_part", "p_partkey")),
                                          ("l_suppkey", NN, REL("bronze_supplier", "s_suppkey")),
                                          ("l_quantity", NN, GT0), ("l_extendedprice", NN, GT0)])
    + _cols("bronze", "bronze_partsupp", [("ps_partkey", NN, REL("bronze_part", "p_partkey")),
                                          ("ps_suppkey", NN, REL("bronze_supplier", "s_suppkey")),
                                          ("ps_availqty", NN, GE0), ("ps_supplycost", NN, GT0)])
)

SILVER_CHECKS = (
    _cols("silver", "silver_region", [("region_key", U, NN), ("region_name", NN),
                                      ("is_missing_key", AV(True, False))])
    + _cols("silver", "silver_nation", [("nation_key", U, NN), ("nation_name", NN),
                                        ("region_key", NN, REL("silver_region", "region_key"))])
    + _cols("silver", "silver_customer", [("customer_key", U, NN), ("customer_name", NN), ("account_balance", NN),
                                          ("customer_tier", NN, AV(*TIERS)),
                                          ("balance_category", AV("POSITIVE", "ZERO", "NEGATIVE"))])
    + _cols("silver", "silver_supplier", [("supplier_key", U, NN), ("supplier_name", NN),
                                          ("supplier_tier", NN, AV(*TIERS))])
    + _cols("silver", "silver_part", [("part_key", U, NN), ("part_name", NN), ("retail_price", NN, GT0),
                                      ("price_category", AV("PREMIUM", "STANDARD", "ECONOMY")),
                                      ("size_category", AV("LARGE", "MEDIUM", "SMALL"))])
    + _cols("silver", "silver_orders", [("order_key", U, NN),
                                        ("customer_key", NN, REL("silver_customer", "customer_key")),
                                        ("total_price", NN, GT0), ("order_date", NN),
                                        ("order_size_category", AV("LARGE", "MEDIUM", "SMALL", "MICRO")),
                                        ("priority_group", AV("HIGH", "MEDIUM", "LOW"))])
    + _cols("silver", "silver_lineitem", [("order_key", NN, REL("silver_orders", "order_key")),
                                          ("part_key", NN, REL("silver_part", "part_key")),
                                          ("supplier_key", NN, REL("silver_supplier", "supplier_key")),
                                          ("quantity", NN, GT0), ("extended_price", NN, GT0),
                                          ("final_price", NN, GT0),
                                          ("delivery_performance", AV("ON_TIME", "LATE")),
                                          ("trade_type", AV("DOMESTIC", "INTERNATIONAL"))])
    + _cols("silver", "silver_partsupp", [("part_key", NN, REL("silver_part", "part_key")),
                                          ("supplier_key", NN, REL("silver_supplier", "supplier_key")),
                                          ("available_quantity", NN, GE0), ("supply_cost", NN, GT0),
                                          ("stock_level_category", AV("HIGH_STOCK", "MEDIUM_STOCK", "LOW_STOCK",
                                                                      "CRITICAL_STOCK")),
                                          ("margin_category", AV("HIGH_MARGIN", "MEDIUM_MARGIN", "LOW_MARGIN"))])
)

GOLD_CHECKS = (
    _cols("gold", "gold_customer_analytics", [
        ("customer_key", U, NN), ("total_orders", NN, GE0), ("total_order_value", NN, GE0),
        ("customer_value_segment", AV("VIP", "PREMIUM", "STANDARD", "BASIC")),
        ("purchase_frequency_segment", AV("FREQUENT", "REGULAR", "OCCASIONAL", "ONE_TIME")),
        ("on_time_delivery_rate", UNIT)])
    + _cols("gold", "gold_sales_analytics", [
        ("order_date", NN), ("total_line_items", NN, GE0), ("gross_revenue", NN, GE0), ("net_revenue", NN, GE0),
        ("on_time_delivery_rate", UNIT), ("return_rate", UNIT)])
    + _cols("gold", "gold_supplier_performance", [
        ("supplier_key", U, NN), ("parts_supplied", NN, GE0), ("total_revenue_generated", NN, GE0),
        ("on_time_delivery_rate", UNIT),
        ("revenue_performance_tier", AV("TOP_PERFORMER", "HIGH_PERFORMER", "MEDIUM_PERFORMER", "LOW_PERFORMER")),
        ("delivery_performance_tier", AV("EXCELLENT", "GOOD", "FAIR", "POOR")),
        ("return_rate", UNIT)])
    + _cols("gold", "gold_regional_analysis", [
        ("customer_region", NN), ("supplier_region", NN), ("trade_type", AV("DOMESTIC", "INTERNATIONAL")),
        ("total_customers", NN, GE0), ("net_revenue", NN, GE0), ("domestic_trade_value", NN, GE0),
        ("international_trade_value", NN, GE0)])
    + _cols("gold", "gold_monthly_kpis", [
        ("report_month", U, NN), ("net_revenue", NN, GE0), ("total_orders", NN, GE0),
        ("active_customers", NN, GE0), ("on_time_delivery_rate", NN, UNIT),
        ("domestic_revenue_pct", UNIT), ("international_revenue_pct", UNIT)])
)

CHECKS = {"bronze": BRONZE_CHECKS, "silver": SILVER_CHECKS, "gold": GOLD_CHECKS}


def _row_predicate(c: Check):
    if c.kind == "not_null":
        return F.col(c.column).isNull()
    if c.kind == "accepted_values":
        return outside_values(c.column, c.values)
    if c.kind == "accepted_range":
        return outside_range(c.column, c.min_value, c.max_value, c.inclusive)
    raise ValueError(c.kind)


def _result(c: Check, failures) -> list:
    return [F.lit(c.layer).alias("layer"), F.lit(c.table).alias("table_name"),
            F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check_name"),
            failures.cast("bigint").alias("failures")]


def evaluate(checks: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check: layer, table_name, column_name, check_name, failures, passed."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    for table, cs in by_table.items():
        df = tables[table]
        row_checks = [c for c in cs if c.kind in ("not_null", "accepted_values", "accepted_range")]
        if row_checks:
            counts = df.agg(*[F.count_if(_row_predicate(c)).alias(f"c{i}") for i, c in enumerate(row_checks)])
            # Spread the single row of counts into one row per check.
            stacked = counts.select(F.explode(F.array(*[
                F.struct(*_result(c, F.col(f"c{i}"))) for i, c in enumerate(row_checks)])).alias("r")).select("r.*")
            parts.append(stacked)
        for c in cs:
            if c.kind == "unique":
                dup = (df.where(F.col(c.column).isNotNull()).groupBy(c.column).count()
                       .where(F.col("count") > 1))
                parts.append(dup.agg(F.count(F.lit(1)).alias("n")).select(*_result(c, F.col("n"))))
            elif c.kind == "relationships":
                ptable, pcol = c.parent
                orphans = anti_join(df.select(c.column), tables[ptable], c.column, pcol)
                parts.append(orphans.agg(F.count(F.lit(1)).alias("n")).select(*_result(c, F.col("n"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def layer_report(layer: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Evaluate every declared check of one layer, without the layer column."""
    return evaluate(list(CHECKS[layer]), tables).drop("layer")


def quality_run(tables: dict[str, DataFrame]) -> DataFrame:
    """Evaluate all declared checks of all three layers."""
    return evaluate(list(BRONZE_CHECKS + SILVER_CHECKS + GOLD_CHECKS), tables)


def quality_scores(results: DataFrame) -> DataFrame:
    """Pass score per layer from the results of :func:`quality_run`."""
    return results.groupBy("layer").agg(
        F.count(F.lit(1)).alias("checks_run"),
        F.count_if(F.col("passed")).alias("checks_passed"),
        F.sum("failures").cast("bigint").alias("failed_rows"),
    ).withColumn("quality_score", F.col("checks_passed").cast("double") / F.col("checks_run").cast("double"))
