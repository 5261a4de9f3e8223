"""Business-rule checks on silver data. Each returns its violating rows.

Defaults bind each rule to the silver column it was written for; every bound
and tolerance is a parameter. Comparisons involving NULL are not violations
and repeated rows are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.columns import exceeds_tolerance
from stratum.operators.relational import anti_join


def price_mismatch(col: str = "extended_price", tol: float = 0.01) -> Column:
    """Price differs from quantity x unit price by more than ``tol``."""
    return exceeds_tolerance(F.col(col).cast("double"), F.col("quantity").cast("double") * F.col("unit_price"), tol)


def line_price_calculation(lines: DataFrame, col: str = "extended_price", tol: float = 0.01) -> DataFrame:
    """Lines whose price differs from quantity x unit price by more than ``tol``."""
    return lines.where(price_mismatch(col, tol)).select("order_key", "line_number", "extended_price", "quantity",
                                                        "unit_price")


def order_total_reconciliation(orders: DataFrame, lines: DataFrame, tol: float = 1.00) -> DataFrame:
    """Orders whose header total differs from the sum of their lines' final prices.

    Lines are summed per order first (every repeated line counts), so the join
    is one row per order; an order without lines passes.
    """
    calc = lines.groupBy(F.col("order_key").alias("__ok")).agg(F.sum("final_price").alias("calculated_total"))
    j = orders.join(calc, F.col("order_key") == F.col("__ok"), "inner")
    diff = F.abs(F.col("total_price") - F.col("calculated_total"))
    return j.where(diff > F.lit(tol)).select(
        "order_key", F.col("total_price").alias("order_total"), "calculated_total",
        diff.cast("decimal(38,6)").alias("difference"))


def shipped_before_order() -> Column:
    return F.col("ship_date") < F.col("order_date")


def received_before_shipped() -> Column:
    return F.col("receipt_date") < F.col("ship_date")


def committed_before_order() -> Column:
    return F.col("commit_date") < F.col("order_date")


def ship_date_logic(lines: DataFrame) -> DataFrame:
    """Lines shipped before their order date."""
    return lines.where(shipped_before_order()).select(
        "order_key", "line_number", "order_date", "ship_date")


def receipt_date_logic(lines: DataFrame) -> DataFrame:
    """Lines received before they shipped."""
    return lines.where(received_before_shipped()).select(
        "order_key", "line_number", "ship_date", "receipt_date")


def commit_date_logic(lines: DataFrame) -> DataFrame:
    """Lines whose commit date precedes their order date."""
    return lines.where(committed_before_order()).select(
        "order_key", "line_number", "order_date", "commit_date")


def _outside(col: str, lo, hi):
    c = F.col(col)
    return (c < F.lit(lo)) | (c > F.lit(hi))


def discount_rate_range(lines: DataFrame, col: str = "discount_rate", lo: float = 0, hi: float = 1) -> DataFrame:
    """Lines whose discount lies outside [lo, hi]."""
    return lines.where(_outside(col, lo, hi)).select("order_key", "line_number", col)


def tax_rate_range(lines: DataFrame, col: str = "tax_rate", lo: float = 0, hi: float = 0.5) -> DataFrame:
    """Lines whose tax lies outside [lo, hi]."""
    return lines.where(_outside(col, lo, hi)).select("order_key", "line_number", col)


def profit_margin_logic(partsupp: DataFrame, lo: float = -1, hi: float = 1) -> DataFrame:
    """Offers whose margin fraction lies outside [lo, hi]."""
    return partsupp.where(_outside("profit_margin_percent", lo, hi)).select(
        "part_key", "supplier_key", "profit_margin_percent")


def date_range(df: DataFrame, date_col: str = "order_date", lo: str | dt.date = "1992-01-01",
               hi: str | dt.date = "1998-12-31", key_col: str = "order_key") -> DataFrame:
    """Rows dated outside the business span [lo, hi]."""
    lo_d = lo if isinstance(lo, dt.date) else dt.date.fromisoformat(lo)
    hi_d = hi if isinstance(hi, dt.date) else dt.date.fromisoformat(hi)
    return df.where(_outside(date_col, lo_d, hi_d)).select(key_col, date_col)


def customer_nation_consistency(customer: DataFrame) -> DataFrame:
    """Customers seen under more than one distinct non-NULL nation name."""
    return (customer.groupBy("customer_key").agg(F.count_distinct("nation_name").alias("nation_count"))
            .where(F.col("nation_count") > 1))


def orphaned_records(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Whole child rows whose non-NULL key has no parent."""
    return anti_join(child, parent, fk, pk)


def orphaned_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Silver lines whose order key matches no silver order."""
    return orphaned_records(lines, "order_key", orders, "order_key").select(
        "order_key", "line_number", "part_key", "supplier_key", "quantity", "extended_price")


def partsupp_uniqueness(partsupp: DataFrame) -> DataFrame:
    """(part, supplier) pairs held by more than one offer row."""
    return (partsupp.groupBy("part_key", "supplier_key").agg(F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1))


def unreasonable_quantity(col: str = "quantity", lo: float = 0, hi: float = 100) -> Column:
    """Quantity not above ``lo`` or above ``hi``."""
    c = F.col(col)
    return (c <= F.lit(lo)) | (c > F.lit(hi))


def quantity_reasonableness(lines: DataFrame, col: str = "quantity", lo: float = 0, hi: float = 100) -> DataFrame:
    """Lines whose quantity is not above ``lo`` or exceeds ``hi``."""
    return lines.where(unreasonable_quantity(col, lo, hi)).select("order_key", "line_number", col)


def revenue_mismatch(tol: float = 0.01) -> Column:
    """Stored discounted or final price disagrees with price, discount and tax by more than ``tol``."""
    e, d, t = F.col("extended_price"), F.col("discount_rate"), F.col("tax_rate")
    return (exceeds_tolerance(F.col("discounted_price"), e * (F.lit(1) - d), tol)
            | exceeds_tolerance(F.col("final_price"), F.col("discounted_price") * (F.lit(1) + t), tol))


def revenue_consistency(lines: DataFrame, tol: float = 0.01) -> DataFrame:
    """Lines whose stored discounted or final price disagrees with price, discount and tax."""
    return lines.where(revenue_mismatch(tol)).select("order_key", "line_number", "extended_price", "discount_rate", "tax_rate",
                                   "discounted_price", "final_price")


def business_rules(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The fourteen rules bound to their silver tables, keyed by check name."""
    L, O, C, PS = (silver["silver_lineitem"], silver["silver_orders"], silver["silver_customer"],
                   silver["silver_partsupp"])
    return {
        "line_price_calculation_check": line_price_calculation(L),
        "order_total_reconciliation_check": order_total_reconciliation(O, L),
        "ship_date_logic_check": ship_date_logic(L),
        "receipt_date_logic_check": receipt_date_logic(L),
        "commit_date_logic_check": commit_date_logic(L),
        "discount_rate_range_check": discount_rate_range(L),
        "tax_rate_range_check": tax_rate_range(L),
        "profit_margin_logic_check": profit_margin_logic(PS),
        "order_date_range_check": date_range(O),
        "customer_nation_consistency_check": customer_nation_consistency(C),
        "orphaned_lines_check": orphaned_lines(L, O),
        "partsupp_uniqueness_check": partsupp_uniqueness(PS),
        "quantity_reasonableness_check": quantity_reasonableness(L),
        "revenue_consistency_check": revenue_consistency(L),
    }


def line_rule_predicates() -> dict[str, Column]:
    """The row-level rules on silver lines as predicates, keyed by check name."""
    return {
        "line_price_calculation_check": price_mismatch(),
        "ship_date_logic_check": shipped_before_order(),
        "receipt_date_logic_check": received_before_shipped(),
        "commit_date_logic_check": committed_before_order(),
        "discount_rate_range_check": _outside("discount_rate", 0, 1),
        "tax_rate_range_check": _outside("tax_rate", 0, 0.5),
        "quantity_reasonableness_check": unreasonable_quantity(),
        "revenue_consistency_check": revenue_mismatch(),
    }


def rule_summary(silver: dict[str, DataFrame]) -> DataFrame:
    """One row per rule: ``check_name``, ``violations``, ``passed``.

    The row-level line rules share one scan of the line table (one aggregate of
    conditional counts); every other rule is counted by its own aggregate. One
    failing rule never stops the others.
    """
    preds = line_rule_predicates()
    names = list(preds)
    counts = silver["silver_lineitem"].agg(*[F.count_if(p).alias(f"r{i}") for i, p in enumerate(preds.values())])
    line_counts = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(f"r{i}").alias("violations")) for i, n in enumerate(names)
    ])).alias("r")).select("r.*")
    parts = [line_counts]
    for name, df in business_rules(silver).items():
        if name not in preds:
            parts.append(df.agg(F.count(F.lit(1)).alias("violations"))
                         .select(F.lit(name).alias("check_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)
