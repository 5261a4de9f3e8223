"""Silver layer: cleaned, enriched and classified dimensions and facts.

Every lookup is a left join against the already filtered silver parent, so a
child of a dropped parent is kept and flagged as orphaned. A child matching k
parent rows (a parent key that repeats) appears k times. Quality flags are
computed before the row filter and are never NULL. Each table ends with the
bronze lineage columns and ``_silver_created_at``.

Region and nation are fixed-size reference tables and are broadcast once
their row count is confirmed small. Every other lookup grows with the data
and is left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.context import RunContext
from stratum.functions.columns import (
    age_days,
    calendar_parts,
    clean_code,
    clean_text,
    compare_label,
    day_of_week,
    days_between,
    flag,
    is_blank,
    line_amounts,
    map_values,
    period_start,
    safe_divide,
    split_token,
    threshold_band,
    trade_type,
    unit_price,
)
from stratum.operators.relational import carry_lineage, keep_valid, lookup_from_afar, lookup_join

# Balance tiers shared by customers and suppliers.
BALANCE_TIERS = [(5000, "HIGH_VALUE"), (1000, "MEDIUM_VALUE"), (0, "LOW_VALUE")]


def _balance_category(balance) -> F.Column:
    return F.when(balance > 0, "POSITIVE").when(balance == 0, "ZERO").otherwise("NEGATIVE")


def silver_region(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """Regions with upper-cased names and gap flags; rows without a key are dropped."""
    b = keep_valid(bronze, F.col("r_regionkey").isNotNull())
    return b.select(
        F.col("r_regionkey").alias("region_key"),
        clean_code("r_name").alias("region_name"),
        clean_text("r_comment").alias("region_comment"),
        flag(F.col("r_regionkey").isNull()).alias("is_missing_key"),
        is_blank("r_name").alias("is_missing_name"),
        *carry_lineage(ctx, "silver"),
    )


def silver_nation(bronze: DataFrame, region: DataFrame, ctx: RunContext) -> DataFrame:
    """Nations with their region name and orphan flags."""
    b = keep_valid(bronze, F.col("n_nationkey").isNotNull())
    j = lookup_join(b, region, "n_regionkey", "region_key", {"__region_name": "region_name"},
                    matched_as="__r_hit")
    return j.select(
        F.col("n_nationkey").alias("nation_key"),
        clean_code("n_name").alias("nation_name"),
        F.col("n_regionkey").alias("region_key"),
        F.col("__region_name").alias("region_name"),
        clean_text("n_comment").alias("nation_comment"),
        flag(F.col("n_nationkey").isNull()).alias("is_missing_key"),
        is_blank("n_name").alias("is_missing_name"),
        flag(F.col("n_regionkey").isNull()).alias("is_missing_region"),
        F.col("__r_hit").isNull().alias("is_orphaned_region"),
        *carry_lineage(ctx, "silver"),
    )


def _party(bronze: DataFrame, nation: DataFrame, ctx: RunContext, p: str, who: str) -> DataFrame:
    key = f"{p}_{'custkey' if who == 'customer' else 'suppkey'}"
    b = keep_valid(bronze, F.col(key).isNotNull())
    j = lookup_join(b, nation, f"{p}_nationkey", "nation_key",
                    {"__nation_name": "nation_name", "__region_name": "region_name"},
                    matched_as="__n_hit")
    bal = F.col(f"{p}_acctbal")
    cols = [
        F.col(key).alias(f"{who}_key"),
        clean_text(f"{p}_name").alias(f"{who}_name"),
        clean_text(f"{p}_address").alias(f"{who}_address"),
        F.col(f"{p}_nationkey").alias("nation_key"),
        F.col("__nation_name").alias("nation_name"),
        F.col("__region_name").alias("region_name"),
        clean_text(f"{p}_phone").alias(f"{who}_phone"),
        bal.alias("account_balance"),
    ]
    if who == "customer":
        cols.append(clean_code("c_mktsegment").alias("market_segment"))
    cols += [
        clean_text(f"{p}_comment").alias(f"{who}_comment"),
        _balance_category(bal).alias("balance_category"),
        threshold_band(bal, BALANCE_TIERS, "DEFICIT").alias(f"{who}_tier"),
        flag(F.col(key).isNull()).alias("is_missing_key"),
        is_blank(f"{p}_name").alias("is_missing_name"),
        flag(bal.isNull()).alias("is_missing_balance"),
        F.col("__n_hit").isNull().alias("is_orphaned_nation"),
        *carry_lineage(ctx, "silver"),
    ]
    return j.select(*cols)


def silver_customer(bronze: DataFrame, nation: DataFrame, ctx: RunContext) -> DataFrame:
    """Customers with geography, balance sign and balance tier."""
    return _party(bronze, nation, ctx, "c", "customer")


def silver_supplier(bronze: DataFrame, nation: DataFrame, ctx: RunContext) -> DataFrame:
    """Suppliers with geography, balance sign and balance tier."""
    return _party(bronze, nation, ctx, "s", "supplier")


def silver_part(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """Parts with price and size bands and the type split into three tokens.

    Keeps parts with a key, a positive price and a positive size.
    """
    b = keep_valid(bronze, F.col("p_partkey").isNotNull(), F.col("p_retailprice") > 0, F.col("p_size") > 0)
    ptype = clean_code("p_type")
    price, size = F.col("p_retailprice"), F.col("p_size")
    return b.select(
        F.col("p_partkey").alias("part_key"),
        clean_text("p_name").alias("part_name"),
        clean_code("p_mfgr").alias("manufacturer"),
        clean_code("p_brand").alias("brand"),
        ptype.alias("part_type"),
        size.alias("part_size"),
        clean_code("p_container").alias("container"),
        price.alias("retail_price"),
        clean_text("p_comment").alias("part_comment"),
        threshold_band(price, [(1500, "PREMIUM"), (1000, "STANDARD")], "ECONOMY").alias("price_category"),
        threshold_band(size, [(30, "LARGE"), (15, "MEDIUM")], "SMALL").alias("size_category"),
        split_token(ptype, 1).alias("type_category"),
        split_token(ptype, 2).alias("type_modifier"),
        split_token(ptype, 3).alias("type_material"),
        flag(F.col("p_partkey").isNull()).alias("is_missing_key"),
        is_blank("p_name").alias("is_missing_name"),
        flag(price.isNull() | (price <= 0)).alias("is_invalid_price"),
        flag(size.isNull() | (size <= 0)).alias("is_invalid_size"),
        *carry_lineage(ctx, "silver"),
    )


def silver_partsupp(bronze: DataFrame, part: DataFrame, supplier: DataFrame, ctx: RunContext) -> DataFrame:
    """Supplier offers with part and supplier attributes, value, margin, stock level and risk.

    Keeps offers with both keys, a non-negative quantity and a positive cost.
    The margin band is decided in decimals (margin >= 0.5 x retail), so an exact
    0.2 or 0.5 fraction is never lost to rounding.
    """
    b = keep_valid(bronze, F.col("ps_partkey").isNotNull(), F.col("ps_suppkey").isNotNull(),
                   F.col("ps_availqty") >= 0, F.col("ps_supplycost") > 0)
    j = lookup_join(b, part, "ps_partkey", "part_key",
                    {"__part_name": "part_name", "__manufacturer": "manufacturer", "__brand": "brand",
                     "__part_type": "part_type", "__retail": "retail_price"}, matched_as="__p_hit")
    j = lookup_join(j, supplier, "ps_suppkey", "supplier_key",
                    {"__supplier_name": "supplier_name", "__supplier_nation": "nation_name",
                     "__supplier_region": "region_name"}, matched_as="__s_hit")
    qty, cost, retail = F.col("ps_availqty"), F.col("ps_supplycost"), F.col("__retail")
    margin = retail - cost
    return j.select(
        F.col("ps_partkey").alias("part_key"),
        F.col("ps_suppkey").alias("supplier_key"),
        F.col("__part_name").alias("part_name"),
        F.col("__manufacturer").alias("manufacturer"),
        F.col("__brand").alias("brand"),
        F.col("__part_type").alias("part_type"),
        retail.alias("part_retail_price"),
        F.col("__supplier_name").alias("supplier_name"),
        F.col("__supplier_nation").alias("supplier_nation"),
        F.col("__supplier_region").alias("supplier_region"),
        qty.alias("available_quantity"),
        cost.alias("supply_cost"),
        clean_text("ps_comment").alias("partsupp_comment"),
        (qty * cost).alias("total_inventory_value"),
        margin.alias("profit_margin"),
        safe_divide(margin, F.when(retail != 0, retail)).alias("profit_margin_percent"),
        threshold_band(qty, [(5000, "HIGH_STOCK"), (1000, "MEDIUM_STOCK"), (100, "LOW_STOCK")],
                       "CRITICAL_STOCK").alias("stock_level_category"),
        threshold_band(cost, [(500, "EXPENSIVE"), (200, "MODERATE")], "CHEAP").alias("cost_category"),
        F.when(margin >= retail * F.lit(0.5), "HIGH_MARGIN")
         .when(margin >= retail * F.lit(0.2), "MEDIUM_MARGIN")
         .otherwise("LOW_MARGIN").alias("margin_category"),
        threshold_band(qty, [(100, "HIGH_RISK"), (500, "MEDIUM_RISK")], "LOW_RISK", op="<").alias("supply_risk"),
        flag(F.col("ps_partkey").isNull()).alias("is_missing_part_key"),
        flag(F.col("ps_suppkey").isNull()).alias("is_missing_supplier_key"),
        flag(qty.isNull() | (qty < 0)).alias("is_invalid_quantity"),
        flag(cost.isNull() | (cost <= 0)).alias("is_invalid_cost"),
        F.col("__p_hit").isNull().alias("is_orphaned_part"),
        F.col("__s_hit").isNull().alias("is_orphaned_supplier"),
        *carry_lineage(ctx, "silver"),
    )


PRIORITY_GROUPS = [(["1-URGENT", "2-HIGH"], "HIGH"), (["3-MEDIUM"], "MEDIUM")]


def silver_orders(bronze: DataFrame, customer: DataFrame, ctx: RunContext) -> DataFrame:
    """Order headers with customer attributes, calendar parts, size band, priority group and age.

    Keeps orders with a key, a positive total and a date.
    """
    b = keep_valid(bronze, F.col("o_orderkey").isNotNull(), F.col("o_totalprice") > 0,
                   F.col("o_orderdate").isNotNull())
    j = lookup_join(b, customer, "o_custkey", "customer_key",
                    {"__customer_name": "customer_name", "__customer_nation": "nation_name",
                     "__customer_region": "region_name", "__customer_segment": "market_segment"},
                    matched_as="__c_hit")
    d, price = F.col("o_orderdate"), F.col("o_totalprice")
    priority = clean_code("o_orderpriority")
    return j.select(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_custkey").alias("customer_key"),
        F.col("__customer_name").alias("customer_name"),
        F.col("__customer_nation").alias("customer_nation"),
        F.col("__customer_region").alias("customer_region"),
        F.col("__customer_segment").alias("customer_segment"),
        clean_code("o_orderstatus").alias("order_status"),
        price.alias("total_price"),
        d.alias("order_date"),
        priority.alias("order_priority"),
        clean_text("o_clerk").alias("clerk"),
        F.col("o_shippriority").alias("ship_priority"),
        clean_text("o_comment").alias("order_comment"),
        *calendar_parts(d, "order"),
        day_of_week(d).alias("order_day_of_week"),
        period_start(d, "month").alias("order_month_start"),
        period_start(d, "quarter").alias("order_quarter_start"),
        period_start(d, "year").alias("order_year_start"),
        threshold_band(price, [(200000, "LARGE"), (100000, "MEDIUM"), (50000, "SMALL")], "MICRO")
        .alias("order_size_category"),
        map_values(priority, PRIORITY_GROUPS, "LOW").alias("priority_group"),
        age_days(d, ctx.as_of).alias("order_age_days"),
        flag(F.col("o_orderkey").isNull()).alias("is_missing_key"),
        flag(F.col("o_custkey").isNull()).alias("is_missing_customer"),
        flag(price.isNull() | (price <= 0)).alias("is_invalid_price"),
        flag(d.isNull()).alias("is_missing_date"),
        F.col("__c_hit").isNull().alias("is_orphaned_customer"),
        *carry_lineage(ctx, "silver"),
    )


def line_filter() -> list[F.Column]:
    """The silver line rules: an order key, positive quantity and price, ship on or before receipt."""
    return [
        F.col("l_orderkey").isNotNull(),
        F.col("l_quantity") > 0,
        F.col("l_extendedprice") > 0,
        F.col("l_shipdate") <= F.col("l_receiptdate"),
    ]


def silver_lineitem(bronze: DataFrame, orders: DataFrame, part: DataFrame, supplier: DataFrame,
                    ctx: RunContext) -> DataFrame:
    """The central line fact: order, part and supplier attributes, exact amounts,
    lead times, punctuality, bands and trade type.

    Lines also carry their order's year, quarter, month and priority group so
    that the marts can group by them without another join. They are shuffled once,
    to their order; parts and suppliers are looked up from there.
    """
    j = keep_valid(bronze, *line_filter()).repartition("l_orderkey")
    j = lookup_from_afar(j, part, "l_orderkey", "l_partkey", "part_key",
                         {"__part_name": "part_name", "__manufacturer": "manufacturer", "__brand": "brand",
                          "__part_type": "part_type", "__price_category": "price_category"},
                         matched_as="__p_hit")
    j = lookup_from_afar(j, supplier, "l_orderkey", "l_suppkey", "supplier_key",
                         {"__supplier_name": "supplier_name", "__supplier_nation": "nation_name",
                          "__supplier_region": "region_name"}, matched_as="__s_hit")
    j = lookup_join(j, orders, "l_orderkey", "order_key",
                    {"__customer_key": "customer_key", "__customer_name": "customer_name",
                     "__customer_nation": "customer_nation", "__customer_region": "customer_region",
                     "__order_date": "order_date", "__order_status": "order_status",
                     "__order_year": "order_year", "__order_quarter": "order_quarter",
                     "__order_month": "order_month", "__priority_group": "priority_group"},
                    matched_as="__o_hit")
    q, e = F.col("l_quantity"), F.col("l_extendedprice")
    ship, commit, receipt, odate = (F.col("l_shipdate"), F.col("l_commitdate"), F.col("l_receiptdate"),
                                    F.col("__order_date"))
    amounts = line_amounts("l_extendedprice", "l_discount", "l_tax")
    late_days = days_between(commit, ship)
    return j.select(
        F.col("l_orderkey").alias("order_key"),
        F.col("l_partkey").alias("part_key"),
        F.col("l_suppkey").alias("supplier_key"),
        F.col("l_linenumber").alias("line_number"),
        F.col("__customer_key").alias("customer_key"),
        F.col("__customer_name").alias("customer_name"),
        F.col("__customer_nation").alias("customer_nation"),
        F.col("__customer_region").alias("customer_region"),
        odate.alias("order_date"),
        F.col("__order_status").alias("order_status"),
        F.col("__order_year").alias("order_year"),
        F.col("__order_quarter").alias("order_quarter"),
        F.col("__order_month").alias("order_month"),
        F.col("__priority_group").alias("priority_group"),
        F.col("__part_name").alias("part_name"),
        F.col("__manufacturer").alias("manufacturer"),
        F.col("__brand").alias("brand"),
        F.col("__part_type").alias("part_type"),
        F.col("__price_category").alias("part_price_category"),
        F.col("__supplier_name").alias("supplier_name"),
        F.col("__supplier_nation").alias("supplier_nation"),
        F.col("__supplier_region").alias("supplier_region"),
        q.alias("quantity"),
        e.alias("extended_price"),
        F.col("l_discount").alias("discount_rate"),
        F.col("l_tax").alias("tax_rate"),
        amounts["discounted_price"].alias("discounted_price"),
        amounts["final_price"].alias("final_price"),
        amounts["discount_amount"].alias("discount_amount"),
        amounts["tax_amount"].alias("tax_amount"),
        unit_price(e, q).alias("unit_price"),
        clean_code("l_returnflag").alias("return_flag"),
        clean_code("l_linestatus").alias("line_status"),
        ship.alias("ship_date"),
        commit.alias("commit_date"),
        receipt.alias("receipt_date"),
        clean_code("l_shipinstruct").alias("ship_instructions"),
        clean_code("l_shipmode").alias("ship_mode"),
        clean_text("l_comment").alias("line_comment"),
        *calendar_parts(ship, "ship"),
        days_between(odate, ship).alias("order_to_ship_days"),
        late_days.alias("commit_to_ship_days"),
        days_between(ship, receipt).alias("ship_to_receipt_days"),
        days_between(odate, receipt).alias("total_lead_time_days"),
        compare_label(ship <= commit, "ON_TIME", "LATE").alias("delivery_performance"),
        threshold_band(late_days, [(0, "ON_TIME"), (7, "SLIGHTLY_LATE")], "VERY_LATE", op="<=")
        .alias("delivery_category"),
        threshold_band(q, [(50, "HIGH_VOLUME"), (25, "MEDIUM_VOLUME")], "LOW_VOLUME").alias("quantity_category"),
        threshold_band(e, [(50000, "HIGH_VALUE"), (25000, "MEDIUM_VALUE")], "LOW_VALUE")
        .alias("line_value_category"),
        trade_type("__customer_region", "__supplier_region").alias("trade_type"),
        flag(F.col("l_orderkey").isNull()).alias("is_missing_order_key"),
        flag(q.isNull() | (q <= 0)).alias("is_invalid_quantity"),
        flag(e.isNull() | (e <= 0)).alias("is_invalid_price"),
        flag(ship > receipt).alias("is_invalid_ship_sequence"),
        F.col("__o_hit").isNull().alias("is_orphaned_order"),
        F.col("__p_hit").isNull().alias("is_orphaned_part"),
        F.col("__s_hit").isNull().alias("is_orphaned_supplier"),
        *carry_lineage(ctx, "silver"),
    )


SILVER_ORDER = ["silver_region", "silver_nation", "silver_customer", "silver_supplier", "silver_part",
                "silver_partsupp", "silver_orders", "silver_lineitem"]
