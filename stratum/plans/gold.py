"""Gold layer: business marts aggregated from the silver tables.

Customer and supplier analytics are defined over left joins that repeat rows:
a customer's order total is counted once per line of the order, and a
supplier's offers are crossed with its lines. Building those joins would
multiply the widest table, so each side is aggregated to its own key first and
the repetition is applied as an integer weight. ``grain="joined"`` reproduces
the repeated-row totals exactly; ``grain="entity"`` counts every order and row
once. Means, rates and distinct counts are computed from exact decimal sums and
row counts, so both grains give the same values as the literal join would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.context import RunContext
from stratum.functions.columns import (
    active_years,
    growth_pct,
    line_amounts,
    mean,
    rate,
    sum_if,
    threshold_band,
    trade_type,
    unit_price,
)
from stratum.operators.relational import distinct_counts, group_with_unknown, previous_period, with_distinct_counts

GRAINS = ("joined", "entity")


def _created(ctx: RunContext) -> Column:
    return F.lit(ctx.load_time).cast("timestamp").alias("_gold_created_at")


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _different(c: str) -> Column:
    """How many different non-NULL values a column has, for columns with few."""
    return F.size(F.collect_set(c)).cast("long")


def _check_grain(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


# ----- customer analytics -----------------------------------------------------

def gold_customer_analytics(customer: DataFrame, orders: DataFrame, lineitem: DataFrame, ctx: RunContext,
                            grain: str = "joined", year_basis: str = "elapsed") -> DataFrame:
    """Lifetime value, frequency, revenue, delivery and reach per customer.

    Rows are customers left join orders left join lines. With the joined grain
    an order's total counts once per joined line (at least once), as the join
    does; the entity grain counts each order once and rates lines by real
    lines. Customers without orders get zero counts, NULL sums and dates, a
    rate of 0 and the lowest segments.
    """
    _check_grain(grain)
    # Lines rolled up to their order: one row per order key.
    per_order_lines = lineitem.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("qty_sum"),
        F.sum("final_price").alias("rev_sum"),
        F.sum("discount_amount").alias("disc_sum"),
        F.sum("tax_amount").alias("tax_sum"),
        F.sum("discount_rate").alias("drate_sum"),
        F.count("discount_rate").alias("drate_n"),
        F.count_if(F.col("delivery_performance") == "ON_TIME").alias("on_time_n"),
        F.sum("total_lead_time_days").alias("lead_sum"),
        F.count("total_lead_time_days").alias("lead_n"),
    )
    # Order rows repeat when the header or its customer repeats; all copies are equal.
    order_rows = orders.groupBy("order_key", "customer_key", "order_status", "total_price", "order_date",
                                "priority_group").agg(F.count(F.lit(1)).alias("n_order_rows"))
    o = order_rows.join(per_order_lines, "order_key", "left")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0))
    # Joined rows contributed by one order: each of its header rows meets each
    # of its lines (or one empty line). The entity grain counts the order once.
    rows = F.col("n_order_rows") if grain == "joined" else F.lit(1)
    joined = rows * F.greatest(n_lines, F.lit(1))
    price_w = joined if grain == "joined" else F.lit(1)
    rate_den = joined if grain == "joined" else n_lines
    per_customer = o.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status") == "O").alias("open_orders"),
        F.count_if(F.col("order_status") == "F").alias("completed_orders"),
        F.sum(F.col("total_price") * price_w).alias("total_order_value"),
        F.sum(price_w).alias("price_rows"),
        F.max("total_price").alias("largest_order_value"),
        F.min("total_price").alias("smallest_order_value"),
        F.sum(F.col("qty_sum") * rows).alias("total_quantity_ordered"),
        F.sum(F.col("rev_sum") * rows).alias("total_revenue"),
        F.sum(F.col("disc_sum") * rows).alias("total_discounts_given"),
        F.sum(F.col("tax_sum") * rows).alias("total_tax_collected"),
        F.sum(F.col("drate_sum") * rows).alias("drate_sum"),
        F.sum(F.col("drate_n") * rows).alias("drate_n"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("latest_order_date"),
        F.count_if(F.col("priority_group") == "HIGH").alias("high_priority_orders"),
        F.count_if(F.col("priority_group") == "MEDIUM").alias("medium_priority_orders"),
        F.count_if(F.col("priority_group") == "LOW").alias("low_priority_orders"),
        F.sum(F.coalesce(F.col("on_time_n"), F.lit(0)) * rows).alias("on_time_rows"),
        F.sum(rate_den).alias("rate_rows"),
        F.sum(F.col("lead_sum") * rows).alias("lead_sum"),
        F.sum(F.col("lead_n") * rows).alias("lead_n"),
    )
    # Reach: distinct parts and suppliers over the lines of the customer's orders.
    reach = lineitem.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count_distinct("part_key").alias("unique_parts_ordered"),
        F.count_distinct("supplier_key").alias("unique_suppliers_used"),
    )
    keys = ["customer_key", "customer_name", "customer_tier", "market_segment", "nation_name", "region_name",
            "account_balance"]
    # Repeated customer rows are copies and fold into one group; their count
    # multiplies every joined-row sum.
    cust = customer.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_customer_rows"))
    j = cust.join(per_customer, "customer_key", "left").join(reach, "customer_key", "left")
    cw = F.col("n_customer_rows") if grain == "joined" else F.lit(1)
    total_orders = F.coalesce(F.col("total_orders"), F.lit(0))
    value = F.col("total_order_value") * cw
    lifespan = F.datediff(F.col("latest_order_date"), F.col("first_order_date"))
    per_year = F.when(lifespan == 0, total_orders.cast("double")).otherwise(
        _ratio(total_orders, active_years("first_order_date", "latest_order_date", year_basis)))
    return j.select(
        *keys,
        total_orders.alias("total_orders"),
        F.coalesce(F.col("open_orders"), F.lit(0)).alias("open_orders"),
        F.coalesce(F.col("completed_orders"), F.lit(0)).alias("completed_orders"),
        value.alias("total_order_value"),
        _ratio(F.col("total_order_value"), F.col("price_rows")).alias("avg_order_value"),
        F.col("largest_order_value"),
        F.col("smallest_order_value"),
        (F.col("total_quantity_ordered") * cw).alias("total_quantity_ordered"),
        (F.col("total_revenue") * cw).alias("total_revenue"),
        (F.col("total_discounts_given") * cw).alias("total_discounts_given"),
        (F.col("total_tax_collected") * cw).alias("total_tax_collected"),
        _ratio(F.col("drate_sum"), F.col("drate_n")).alias("avg_discount_rate"),
        F.col("first_order_date"),
        F.col("latest_order_date"),
        lifespan.alias("customer_lifespan_days"),
        per_year.alias("orders_per_year"),
        F.coalesce(F.col("high_priority_orders"), F.lit(0)).alias("high_priority_orders"),
        F.coalesce(F.col("medium_priority_orders"), F.lit(0)).alias("medium_priority_orders"),
        F.coalesce(F.col("low_priority_orders"), F.lit(0)).alias("low_priority_orders"),
        F.coalesce(_ratio(F.col("on_time_rows"), F.col("rate_rows")), F.lit(0.0)).alias("on_time_delivery_rate"),
        _ratio(F.col("lead_sum"), F.col("lead_n")).alias("avg_total_lead_time"),
        F.coalesce(F.col("unique_parts_ordered"), F.lit(0)).alias("unique_parts_ordered"),
        F.coalesce(F.col("unique_suppliers_used"), F.lit(0)).alias("unique_suppliers_used"),
        threshold_band(value, [(1000000, "VIP"), (500000, "PREMIUM"), (100000, "STANDARD")], "BASIC")
        .alias("customer_value_segment"),
        threshold_band(total_orders, [(10, "FREQUENT"), (5, "REGULAR"), (2, "OCCASIONAL")], "ONE_TIME")
        .alias("purchase_frequency_segment"),
        _created(ctx),
    )


# ----- sales analytics ---------------------------------------------------------

SALES_KEYS = ["order_date", "order_year", "order_quarter", "order_month", "ship_year", "ship_quarter",
              "ship_month", "customer_region", "customer_nation", "supplier_region", "supplier_nation",
              "trade_type", "manufacturer", "brand", "part_type", "part_price_category", "order_status",
              "priority_group", "line_value_category", "quantity_category"]


def gold_sales_analytics(lineitem: DataFrame, ctx: RunContext) -> DataFrame:
    """Sales measures at a twenty-attribute grain (one plain group-by, not a cube).

    Order year, quarter and month follow from the order date and the ship
    quarter from the ship month, so the shuffle groups on the sixteen
    independent attributes and the other four are derived afterwards. At this
    grain most groups hold few lines: each line is shuffled once, as it is, and
    its group keeps the different keys it has met.
    """
    base_keys = [k for k in SALES_KEYS if k not in ("order_year", "order_quarter", "order_month", "ship_quarter")]

    # Amounts and the trade type follow from other columns, so they are worked out after the shuffle.
    by = [k for k in base_keys if k != "trade_type"]
    amounts = line_amounts("extended_price", "discount_rate", "tax_rate")
    lines = lineitem.select(*by, "order_key", "customer_key", "part_key", "supplier_key", "quantity", "extended_price", "discount_rate", "tax_rate", "order_to_ship_days",
                            "total_lead_time_days", (F.col("delivery_performance") == "ON_TIME").alias("on_time"), (F.col("return_flag") == "R").alias("returned"))
    lines = lines.repartition(*by).withColumns({"trade_type": trade_type("customer_region", "supplier_region"), "final_price": amounts["final_price"]})
    g = lines.groupBy(*base_keys).agg(
        F.count(F.lit(1)).alias("total_line_items"),
        _different("order_key").alias("total_orders"),
        _different("customer_key").alias("total_customers"),
        _different("part_key").alias("total_parts"),
        _different("supplier_key").alias("total_suppliers"),
        F.sum("quantity").alias("total_quantity"),
        mean("quantity").alias("avg_quantity_per_line"),
        F.max("quantity").alias("max_quantity"),
        F.sum("extended_price").alias("gross_revenue"),
        F.sum(amounts["discounted_price"]).alias("net_revenue"),
        F.sum("final_price").alias("total_revenue_with_tax"),
        F.sum(amounts["discount_amount"]).alias("total_discounts"),
        F.sum(amounts["tax_amount"]).alias("total_tax"),
        mean(unit_price("extended_price", "quantity")).alias("avg_unit_price"),
        mean("discount_rate").alias("avg_discount_rate"),
        mean("tax_rate").alias("avg_tax_rate"),
        mean("order_to_ship_days").alias("avg_order_to_ship_days"),
        mean("total_lead_time_days").alias("avg_total_lead_time"),
        rate(F.col("on_time")).alias("on_time_delivery_rate"),
        sum_if(F.col("returned"), F.col("quantity")).alias("returned_quantity"),
        sum_if(F.col("returned"), F.col("final_price")).alias("returned_revenue"),
        rate(F.col("returned")).alias("return_rate"),
    )
    od = F.col("order_date")
    return g.select(
        od, F.year(od).alias("order_year"), F.quarter(od).alias("order_quarter"), F.month(od).alias("order_month"),
        F.col("ship_year"), F.ceil(F.col("ship_month") / F.lit(3)).cast("int").alias("ship_quarter"),
        F.col("ship_month"),
        *[F.col(k) for k in SALES_KEYS[7:]],
        "total_line_items", "total_orders", "total_customers", "total_parts", "total_suppliers",
        "total_quantity", "avg_quantity_per_line", "max_quantity", "gross_revenue", "net_revenue",
        "total_revenue_with_tax", "total_discounts", "total_tax", "avg_unit_price", "avg_discount_rate",
        "avg_tax_rate",
        _ratio(F.col("total_revenue_with_tax"), F.when(F.col("total_quantity") != 0, F.col("total_quantity")))
        .alias("revenue_per_unit"),
        _ratio(F.col("total_discounts"), F.when(F.col("gross_revenue") != 0, F.col("gross_revenue")))
        .alias("discount_rate_actual"),
        "avg_order_to_ship_days", "avg_total_lead_time", "on_time_delivery_rate",
        "returned_quantity", "returned_revenue", "return_rate",
        _created(ctx),
    )


# ----- supplier performance ----------------------------------------------------

def gold_supplier_performance(supplier: DataFrame, partsupp: DataFrame, lineitem: DataFrame, ctx: RunContext,
                              grain: str = "joined") -> DataFrame:
    """Inventory, margin, sales, delivery, reach and returns per supplier, with tiers.

    Rows are suppliers left join offers left join lines, both on the supplier
    key alone, which crosses each supplier's offers with its lines. With the
    joined grain, offer sums are multiplied by the supplier's line count and
    line sums by its offer count (each at least one), which equals that cross
    product without building it. The entity grain counts each row once.
    Means, rates and distinct counts do not change under uniform repetition.
    """
    _check_grain(grain)
    offers = partsupp.groupBy("supplier_key").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_distinct("part_key").alias("parts_supplied"),
        F.sum("available_quantity").alias("total_inventory"),
        F.count("available_quantity").alias("qty_n"),
        F.sum("total_inventory_value").alias("total_inventory_value"),
        F.sum("supply_cost").alias("cost_sum"),
        F.count("supply_cost").alias("cost_n"),
        F.sum("profit_margin").alias("margin_sum"),
        F.count("profit_margin").alias("margin_n"),
        F.sum("profit_margin_percent").alias("margin_pct_sum"),
        F.count("profit_margin_percent").alias("margin_pct_n"),
        F.count_if(F.col("margin_category") == "HIGH_MARGIN").alias("high_margin_parts"),
        F.count_if(F.col("margin_category") == "MEDIUM_MARGIN").alias("medium_margin_parts"),
        F.count_if(F.col("margin_category") == "LOW_MARGIN").alias("low_margin_parts"),
        F.count_if(F.col("stock_level_category") == "CRITICAL_STOCK").alias("critical_stock_parts"),
        F.count_if(F.col("stock_level_category") == "LOW_STOCK").alias("low_stock_parts"),
        F.count_if(F.col("supply_risk") == "HIGH_RISK").alias("high_risk_parts"),
    )
    returned = F.col("return_flag") == "R"
    sales = lineitem.groupBy("supplier_key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("order_key").alias("total_orders_fulfilled"),
        F.sum("quantity").alias("total_quantity_sold"),
        F.count("quantity").alias("qty_sold_n"),
        F.sum("final_price").alias("total_revenue_generated"),
        F.count("final_price").alias("rev_n"),
        F.sum("order_to_ship_days").alias("o2s_sum"),
        F.count("order_to_ship_days").alias("o2s_n"),
        F.sum("commit_to_ship_days").alias("c2s_sum"),
        F.count("commit_to_ship_days").alias("c2s_n"),
        F.sum("ship_to_receipt_days").alias("s2r_sum"),
        F.count("ship_to_receipt_days").alias("s2r_n"),
        F.count_if(F.col("delivery_performance") == "ON_TIME").alias("on_time_n"),
        F.count_if(F.col("delivery_category") == "ON_TIME").alias("commit_on_time_n"),
        F.count_distinct("customer_key").alias("customers_served"),
        _different("customer_region").alias("regions_served"),
        _different("customer_nation").alias("nations_served"),
        _different("manufacturer").alias("manufacturers_represented"),
        _different("brand").alias("brands_represented"),
        _different("part_type").alias("part_types_supplied"),
        sum_if(returned, F.col("quantity")).alias("returned_quantity"),
        sum_if(returned, F.col("final_price")).alias("returned_revenue"),
        F.count_if(returned).alias("returned_n"),
    )
    keys = ["supplier_key", "supplier_name", "supplier_tier", "nation_name", "region_name", "account_balance"]
    sup = supplier.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_supplier_rows"))
    j = sup.join(offers, "supplier_key", "left").join(sales, "supplier_key", "left")
    n_off = F.coalesce(F.col("n_offers"), F.lit(0))
    n_lin = F.coalesce(F.col("n_lines"), F.lit(0))
    if grain == "joined":
        w_off = F.col("n_supplier_rows") * F.greatest(n_lin, F.lit(1))   # repeats of each offer row
        w_lin = F.col("n_supplier_rows") * F.greatest(n_off, F.lit(1))   # repeats of each line row
    else:
        w_off = w_lin = F.lit(1)
    # Rate denominators: all joined rows of the supplier, offers and lines alike.
    off_rows = F.greatest(n_off, F.lit(1))
    lin_rows = F.greatest(n_lin, F.lit(1))

    def cnt(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    revenue = F.col("total_revenue_generated") * w_lin
    on_time = F.coalesce(_ratio(cnt("on_time_n"), lin_rows), F.lit(0.0))
    return j.select(
        *keys,
        cnt("parts_supplied").alias("parts_supplied"),
        (F.col("total_inventory") * w_off).alias("total_inventory"),
        _ratio(F.col("total_inventory"), F.col("qty_n")).alias("avg_inventory_per_part"),
        (F.col("total_inventory_value") * w_off).alias("total_inventory_value"),
        _ratio(F.col("cost_sum"), F.col("cost_n")).alias("avg_supply_cost"),
        _ratio(F.col("margin_sum"), F.col("margin_n")).alias("avg_profit_margin"),
        _ratio(F.col("margin_pct_sum"), F.col("margin_pct_n")).alias("avg_profit_margin_percent"),
        (cnt("high_margin_parts") * w_off).alias("high_margin_parts"),
        (cnt("medium_margin_parts") * w_off).alias("medium_margin_parts"),
        (cnt("low_margin_parts") * w_off).alias("low_margin_parts"),
        (cnt("critical_stock_parts") * w_off).alias("critical_stock_parts"),
        (cnt("low_stock_parts") * w_off).alias("low_stock_parts"),
        (cnt("high_risk_parts") * w_off).alias("high_risk_parts"),
        F.coalesce(_ratio(cnt("high_risk_parts"), off_rows), F.lit(0.0)).alias("high_risk_ratio"),
        cnt("total_orders_fulfilled").alias("total_orders_fulfilled"),
        (F.col("total_quantity_sold") * w_lin).alias("total_quantity_sold"),
        revenue.alias("total_revenue_generated"),
        _ratio(F.col("total_quantity_sold"), F.col("qty_sold_n")).alias("avg_quantity_per_order"),
        _ratio(F.col("total_revenue_generated"), F.col("rev_n")).alias("avg_revenue_per_order"),
        _ratio(F.col("o2s_sum"), F.col("o2s_n")).alias("avg_order_to_ship_days"),
        _ratio(F.col("c2s_sum"), F.col("c2s_n")).alias("avg_commit_to_ship_days"),
        _ratio(F.col("s2r_sum"), F.col("s2r_n")).alias("avg_ship_to_receipt_days"),
        on_time.alias("on_time_delivery_rate"),
        F.coalesce(_ratio(cnt("commit_on_time_n"), lin_rows), F.lit(0.0)).alias("on_time_commit_rate"),
        cnt("customers_served").alias("customers_served"),
        cnt("regions_served").alias("regions_served"),
        cnt("nations_served").alias("nations_served"),
        cnt("manufacturers_represented").alias("manufacturers_represented"),
        cnt("brands_represented").alias("brands_represented"),
        cnt("part_types_supplied").alias("part_types_supplied"),
        (F.coalesce(F.col("returned_quantity"), F.lit(0)) * w_lin).alias("returned_quantity"),
        (F.coalesce(F.col("returned_revenue"), F.lit(0)) * w_lin).alias("returned_revenue"),
        F.coalesce(_ratio(cnt("returned_n"), lin_rows), F.lit(0.0)).alias("return_rate"),
        threshold_band(revenue, [(500000, "TOP_PERFORMER"), (200000, "HIGH_PERFORMER"),
                                 (50000, "MEDIUM_PERFORMER")], "LOW_PERFORMER").alias("revenue_performance_tier"),
        threshold_band(on_time, [(0.95, "EXCELLENT"), (0.85, "GOOD"), (0.70, "FAIR")], "POOR")
        .alias("delivery_performance_tier"),
        _created(ctx),
    )


# ----- regional analysis -------------------------------------------------------

REGION_KEYS = ["customer_region", "customer_nation", "supplier_region", "supplier_nation"]
# What this mart reads of a line.
REGION_LINES = ["order_key", "customer_key", "part_key", "supplier_key", *REGION_KEYS, "trade_type", "order_year", "quantity", "extended_price", "discount_rate",
                "tax_rate", "total_lead_time_days", "delivery_performance", "manufacturer", "brand"]
SEGMENTS = ["AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY"]


def gold_regional_analysis(lineitem: DataFrame, customer: DataFrame, partsupp: DataFrame,
                           ctx: RunContext) -> DataFrame:
    """Yearly trade flows between customer and supplier regions and nations.

    Rows are lines left join customers on the customer key, left join offers on
    (part, supplier); repeated customers and offers repeat the line. Both
    lookups are first reduced to one row per key with a repeat count, so each
    line is joined once and carries its weight. NULL geography groups under
    UNKNOWN, while the domestic and international values compare the regions
    before that fill.
    """
    cust = customer.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("n_cust"),
        F.first("customer_tier").alias("customer_tier"),
        F.first("market_segment").alias("market_segment"),
    )
    offers = partsupp.groupBy(F.col("part_key").alias("__ps_part"), F.col("supplier_key").alias("__ps_supp")).agg(
        F.count(F.lit(1)).alias("n_ps"),
        F.sum("supply_cost").alias("ps_cost_sum"),
        F.count("supply_cost").alias("ps_cost_n"),
        F.sum("profit_margin_percent").alias("ps_mp_sum"),
        F.count("profit_margin_percent").alias("ps_mp_n"),
    )
    # Lines are shuffled for each lookup, so amounts that follow from others are worked out afterwards.
    j = lineitem.select("customer_key", "part_key", "supplier_key", *REGION_KEYS, "order_year", "quantity", "extended_price", "discount_rate",
                        "tax_rate", "total_lead_time_days", (F.col("delivery_performance") == "ON_TIME").alias("on_time"))
    j = j.join(cust, "customer_key", "left").drop("customer_key")
    j = j.join(offers, (F.col("part_key") == F.col("__ps_part")) & (F.col("supplier_key") == F.col("__ps_supp")),
               "left")
    wc = F.greatest(F.coalesce(F.col("n_cust"), F.lit(0)), F.lit(1))
    wp = F.greatest(F.coalesce(F.col("n_ps"), F.lit(0)), F.lit(1))
    w = wc * wp
    amounts = line_amounts("extended_price", "discount_rate", "tax_rate")
    fp = amounts["final_price"]
    same = F.col("customer_region") == F.col("supplier_region")
    differ = F.col("customer_region") != F.col("supplier_region")

    def wsum(x: Column) -> Column:
        return F.sum(x * w)

    def wsum_if(p: Column, x: Column) -> Column:
        return F.sum(F.when(p, x * w).otherwise(F.lit(0)))

    def wmean(x: Column) -> Column:
        return _ratio(F.sum(x * w), F.sum(F.when(x.isNotNull(), w)))

    aggs = [
        F.sum(w).alias("total_line_items"),
        wsum(F.col("extended_price")).alias("gross_revenue"),
        wsum(fp).alias("net_revenue"),
        wsum(amounts["discount_amount"]).alias("total_discounts"),
        wsum(amounts["tax_amount"]).alias("total_taxes"),
        wmean(unit_price("extended_price", "quantity")).alias("avg_unit_price"),
        wsum(F.col("quantity")).alias("total_quantity_traded"),
        wmean(F.col("quantity")).alias("avg_quantity_per_line"),
        wsum_if(same, fp).alias("domestic_trade_value"),
        wsum_if(differ, fp).alias("international_trade_value"),
        wmean(F.col("total_lead_time_days")).alias("avg_lead_time"),
        _ratio(F.sum(F.when(F.col("on_time"), w).otherwise(0)), F.sum(w))
        .alias("on_time_delivery_rate"),
        wmean(F.col("discount_rate")).alias("avg_discount_rate"),
        wsum_if(F.col("customer_tier") == "HIGH_VALUE", fp).alias("high_value_customer_revenue"),
        wsum_if(F.col("customer_tier") == "MEDIUM_VALUE", fp).alias("medium_value_customer_revenue"),
        wsum_if(F.col("customer_tier") == "LOW_VALUE", fp).alias("low_value_customer_revenue"),
        *[wsum_if(F.col("market_segment") == s, fp).alias(f"{s.lower()}_segment_revenue") for s in SEGMENTS],
        # Offer means: each line row adds its customer weight times the offer sums.
        _ratio(F.sum(F.col("ps_cost_sum") * wc), F.sum(F.col("ps_cost_n") * wc)).alias("avg_supply_cost"),
        _ratio(F.sum(F.col("ps_mp_sum") * wc), F.sum(F.col("ps_mp_n") * wc)).alias("avg_profit_margin"),
    ]
    keys = [*REGION_KEYS, "trade_type", "order_year"]
    measures = j.groupBy(*group_with_unknown(j, REGION_KEYS), trade_type("customer_region", "supplier_region").alias("trade_type"), "order_year").agg(*aggs)
    # The lookups repeat lines but add none, so distinct keys are counted over the lines alone.
    g = with_distinct_counts(measures, distinct_counts(lineitem, [*group_with_unknown(lineitem, REGION_KEYS), "trade_type", "order_year"], {
        "total_orders": "order_key",
        "total_customers": "customer_key",
        "total_suppliers": "supplier_key",
        "total_parts_traded": "part_key",
        "manufacturers_present": "manufacturer",
        "brands_present": "brand",
    }), keys)
    summed = [c for c in measures.columns if c not in [*keys, "avg_supply_cost", "avg_profit_margin"]]
    split = summed.index("high_value_customer_revenue")
    return g.select(
        *keys, "total_customers", "total_suppliers", "total_parts_traded", "total_orders", *summed[:split],
        "manufacturers_present", "brands_present", *summed[split:],
        _ratio(F.col("net_revenue"), F.when(F.col("total_customers") != 0, F.col("total_customers")))
        .alias("revenue_per_customer"),
        _ratio(F.col("net_revenue"), F.when(F.col("total_orders") != 0, F.col("total_orders")))
        .alias("revenue_per_order"),
        _ratio(F.col("total_quantity_traded"), F.when(F.col("total_customers") != 0, F.col("total_customers")))
        .alias("quantity_per_customer"),
        "avg_supply_cost", "avg_profit_margin",
        _created(ctx),
    )


# ----- monthly KPIs -------------------------------------------------------------

def monthly_aggregates(lineitem: DataFrame) -> DataFrame:
    """One row per order month with volume, revenue, delivery and split measures."""
    base = lineitem.where(F.col("order_date").isNotNull()).withColumn(
        "report_month", F.trunc(F.col("order_date"), "month"))
    fp = F.col("final_price")
    dom = F.col("trade_type") == "DOMESTIC"
    intl = F.col("trade_type") == "INTERNATIONAL"
    measures = base.groupBy("report_month").agg(
        F.count(F.lit(1)).alias("total_line_items"),
        F.sum("quantity").alias("total_units_sold"),
        F.sum("extended_price").alias("gross_revenue"),
        F.sum(fp).alias("net_revenue"),
        F.sum("discount_amount").alias("total_discounts"),
        F.sum("tax_amount").alias("total_taxes"),
        mean("unit_price").alias("avg_unit_price"),
        mean("total_lead_time_days").alias("avg_lead_time"),
        rate(F.col("delivery_performance") == "ON_TIME").alias("on_time_delivery_rate"),
        mean("discount_rate").alias("avg_discount_rate"),
        rate(F.col("return_flag") == "R").alias("return_rate"),
        sum_if(dom, fp).alias("domestic_revenue"),
        sum_if(intl, fp).alias("international_revenue"),
        sum_if(F.col("priority_group") == "HIGH", fp).alias("high_priority_revenue"),
        sum_if(F.col("priority_group") == "MEDIUM", fp).alias("medium_priority_revenue"),
        sum_if(F.col("priority_group") == "LOW", fp).alias("low_priority_revenue"),
        sum_if(F.col("part_price_category") == "PREMIUM", fp).alias("premium_product_revenue"),
        sum_if(F.col("part_price_category") == "STANDARD", fp).alias("standard_product_revenue"),
        sum_if(F.col("part_price_category") == "ECONOMY", fp).alias("economy_product_revenue"),
    )
    value = F.col("line_value_category")
    counts = distinct_counts(base, ["report_month"], {
        "total_orders": "order_key",
        "active_customers": "customer_key",
        "active_suppliers": "supplier_key",
        "parts_sold": "part_key",
        "domestic_customers": ("customer_key", dom),
        "international_customers": ("customer_key", intl),
        "active_manufacturers": "manufacturer",
        "active_brands": "brand",
        "high_value_orders": ("order_key", value == "HIGH_VALUE"),
        "medium_value_orders": ("order_key", value == "MEDIUM_VALUE"),
        "low_value_orders": ("order_key", value == "LOW_VALUE"),
    })
    return with_distinct_counts(measures, counts, ["report_month"])


def gold_monthly_kpis(lineitem: DataFrame, ctx: RunContext) -> DataFrame:
    """Monthly KPIs by order month with month-over-month growth."""
    return with_growth(monthly_aggregates(lineitem), ctx)


def with_growth(m: DataFrame, ctx: RunContext) -> DataFrame:
    """Ratios and growth for one row of aggregates per month.

    "Previous" is the previous present month: a month without lines is
    skipped. The lag runs over the already aggregated months (one row per
    month), so its single-partition window is tiny at any scale.
    """
    m = m.withColumns(previous_period("report_month", ["net_revenue", "total_orders", "active_customers",
                                                       "on_time_delivery_rate"]))
    net = F.col("net_revenue")
    net_nz = F.when(net != 0, net)
    return m.select(
        "report_month",
        F.year("report_month").alias("report_year"),
        F.month("report_month").alias("report_month_num"),
        "total_line_items", "total_orders", "active_customers", "active_suppliers", "parts_sold",
        "total_units_sold", "gross_revenue", "net_revenue", "total_discounts", "total_taxes", "avg_unit_price",
        "avg_lead_time", "on_time_delivery_rate", "avg_discount_rate", "return_rate",
        _ratio(net, F.when(F.col("active_customers") != 0, F.col("active_customers"))).alias("revenue_per_customer"),
        _ratio(net, F.when(F.col("total_orders") != 0, F.col("total_orders"))).alias("avg_order_value"),
        _ratio(F.col("total_line_items"), F.when(F.col("total_orders") != 0, F.col("total_orders")))
        .alias("avg_lines_per_order"),
        "domestic_revenue", "international_revenue", "domestic_customers", "international_customers",
        _ratio(F.col("domestic_revenue"), net_nz).alias("domestic_revenue_pct"),
        _ratio(F.col("international_revenue"), net_nz).alias("international_revenue_pct"),
        "high_priority_revenue", "medium_priority_revenue", "low_priority_revenue",
        _ratio(F.col("high_priority_revenue"), net_nz).alias("high_priority_revenue_pct"),
        "active_manufacturers", "active_brands", "premium_product_revenue", "standard_product_revenue",
        "economy_product_revenue", "high_value_orders", "medium_value_orders", "low_value_orders",
        growth_pct(net, F.col("prev_net_revenue")).alias("revenue_growth_pct"),
        growth_pct(F.col("total_orders"), F.col("prev_total_orders")).alias("order_growth_pct"),
        growth_pct(F.col("active_customers"), F.col("prev_active_customers")).alias("customer_growth_pct"),
        (F.col("on_time_delivery_rate") - F.col("prev_on_time_delivery_rate")).alias("delivery_rate_change"),
        _created(ctx),
    ).orderBy("report_month")


GOLD_ORDER = ["gold_customer_analytics", "gold_sales_analytics", "gold_supplier_performance",
              "gold_regional_analysis", "gold_monthly_kpis"]

# What the marts read of a line.
MART_LINES = list(dict.fromkeys([*(k for k in SALES_KEYS if k != "ship_quarter"), *REGION_LINES, "final_price", "discount_amount", "tax_amount", "unit_price",
                                 "return_flag", "order_to_ship_days", "commit_to_ship_days", "ship_to_receipt_days", "delivery_category"]))
