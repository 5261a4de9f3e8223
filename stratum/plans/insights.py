"""Questions of sales and supply teams: late suppliers, stock, open orders, cohorts, baskets and next year's revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.operators.relational import group_with_unknown
from stratum.plans.silver import line_filter


def _valid_lines(lines: DataFrame) -> DataFrame:
    for rule in (*line_filter(), F.col("l_suppkey").isNotNull()):
        lines = lines.where(rule)
    return lines


def _in_stock(offers: DataFrame) -> DataFrame:
    return offers.where((F.col("ps_availqty") >= 0) & (F.col("ps_supplycost") > 0)).dropDuplicates()


def _recently_shipped(lines: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    shipped = F.col("l_shipdate")
    return _valid_lines(lines).where(F.col("l_partkey").isNotNull() & (shipped > F.date_sub(F.lit(as_of), days)) & (shipped <= F.lit(as_of))).dropDuplicates()


def order_delay_attribution(lines: DataFrame) -> DataFrame:
    """How often each supplier alone held up an order that several suppliers shared.

    A supplier is late on an order if any of its lines ships after the promised
    date or has none. Repeated rows change nothing.
    """
    late = ~F.coalesce(F.col("l_shipdate") <= F.col("l_commitdate"), F.lit(False))
    served = _valid_lines(lines).groupBy("l_orderkey", F.col("l_suppkey").alias("supplier_key")).agg(F.max(late).alias("late"))
    order = Window.partitionBy("l_orderkey")
    shared = F.count("*").over(order) > 1
    alone = F.col("late") & (F.count_if("late").over(order) == 1)
    found = served.select("supplier_key", "late", shared.alias("shared"), alone.alias("alone"))
    return found.groupBy("supplier_key").agg(
        F.count("*").alias("orders_served"),
        F.count_if("late").alias("late_orders"),
        F.count_if("shared").alias("shared_orders"),
        F.count_if(F.col("shared") & F.col("alone")).alias("sole_delay_orders"),
    ).withColumn("sole_delay_rate", F.try_divide(F.col("sole_delay_orders").cast("double"), F.col("shared_orders")))


def inventory_cover(offers: DataFrame, lines: DataFrame, as_of: dt.date = dt.date(1998, 12, 31), days: int = 365) -> DataFrame:
    """For how many days each supplier's stock of a part lasts at the pace of the last ``days`` days.

    Pairs with only stock or only shipments appear too. Offers and shipments are
    put under each other and summed per pair, which takes one shuffle where an outer
    join takes two. Exact repeated rows count once in both.
    """
    stock, recent = _in_stock(offers), _recently_shipped(lines, as_of, days)
    both = stock.select(F.col("ps_partkey").alias("part_key"), F.col("ps_suppkey").alias("supplier_key"), F.col("ps_availqty").cast("long").alias("stock"), F.lit(None).cast("decimal(15,2)").alias("units")).unionByName(
        recent.select(F.col("l_partkey").alias("part_key"), F.col("l_suppkey").alias("supplier_key"), F.lit(None).cast("long").alias("stock"), F.col("l_quantity").alias("units")))
    total = both.groupBy("part_key", "supplier_key").agg(F.count("stock").alias("offers"), F.sum("stock").alias("stock"), F.sum("units").alias("units"))
    units = F.coalesce(F.col("units").cast("double"), F.lit(0.0))
    quantity = F.coalesce(F.col("stock"), F.lit(0))
    return total.select("part_key", "supplier_key", (F.col("offers") > 0).alias("has_offer"), quantity.alias("available_quantity"), units.alias("units_shipped"), F.try_divide((quantity * days).cast("double"), units).alias("days_of_cover"))


def least_cost_sourcing(offers: DataFrame, lines: DataFrame, as_of: dt.date = dt.date(1998, 12, 31), days: int = 365) -> DataFrame:
    """From which suppliers to buy again what shipped in the last ``days`` days, at the least cost within their stock.

    A part's cheapest offers come first, each up to its stock. The part's need is
    itself a last offer without supplier, cost or limit, which takes what no stock
    covers; so one shuffle on parts does. Exact repeated rows count once.
    """
    stock = _in_stock(offers).groupBy(F.col("ps_partkey").alias("part_key"), F.col("ps_suppkey").alias("supplier_key"), F.col("ps_supplycost").alias("supply_cost")).agg(
        F.sum("ps_availqty").cast("decimal(25,2)").alias("stock"))
    needs = _recently_shipped(lines, as_of, days).groupBy(F.col("l_partkey").alias("part_key")).agg(F.sum("l_quantity").cast("decimal(25,2)").alias("need"))
    part = Window.partitionBy("part_key")
    cheaper = part.orderBy(F.col("supply_cost").asc_nulls_last(), "supplier_key").rowsBetween(Window.unboundedPreceding, -1)
    options = stock.unionByName(needs, allowMissingColumns=True).select(
        "part_key", "supplier_key", "supply_cost", "stock", F.max("need").over(part).alias("need"), F.coalesce(F.sum("stock").over(cheaper), F.lit(0)).alias("before")).where("need is not null")
    left = F.col("need") - F.col("before")
    # ``least`` passes over the missing limit of the last offer.
    taken = options.withColumn("units", F.least("stock", left).cast("decimal(25,2)")).where("units > 0")
    return taken.select("part_key", "supplier_key", "supply_cost", "units", (F.col("units") * F.col("supply_cost")).cast("double").alias("planned_cost"))


def late_shipment_prediction(lines: DataFrame, orders: DataFrame, cutoff: dt.date = dt.date(1997, 1, 1)) -> DataFrame:
    """How likely each line ordered since ``cutoff`` ships after its promised date, beside what happened.

    How long lines take to ship hardly depends on what was promised. So a line is
    as likely to be late as earlier lines took longer than the days it was promised.
    Only lines ordered and shipped before ``cutoff`` are learned from. They are
    counted per number of days first, and all else runs over these few rows.
    """
    placed = orders.where("o_orderdate is not null").groupBy(F.col("o_orderkey").alias("l_orderkey")).agg(F.min("o_orderdate").alias("placed"))
    known = lines.where("l_shipdate is not null and l_commitdate is not null").join(placed, "l_orderkey").select(
        F.col("l_orderkey").alias("order_key"), F.col("l_linenumber").alias("line_number"), (F.col("l_shipdate") > F.col("l_commitdate")).alias("was_late"),
        "placed", "l_shipdate", F.datediff("l_shipdate", "placed").alias("took"), F.datediff("l_commitdate", "placed").alias("promised"))
    past = known.where((F.col("placed") < F.lit(cutoff)) & (F.col("l_shipdate") < F.lit(cutoff))).groupBy(F.col("took").alias("promised")).agg(F.count("*").alias("lines"))
    new = known.where(F.col("placed") >= F.lit(cutoff))
    days = past.unionByName(new.select("promised", F.lit(0).cast("long").alias("lines")).distinct()).groupBy("promised").agg(F.sum("lines").alias("lines"))
    longer = F.coalesce(F.sum("lines").over(Window.orderBy("promised").rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    # Half a line on either side keeps probabilities off 0 and 1, and gives 0.5 without a past.
    likely = days.select("promised", ((longer + 0.5) / (F.sum("lines").over(Window.partitionBy()) + 1)).cast("double").alias("late_probability"))
    return new.join(likely, "promised").select("order_key", "line_number", "was_late", "late_probability")


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first month keep ordering, and what they are worth by then.

    Orders are summed per customer and month before customers are looked at one by
    one, so a customer with very many orders is a few rows.
    """
    valid = orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull() & (F.col("o_totalprice") > 0)).dropDuplicates(["o_orderkey"])
    monthly = valid.groupBy("o_custkey", F.trunc("o_orderdate", "month").alias("month")).agg(F.count("*").alias("orders"), F.sum("o_totalprice").alias("value"))
    first = F.min("month").over(Window.partitionBy("o_custkey"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("orders").alias("orders"), F.sum("value").alias("value"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    so_far = F.sum("value").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers", "orders", F.col("value").cast("double").alias("order_value"), so_far.cast("double").alias("so_far")).select(
        "cohort_month", "months_since", "cohort_size", "active_customers", "orders", "order_value",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"), (F.col("so_far") / F.col("cohort_size")).alias("lifetime_value_per_customer"))


def daily_order_backlog(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """For every day the orders placed but not yet fully received, with their value and the oldest one's date.

    An order is open from its date to the day before its last line arrives. Orders
    are summed per day first; what follows grows with the calendar alone.
    """
    valid = orders.where(F.col("o_orderdate").isNotNull() & (F.col("o_totalprice") > 0)).dropDuplicates(["o_orderkey"])
    for rule in line_filter():
        lines = lines.where(rule)
    received = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.max("l_receiptdate").alias("received"))
    spans = valid.join(received, "o_orderkey").select(F.col("o_orderdate").alias("placed"), F.greatest("o_orderdate", "received").alias("completed"), F.col("o_totalprice").alias("value"))
    by_span = spans.groupBy("placed", "completed").agg(F.count("*").alias("orders"), F.sum("value").alias("value"))

    def events(day: str, sign: int) -> DataFrame:
        counts = [F.when(F.lit(day == own), F.col("orders")).otherwise(0).alias(f"orders_{own}") for own in ("placed", "completed")]
        return by_span.select(F.col(day).alias("report_date"), *counts, (sign * F.col("value")).alias("value"), F.lit(None).cast("date").alias("oldest"))

    # Of the orders of one day, the last one to arrive decides how long that day stays the oldest.
    last = by_span.groupBy("placed").agg(F.max("completed").alias("completed")).where(F.col("completed") > F.col("placed"))
    nothing = [F.lit(0).cast("long").alias(f"orders_{own}") for own in ("placed", "completed")] + [F.lit(0).cast("decimal(15,2)").alias("value")]
    waiting = last.select(F.explode(F.sequence("placed", F.date_sub("completed", 1))).alias("report_date"), *nothing, F.col("placed").alias("oldest"))
    calendar = by_span.agg(F.min("placed").alias("first"), F.max("completed").alias("last")).where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last")).alias("report_date"), *nothing, F.lit(None).cast("date").alias("oldest"))
    days = events("placed", 1).unionByName(events("completed", -1)).unionByName(waiting).unionByName(calendar).groupBy("report_date").agg(
        F.sum("orders_placed").alias("orders_placed"), F.sum("orders_completed").alias("orders_completed"), F.sum("value").alias("value"), F.min("oldest").alias("oldest_order_date"))
    so_far = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("report_date", "orders_placed", "orders_completed", F.sum(F.col("orders_placed") - F.col("orders_completed")).over(so_far).alias("open_orders"),
                       F.sum("value").over(so_far).cast("decimal(25,2)").alias("open_value"), "oldest_order_date")


def parts_bought_together(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of parts that at least ``min_orders`` orders contain, and how much more often than chance.

    An order has a handful of lines, so its pairs are formed within its own row.
    """
    for rule in (*line_filter(), F.col("l_partkey").isNotNull()):
        lines = lines.where(rule)
    baskets = lines.groupBy("l_orderkey").agg(F.sort_array(F.collect_set("l_partkey")).alias("parts"))
    orders = baskets.select(F.explode("parts").alias("part")).groupBy("part").agg(F.count("*").alias("orders"))
    pairs = F.flatten(F.transform("parts", lambda a, i: F.transform(F.slice("parts", i + 2, F.size("parts")), lambda b: F.struct(a.alias("part_key_a"), b.alias("part_key_b")))))
    found = baskets.select(F.inline(pairs)).groupBy("part_key_a", "part_key_b").agg(F.count("*").alias("orders_together")).where(F.col("orders_together") >= min_orders)
    for side in ("a", "b"):
        found = found.join(orders.select(F.col("part").alias(f"part_key_{side}"), F.col("orders").alias(f"orders_{side}")), f"part_key_{side}")
    everything = baskets.agg(F.count("*")).scalar()
    lift = F.col("orders_together").cast("double") * everything / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return found.select("part_key_a", "part_key_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def _options(month: Column) -> Column:
    """Several forecasts for a month, numbered from year 0, out of the map ``months`` of earlier ones."""

    def revenue(at: Column) -> Column:
        return F.coalesce(F.try_element_at("months", at), F.lit(0.0))

    def mean_month(count: int) -> Column:
        return F.aggregate(F.sequence(begin - count, begin - 1), F.lit(0.0), lambda total, at: total + revenue(at)) / F.lit(12)

    begin = month - month % 12
    # Regions that are younger than three years are averaged over the years that they have.
    years = F.least(F.greatest(F.ceil((begin - F.col("first")) / 12), F.lit(1)), F.lit(3))
    last, usual = revenue(month - 12), (revenue(month - 12) + revenue(month - 24) + revenue(month - 36)) / years
    short, long = mean_month(12), mean_month(36) / years
    return F.transform(F.array(long, short, usual, (long + usual) / 2, (short + last) / 2, last), lambda x: F.greatest(x, F.lit(0.0)))


def revenue_forecast(lines: DataFrame, year: int = 1997) -> DataFrame:
    """A year's monthly revenue per customer region, forecast from the years before it.

    Simple forecasts compete: the mean month of one or of three years, the same
    month of last year or its mean over three, and mixtures of them. The one with
    the smallest total error over the two years before is used. Lines are summed to
    one row for each region first, and all else runs over these few rows.
    """
    known = lines.where(F.col("order_date").isNotNull())
    number = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")
    monthly = known.groupBy(*group_with_unknown(known, ["customer_region"]), number).agg(F.sum("final_price").cast("double").alias("revenue"))
    regions = monthly.groupBy("customer_region").agg(F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("months"), F.min("month").alias("first"))
    tried = regions.where(F.col("first") < year * 12).withColumn("month", F.explode(F.sequence(F.lit(year * 12 - 24), F.lit(year * 12 + 11))))
    actual = F.coalesce(F.try_element_at("months", F.col("month")), F.lit(0.0))
    last = F.coalesce(F.try_element_at("months", F.col("month") - 12), F.lit(0.0))
    rows = tried.select("customer_region", "month", actual.alias("actual"), last.alias("last"), _options(F.col("month")).alias("options"))
    past, everything = F.col("month") < year * 12, Window.partitionBy()
    errors = F.array(*(F.sum(F.when(past, F.abs(F.col("options")[i] - F.col("actual"))).otherwise(0.0)).over(everything) for i in range(6)))
    best = rows.withColumn("errors", errors).withColumn("best", F.array_position("errors", F.array_min("errors")).cast("int"))
    return best.where(~past).select(
        "customer_region", F.make_date(F.lit(year), F.col("month") - year * 12 + 1, F.lit(1)).alias("report_month"),
        F.col("actual").alias("actual_revenue"), F.col("last").alias("last_year_revenue"), F.element_at("options", F.col("best")).alias("forecast_revenue"))
