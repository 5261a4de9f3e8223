"""Load monitoring and operational views: source volumes, format and date
checks, rejected lines, customer concentration and approximate activity."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.columns import line_amounts
from stratum.plans.silver import line_filter
from stratum.sources.io import ensure_checkpoint_dir
from stratum.sources.schemas import LINE_COLUMNS, SOURCES


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_row_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each raw source (repeats and NULL rows included)."""
    return _union([sources[t].agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(t).alias("table_name"), "row_count") for t in SOURCES])


def volume_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows, NULL-key rows and repeated keys of one table.

    Exact repeats collapse in a first group-by over all columns (NULLs equal);
    a second group-by on the key column counts rows and distinct rows per key.
    Both steps combine map-side, so a key held by many rows stays cheap.
    """
    key = df.columns[0]
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = rows.groupBy(key).agg(F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__distinct"))
    return per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("__distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__rows"))), F.lit(0)).cast("bigint")
        .alias("null_key_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("__rows") > 1)).alias("repeated_keys"),
    ).select(F.lit(table).alias("table_name"), "row_count", "distinct_rows", "null_key_rows", "repeated_keys")


def source_volume_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Volume profile of each raw source, keyed by its first column."""
    return _union([volume_profile(sources[t], t) for t in SOURCES])


PHONE_PATTERN = r"\A[0-9]{2}-[0-9]{3}-[0-9]{3}-[0-9]{4}\z"


def phone_format(customer: DataFrame, supplier: DataFrame, pattern: str = PHONE_PATTERN) -> DataFrame:
    """Customers and suppliers whose phone is missing or not in the dashed format.

    Outer spaces are ignored; the raw value is reported.
    """
    def bad(df: DataFrame, party: str, key: str, phone: str) -> DataFrame:
        p = F.col(phone)
        invalid = p.isNull() | ~F.coalesce(F.trim(p).rlike(pattern), F.lit(False))
        return df.where(invalid).select(F.lit(party).alias("party"), F.col(key).alias("party_key"),
                                        p.alias("phone"))
    return bad(customer, "customer", "c_custkey", "c_phone").unionByName(
        bad(supplier, "supplier", "s_suppkey", "s_phone"))


def future_dates(orders: DataFrame, lines: DataFrame, as_of: dt.date = dt.date(1998, 12, 31)) -> DataFrame:
    """One row per source row and date column whose value is later than ``as_of``."""
    o = orders.select(
        F.lit("src_orders").alias("table_name"), F.col("o_orderkey").alias("order_key"),
        F.lit(None).cast("int").alias("line_number"),
        F.explode(F.array(F.struct(F.lit("o_orderdate").alias("column_name"),
                                   F.col("o_orderdate").alias("date_value")))).alias("d"))
    cols = ["l_shipdate", "l_commitdate", "l_receiptdate"]
    li = lines.select(
        F.lit("src_lineitem").alias("table_name"), F.col("l_orderkey").alias("order_key"),
        F.col("l_linenumber").alias("line_number"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("date_value"))
                            for c in cols])).alias("d"))
    both = o.unionByName(li).select("table_name", "order_key", "line_number", "d.column_name", "d.date_value")
    return both.where(F.col("date_value") > F.lit(as_of))


def reject_reasons() -> list[tuple[str, F.Column]]:
    """Reject reasons in the order they are tested."""
    return [
        ("missing_order_key", F.col("l_orderkey").isNull()),
        ("invalid_quantity", F.col("l_quantity").isNull() | (F.col("l_quantity") <= 0)),
        ("invalid_price", F.col("l_extendedprice").isNull() | (F.col("l_extendedprice") <= 0)),
        ("missing_date", F.col("l_shipdate").isNull() | F.col("l_receiptdate").isNull()),
        ("invalid_ship_sequence", F.col("l_shipdate") > F.col("l_receiptdate")),
    ]


def lineitem_rejects(bronze_lines: DataFrame) -> DataFrame:
    """Raw lines the silver filter drops, with the first failing reason.

    The complement of the silver line filter, so rejects plus kept lines equal the source.
    """
    keep = None
    for r in line_filter():
        keep = r if keep is None else keep & r
    reason = None
    for label, cond in reject_reasons():
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    return (bronze_lines.where(~F.coalesce(keep, F.lit(False)))
            .select(*LINE_COLUMNS, reason.alias("reject_reason")))


#: The column of each mart that holds its revenue, tax included.
MART_REVENUE = {"gold_customer_analytics": "total_revenue", "gold_sales_analytics": "total_revenue_with_tax", "gold_supplier_performance": "total_revenue_generated",
                "gold_regional_analysis": "net_revenue", "gold_monthly_kpis": "net_revenue"}


def revenue_reconciliation(bronze_lines: DataFrame, silver: Mapping[str, DataFrame], marts: Mapping[str, DataFrame]) -> DataFrame:
    """How each mart's revenue comes about from the raw lines, in one row for each mart.

    From the source's revenue goes what the line filter rejects and what finds no
    row in the mart: lines of unknown customers or suppliers, or without an order
    date. Repeated parents add to it in the line table, and joins in the mart.
    """
    money = "decimal(38,6)"

    def total(rows: DataFrame, *sums: Column) -> DataFrame:
        return rows.agg(*(F.coalesce(F.sum(x), F.lit(0)).cast(money).alias(f"s{i}") for i, x in enumerate(sums)))

    def only(rule: Column, amount: Column) -> Column:
        return F.when(rule, amount)

    kept = reduce(Column.__and__, line_filter())
    raw = line_amounts("l_extendedprice", "l_discount", "l_tax")["final_price"]
    source = total(bronze_lines, raw, only(~F.coalesce(kept, F.lit(False)), raw)).toDF("source_revenue", "rejected_revenue")
    served = silver["silver_orders"].join(silver["silver_customer"].select("customer_key"), "customer_key", "semi").select("order_key", F.lit(True).alias("has_customer")).distinct()
    supplied = silver["silver_supplier"].select("supplier_key", F.lit(True).alias("has_supplier")).distinct()
    lines = silver["silver_lineitem"].select("order_key", "supplier_key", "order_date", "final_price").join(served, "order_key", "left").join(supplied, "supplier_key", "left")
    price = F.col("final_price")
    parts = {"gold_customer_analytics": "has_customer", "gold_supplier_performance": "has_supplier", "gold_monthly_kpis": "order_date"}
    stored = total(lines, price, *(only(F.col(c).isNull(), price) for c in parts.values())).toDF("silver", *parts)
    rows = [total(marts[name], F.col(column)).select(F.lit(name).alias("table_name"), F.col("s0").alias("mart")) for name, column in MART_REVENUE.items()]
    # Tables of five rows and of one row.
    every = reduce(DataFrame.unionByName, rows).crossJoin(F.broadcast(source)).crossJoin(F.broadcast(stored))
    missing = F.create_map(*(x for name in parts for x in (F.lit(name), F.col(name))))[F.col("table_name")]
    return every.withColumn("left_out_revenue", F.coalesce(missing, F.lit(0)).cast(money)).select(
        "table_name", "source_revenue", "rejected_revenue",
        (F.col("silver") - (F.col("source_revenue") - F.col("rejected_revenue"))).cast(money).alias("parent_repeats"),
        "left_out_revenue",
        (F.col("mart") - (F.col("silver") - F.col("left_out_revenue"))).cast(money).alias("join_repeats"),
        F.col("mart").cast("double").alias("mart_revenue"))


def customer_concentration(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each customer's revenue, share of its region's revenue and rank within the region.

    A region holds a share of all customers that grows with the data, so the
    rank is not computed in one task per region. Customers are range
    partitioned by (region, revenue descending), where equal keys always land
    in the same partition; a rank inside each partition plus the number of the
    region's customers in earlier partitions gives the region rank. The range
    partitioning is checkpointed once so that the partition numbers used by
    both steps are the same rows, even if tasks are retried.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    rev = (lines.where(F.col("customer_key").isNotNull())
           .groupBy("customer_region", "customer_key")
           .agg(F.sum("final_price").alias("__rev")))
    n = partitions or spark.sparkContext.defaultParallelism
    ordered = (rev.repartitionByRange(n, F.col("customer_region").asc_nulls_first(), F.col("__rev").desc())
               .withColumn("__pid", F.spark_partition_id())
               .checkpoint(eager=True))
    local = ordered.withColumn("__local_rank", F.rank().over(
        Window.partitionBy("customer_region", "__pid").orderBy(F.col("__rev").desc())))
    counts = ordered.groupBy("customer_region", "__pid").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("__rev").alias("__part_total"))
    # One row per (region, partition): small enough for an ordered window per region.
    region_w = Window.partitionBy("customer_region").orderBy("__pid")
    offsets = counts.select(
        F.col("customer_region").alias("__r"), F.col("__pid").alias("__p"),
        F.coalesce(F.sum("__n").over(region_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__before"),
        F.sum("__part_total").over(Window.partitionBy("customer_region")).alias("__total"))
    ranked = local.join(offsets, F.col("customer_region").eqNullSafe(F.col("__r"))
                        & (F.col("__pid") == F.col("__p")), "left")
    total = F.col("__total")
    return ranked.select(
        "customer_region", "customer_key", F.col("__rev").cast("double").alias("revenue"),
        F.try_divide(F.col("__rev").cast("double"), F.when(total != 0, total).cast("double"))
        .alias("region_share"),
        (F.col("__local_rank") + F.col("__before")).cast("int").alias("revenue_rank"),
    )


def approx_monthly_activity(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Monthly lines and revenue with sketch-based distinct counts.

    Exact line and revenue totals; orders, customers, suppliers and parts are
    estimated with HyperLogLog sketches (relative error ``rsd``), which merge
    map-side and keep one small sketch per month however large the data.
    """
    return (lines.where(F.col("order_date").isNotNull())
            .groupBy(F.trunc("order_date", "month").alias("report_month"))
            .agg(F.count(F.lit(1)).alias("total_line_items"),
                 F.sum("final_price").cast("double").alias("net_revenue"),
                 F.approx_count_distinct("order_key", rsd).alias("approx_orders"),
                 F.approx_count_distinct("customer_key", rsd).alias("approx_customers"),
                 F.approx_count_distinct("supplier_key", rsd).alias("approx_suppliers"),
                 F.approx_count_distinct("part_key", rsd).alias("approx_parts"))
            .orderBy("report_month"))
