"""Supply, cohort and forecast questions on small made-up rows, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from stratum import jobs
from stratum.plans import insights as I
from stratum.sources.io import SourceSet
from stratum.sources.schemas import SOURCES
from tests.conftest import data_dir


def day(text):
    return text and dt.date.fromisoformat(text)


def table(spark, name, rows):
    fields = SOURCES[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SOURCES[name])


def line(order, supplier, ship="1998-06-01", commit="1998-06-02", quantity=10, part=1, number=1, receipt="1998-12-31"):
    return dict(l_orderkey=order, l_suppkey=supplier, l_partkey=part, l_linenumber=number, l_quantity=D(quantity), l_extendedprice=D(5), l_shipdate=day(ship), l_commitdate=day(commit), l_receiptdate=day(receipt))


def test_one_supplier_alone_delays_an_order(spark):
    late = dict(ship="1998-06-03")
    rows = [line(1, 7, **late), line(1, 8), line(1, 8, number=2), line(2, 7, **late), line(2, 8, commit=None), line(3, 7, **late), line(4, 9, quantity=0), line(None, 9), line(5, None)]
    got = I.order_delay_attribution(table(spark, "src_lineitem", rows + rows)).collect()
    # Order 1 waits for supplier 7 alone, order 2 for both, and order 3 has one supplier.
    assert sorted(map(tuple, got)) == [(7, 3, 3, 2, 1, 0.5), (8, 2, 1, 2, 0, 0.0)]


def test_sole_delays_add_up_to_orders_with_one_late_supplier(spark):
    lines = SourceSet(spark, data_dir("odd"))["src_lineitem"]
    lines.createOrReplaceTempView("lines_of_suppliers")
    want = spark.sql("""
        select count(*) from (
            select l_orderkey from (
                select l_orderkey, l_suppkey, max(not coalesce(l_shipdate <= l_commitdate, false)) as late from lines_of_suppliers
                where l_orderkey is not null and l_suppkey is not null and l_quantity > 0 and l_extendedprice > 0 and l_shipdate <= l_receiptdate group by all)
            group by l_orderkey having count(*) > 1 and count_if(late) = 1)""").first()[0]
    assert I.order_delay_attribution(lines).agg(F.sum("sole_delay_orders")).first()[0] == want > 0


def test_stock_and_shipments_meet_even_if_one_is_missing(spark):
    offers = [dict(ps_partkey=1, ps_suppkey=1, ps_availqty=30, ps_supplycost=D(1)), dict(ps_partkey=1, ps_suppkey=1, ps_availqty=10, ps_supplycost=D(2)),
              dict(ps_partkey=2, ps_suppkey=1, ps_availqty=5, ps_supplycost=D(1)), dict(ps_partkey=3, ps_suppkey=1, ps_availqty=5, ps_supplycost=None)]
    rows = [line(1, 1), line(2, 1, quantity=6), line(3, 1, part=9), line(4, 1, ship="1997-12-31"), line(5, 1, ship="1998-01-01", quantity=4)]
    got = I.inventory_cover(table(spark, "src_partsupp", offers + offers), table(spark, "src_lineitem", rows + rows)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, True, 40, 20.0, 730.0), (2, 1, True, 5, 0.0, None), (9, 1, False, 0, 10.0, 0.0)]


def test_cohorts_keep_or_lose_customers(spark):
    def order(key, customer, date, price=10):
        return dict(o_orderkey=key, o_custkey=customer, o_orderdate=day(date), o_totalprice=D(price))

    rows = [order(1, 1, "1995-12-30"), order(2, 2, "1995-12-01", 30), order(3, 1, "1996-02-10"), order(4, 1, "1996-02-11", 20), order(5, 3, "1996-02-01"), order(6, 3, "1990-01-01", 0), order(7, None, "1995-12-01")]
    got = I.customer_cohort_retention(table(spark, "src_orders", rows + rows)).collect()
    assert sorted(map(tuple, got)) == [
        (day("1995-12-01"), 0, 2, 2, 2, 40.0, 1.0, 20.0),
        (day("1995-12-01"), 2, 2, 1, 2, 30.0, 0.5, 35.0),
        (day("1996-02-01"), 0, 1, 1, 1, 10.0, 1.0, 10.0),
    ]


def test_open_orders_of_each_day(spark):
    orders = SourceSet(spark, data_dir("odd"))["src_orders"]
    lines = SourceSet(spark, data_dir("odd"))["src_lineitem"]
    last = {}
    for r in lines.where("l_orderkey is not null and l_quantity > 0 and l_extendedprice > 0 and l_shipdate <= l_receiptdate").select("l_orderkey", "l_receiptdate").collect():
        last[r.l_orderkey] = max(last.get(r.l_orderkey, r.l_receiptdate), r.l_receiptdate)
    spans = {r.o_orderkey: (r.o_orderdate, max(r.o_orderdate, last[r.o_orderkey]), r.o_totalprice) for r in orders.where("o_orderdate is not null and o_totalprice > 0").collect() if r.o_orderkey in last}
    got = sorted(I.daily_order_backlog(orders, lines).collect())
    days = [got[0].report_date + dt.timedelta(i) for i in range(len(got))]
    assert [r.report_date for r in got] == days and (days[0], days[-1]) == (min(a for a, _, _ in spans.values()), max(b for _, b, _ in spans.values()))
    for r in got[:: max(1, len(got) // 60)]:
        held = [x for x in spans.values() if x[0] <= r.report_date < x[1]]
        assert (r.open_orders, r.open_value, r.oldest_order_date) == (len(held), sum(x[2] for x in held), min((x[0] for x in held), default=None))


def test_parts_that_orders_hold_together(spark):
    rows = [line(1, 1, part=5), line(1, 2, part=3), line(1, 1, part=5, number=2), line(2, 1, part=3), line(2, 1, part=5), line(2, 1, part=9), line(3, 1, part=3), line(4, 1, part=7), line(4, 1, part=5, quantity=0), line(None, 1, part=5)]
    got = I.parts_bought_together(table(spark, "src_lineitem", rows + rows)).collect()
    assert list(map(tuple, got)) == [(3, 5, 2, 3, 2, 2 * 4 / 6)]


def test_forecasts_beat_last_year_and_ignore_what_comes_later(spark):
    lines = jobs.silver_lineitem(spark, data_dir("odd")).select("order_date", "customer_region", "final_price")
    got = I.revenue_forecast(lines, 1997).collect()
    assert len(got) == 12 * len({r.customer_region for r in got}) and min(r.forecast_revenue for r in got) >= 0
    assert sum(abs(r.forecast_revenue - r.actual_revenue) for r in got) <= sum(abs(r.last_year_revenue - r.actual_revenue) for r in got)
    earlier = I.revenue_forecast(lines.where("order_date < '1997-01-01'"), 1997).collect()
    assert {(r.customer_region, r.report_month, r.forecast_revenue) for r in earlier} == {(r.customer_region, r.report_month, r.forecast_revenue) for r in got}
    assert {r.actual_revenue for r in earlier} == {0.0}


def test_needs_are_met_from_the_cheapest_offers(spark):
    offers = [dict(ps_partkey=1, ps_suppkey=s, ps_availqty=q, ps_supplycost=c and D(c)) for s, q, c in ((1, 5, 9), (2, 4, 3), (3, 4, 3), (4, 100, 20), (5, 100, None), (6, 0, 1))]
    offers += [dict(ps_partkey=p, ps_suppkey=1, ps_availqty=3, ps_supplycost=D(2)) for p in (2, 3)]
    rows = [line(1, 8, quantity=10), line(2, 9, quantity=5), line(3, 1, part=2), line(4, 1, part=7), line(5, 1, part=3, ship="1997-06-01")]
    got = I.least_cost_sourcing(table(spark, "src_partsupp", offers + offers), table(spark, "src_lineitem", rows + rows)).collect()
    assert set(map(tuple, got)) == {(1, 2, D(3), D(4), 12.0), (1, 3, D(3), D(4), 12.0), (1, 1, D(9), D(5), 45.0), (1, 4, D(20), D(2), 40.0),
                                    (2, 1, D(2), D(3), 6.0), (2, None, None, D(7), None), (7, None, None, D(10), None)}
    assert len(got) == 7


def test_planned_units_add_up_to_the_shipped_ones(spark):
    sources = SourceSet(spark, data_dir("odd"))
    planned = I.least_cost_sourcing(sources["src_partsupp"], sources["src_lineitem"]).groupBy("part_key").agg(F.sum("units").cast("double")).collect()
    shipped = I.inventory_cover(sources["src_partsupp"], sources["src_lineitem"]).groupBy("part_key").agg(F.sum("units_shipped").alias("units")).where("units > 0").collect()
    assert sorted(map(tuple, planned)) == sorted(map(tuple, shipped)) != []


def test_late_shipments_are_predicted_from_earlier_ones(spark):
    order = [dict(o_orderkey=k, o_orderdate=day(d)) for k, d in ((1, "1996-01-01"), (2, "1996-12-30"), (3, "1997-02-01"), (4, None))]
    rows = [line(1, 1, ship=f"1996-01-{d:02}", commit="1996-01-05") for d in (3, 5, 9)] + [line(2, 1, ship="1997-01-02", commit="1997-01-01"), line(4, 1)]
    new = [line(3, 1, ship="1997-02-04", commit=c, number=n) for n, c in enumerate(("1997-01-30", "1997-02-05", "1997-06-01"), 1)]
    # Earlier lines took 2, 4 and 8 days; what ships after the turn of the year teaches nothing.
    got = I.late_shipment_prediction(table(spark, "src_lineitem", rows + new), table(spark, "src_orders", order + order)).collect()
    assert sorted(map(tuple, got)) == [(3, 1, True, 3.5 / 4), (3, 2, False, 1.5 / 4), (3, 3, False, 0.5 / 4)]


def test_late_shipment_predictions_beat_the_usual_share(spark):
    sources = SourceSet(spark, data_dir("sf0.01"))
    found = I.late_shipment_prediction(sources["src_lineitem"], sources["src_orders"]).toPandas()
    late = found.was_late.astype(float)
    assert ((found.late_probability - late) ** 2).mean() < 0.95 * ((late.mean() - late) ** 2).mean()


def test_revenue_of_every_mart_is_explained(spark):
    rows = {r.table_name: r for r in jobs.revenue_reconciliation(spark, data_dir("odd")).collect()}
    assert len(rows) == 5
    for r in rows.values():
        assert abs(float(r.source_revenue - r.rejected_revenue + r.parent_repeats - r.left_out_revenue + r.join_repeats) - r.mart_revenue) < 1e-3
        assert min(r.rejected_revenue, r.parent_repeats, r.left_out_revenue, r.join_repeats) >= 0
    # Sales and months read each line once; suppliers repeat it for each of their offers.
    assert rows["gold_sales_analytics"].join_repeats == rows["gold_monthly_kpis"].join_repeats == rows["gold_sales_analytics"].left_out_revenue == 0
    assert rows["gold_supplier_performance"].join_repeats > 0 and rows["gold_monthly_kpis"].left_out_revenue > 0
