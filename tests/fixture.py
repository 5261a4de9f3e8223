"""A hand-made warehouse input with boundaries, NULLs, orphans and childless parents.

All names, keys and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from stratum.sources.io import SourceSet
from stratum.sources.schemas import SOURCES


def _d(s):
    return None if s is None else dt.date.fromisoformat(s)


def _rows(schema, rows: list[dict]):
    names = schema.fieldNames()
    return [tuple(r.get(n) for n in names) for r in rows]


def fixture_sources(spark: SparkSession) -> SourceSet:
    region = [dict(r_regionkey=0, r_name=" africa "), dict(r_regionkey=1, r_name="ASIA"),
              dict(r_regionkey=None, r_name="EUROPE")]
    nation = [dict(n_nationkey=0, n_name="kenya", n_regionkey=0), dict(n_nationkey=1, n_name="JAPAN", n_regionkey=1),
              dict(n_nationkey=2, n_name="  ", n_regionkey=9)]
    customer = [
        dict(c_custkey=1, c_name="C1", c_nationkey=0, c_acctbal=D("5000.00"), c_mktsegment=" building ",
             c_phone="12-345-678-9012"),
        dict(c_custkey=2, c_name="C2", c_nationkey=1, c_acctbal=D("0.00"), c_mktsegment="MACHINERY",
             c_phone=" 12-345-678-9012 "),
        dict(c_custkey=3, c_name=None, c_nationkey=99, c_acctbal=None, c_mktsegment="FURNITURE", c_phone="123"),
    ]
    supplier = [dict(s_suppkey=1, s_name="S1", s_nationkey=0, s_acctbal=D("1000.00")),
                dict(s_suppkey=2, s_name="S2", s_nationkey=1, s_acctbal=D("-0.01")),
                dict(s_suppkey=3, s_name="S3", s_nationkey=1, s_acctbal=D("999.99"))]
    part = [dict(p_partkey=1, p_name="P1", p_type="small plated tin", p_size=30, p_retailprice=D("1500.00"),
                 p_mfgr="Manufacturer#1", p_brand="Brand#11", p_container="SM BOX"),
            dict(p_partkey=2, p_name="P2", p_type="PROMO", p_size=15, p_retailprice=D("1000.00"),
                 p_mfgr="Manufacturer#2", p_brand="Brand#22", p_container="LG BOX"),
            dict(p_partkey=3, p_name="P3", p_type="X", p_size=0, p_retailprice=D("10.00"),
                 p_mfgr="Manufacturer#3", p_brand="Brand#33", p_container="JUMBO")]
    partsupp = [dict(ps_partkey=1, ps_suppkey=1, ps_availqty=5000, ps_supplycost=D("750.00")),
                dict(ps_partkey=2, ps_suppkey=1, ps_availqty=99, ps_supplycost=D("800.00")),
                dict(ps_partkey=1, ps_suppkey=2, ps_availqty=100, ps_supplycost=D("0.00"))]
    orders = [
        dict(o_orderkey=100, o_custkey=1, o_orderstatus="O", o_totalprice=D("200000.00"),
             o_orderdate=_d("1995-12-31"), o_orderpriority="1-URGENT", o_shippriority=0),
        dict(o_orderkey=101, o_custkey=1, o_orderstatus="F", o_totalprice=D("51300.00"),
             o_orderdate=_d("1996-02-01"), o_orderpriority="3-MEDIUM", o_shippriority=0),
        dict(o_orderkey=102, o_custkey=1, o_orderstatus="P", o_totalprice=D("100.00"),
             o_orderdate=_d("1996-01-15"), o_orderpriority="5-LOW", o_shippriority=0),
        dict(o_orderkey=103, o_custkey=1, o_orderstatus="O", o_totalprice=D("0.00"),
             o_orderdate=_d("1996-01-15"), o_orderpriority="5-LOW", o_shippriority=0),
    ]

    def line(o, p, s, n, q, e, d, t, f, ship, commit, receipt):
        return dict(l_orderkey=o, l_partkey=p, l_suppkey=s, l_linenumber=n, l_quantity=D(q), l_extendedprice=D(e),
                    l_discount=D(d), l_tax=D(t), l_returnflag=f, l_linestatus="O", l_shipdate=_d(ship),
                    l_commitdate=_d(commit), l_receiptdate=_d(receipt), l_shipinstruct="NONE", l_shipmode="AIR")

    lineitem = [
        line(100, 1, 1, 1, "10", "1000", "0.10", "0.05", "R", "1996-01-10", "1996-01-10", "1996-01-12"),
        line(100, 2, 1, 2, "25", "25000", "0", "0", "N", "1996-01-17", "1996-01-10", "1996-01-17"),
        line(101, 1, 2, 1, "50", "50000", "0.05", "0.08", "A", "1996-02-18", "1996-02-10", "1996-02-20"),
        line(999, 1, 1, 1, "1", "100", "0", "0", "N", "1996-03-01", None, "1996-03-02"),
        line(100, 1, 1, 3, "1", "100", "0", "0", "N", "1996-01-20", "1996-01-20", "1996-01-19"),
    ]
    data = {"src_region": region, "src_nation": nation, "src_customer": customer, "src_supplier": supplier,
            "src_part": part, "src_partsupp": partsupp, "src_orders": orders, "src_lineitem": lineitem}
    frames = {t: spark.createDataFrame(_rows(SOURCES[t], rows), SOURCES[t]) for t, rows in data.items()}
    return SourceSet(spark, "/nonexistent/fixture", overrides=frames)
