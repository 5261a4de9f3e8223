"""Declared schemas of the eight raw sources and of the line change feed.

Column names and order are fixed: bronze keeps exactly these columns, drops any
extra source column and fails on a missing one. Money, quantities and rates are
decimal(15,2); keys are bigint except region and nation keys, which are int.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(15, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


REGION = _schema(("r_regionkey", IntegerType()), ("r_name", StringType()), ("r_comment", StringType()))

NATION = _schema(
    ("n_nationkey", IntegerType()),
    ("n_name", StringType()),
    ("n_regionkey", IntegerType()),
    ("n_comment", StringType()),
)

CUSTOMER = _schema(
    ("c_custkey", LongType()),
    ("c_name", StringType()),
    ("c_address", StringType()),
    ("c_nationkey", IntegerType()),
    ("c_phone", StringType()),
    ("c_acctbal", MONEY),
    ("c_mktsegment", StringType()),
    ("c_comment", StringType()),
)

SUPPLIER = _schema(
    ("s_suppkey", LongType()),
    ("s_name", StringType()),
    ("s_address", StringType()),
    ("s_nationkey", IntegerType()),
    ("s_phone", StringType()),
    ("s_acctbal", MONEY),
    ("s_comment", StringType()),
)

PART = _schema(
    ("p_partkey", LongType()),
    ("p_name", StringType()),
    ("p_mfgr", StringType()),
    ("p_brand", StringType()),
    ("p_type", StringType()),
    ("p_size", IntegerType()),
    ("p_container", StringType()),
    ("p_retailprice", MONEY),
    ("p_comment", StringType()),
)

PARTSUPP = _schema(
    ("ps_partkey", LongType()),
    ("ps_suppkey", LongType()),
    ("ps_availqty", IntegerType()),
    ("ps_supplycost", MONEY),
    ("ps_comment", StringType()),
)

ORDERS = _schema(
    ("o_orderkey", LongType()),
    ("o_custkey", LongType()),
    ("o_orderstatus", StringType()),
    ("o_totalprice", MONEY),
    ("o_orderdate", DateType()),
    ("o_orderpriority", StringType()),
    ("o_clerk", StringType()),
    ("o_shippriority", IntegerType()),
    ("o_comment", StringType()),
)

LINEITEM = _schema(
    ("l_orderkey", LongType()),
    ("l_partkey", LongType()),
    ("l_suppkey", LongType()),
    ("l_linenumber", IntegerType()),
    ("l_quantity", MONEY),
    ("l_extendedprice", MONEY),
    ("l_discount", MONEY),
    ("l_tax", MONEY),
    ("l_returnflag", StringType()),
    ("l_linestatus", StringType()),
    ("l_shipdate", DateType()),
    ("l_commitdate", DateType()),
    ("l_receiptdate", DateType()),
    ("l_shipinstruct", StringType()),
    ("l_shipmode", StringType()),
    ("l_comment", StringType()),
)

LINEITEM_CHANGES = StructType(
    LINEITEM.fields
    + [
        StructField("change_op", StringType(), True),
        StructField("batch_id", LongType(), True),
        StructField("loaded_at", TimestampNTZType(), True),
    ]
)

# Source table name -> declared schema, in build order.
SOURCES: dict[str, StructType] = {
    "src_region": REGION,
    "src_nation": NATION,
    "src_customer": CUSTOMER,
    "src_supplier": SUPPLIER,
    "src_part": PART,
    "src_partsupp": PARTSUPP,
    "src_orders": ORDERS,
    "src_lineitem": LINEITEM,
}

CHANGE_FEED = "lineitem_delta"

LINE_COLUMNS: list[str] = LINEITEM.fieldNames()
