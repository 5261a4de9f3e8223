"""Warehouse builds: bronze, then silver, then gold, each table fully replaced.

A build stores every table and hands its readers the stored copy, so each
layer reads finished parent tables instead of recomputing their lineage, and
a rerun (or a restart after a stop) replaces every table with the same rows.
A selective build stores only the target and its ancestors.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.context import RunContext
from stratum.plans import bronze as B
from stratum.plans import gold as G
from stratum.plans import silver as S
from stratum.sources.io import Records, Warehouse, enough_partitions
from stratum.sources.schemas import SOURCES

BRONZE_ORDER = ["bronze_" + s[len("src_"):] for s in SOURCES]
SILVER_ORDER = S.SILVER_ORDER
GOLD_ORDER = G.GOLD_ORDER
ALL_TABLES = BRONZE_ORDER + SILVER_ORDER + GOLD_ORDER


# Bronze tables that grow with the data. Each is stored in at least as many
# files as the cluster has cores, so the silver and gold steps that read it
# run in parallel even when a source arrives as one large file. Region and
# nation have a size fixed by the domain and are stored as they come.
SPREAD_ON_LANDING = {"bronze_customer", "bronze_supplier", "bronze_part", "bronze_partsupp", "bronze_orders",
                     "bronze_lineitem"}


def layer_of(table: str) -> str:
    return table.split("_", 1)[0]


# Sources whose repeated rows are copies of one entity, with their keys.
ENTITY_KEYS = {"src_customer": "c_custkey", "src_supplier": "s_suppkey", "src_part": "p_partkey", "src_orders": "o_orderkey"}

# Inputs of each warehouse table (sources for bronze, tables for the rest).
DEPENDS: dict[str, list[str]] = {
    **{b: [] for b in BRONZE_ORDER},
    "silver_region": ["bronze_region"],
    "silver_nation": ["bronze_nation", "silver_region"],
    "silver_customer": ["bronze_customer", "silver_nation"],
    "silver_supplier": ["bronze_supplier", "silver_nation"],
    "silver_part": ["bronze_part"],
    "silver_partsupp": ["bronze_partsupp", "silver_part", "silver_supplier"],
    "silver_orders": ["bronze_orders", "silver_customer"],
    "silver_lineitem": ["bronze_lineitem", "silver_orders", "silver_part", "silver_supplier"],
    "gold_customer_analytics": ["silver_customer", "silver_orders", "silver_lineitem"],
    "gold_sales_analytics": ["silver_lineitem"],
    "gold_supplier_performance": ["silver_supplier", "silver_partsupp", "silver_lineitem"],
    "gold_regional_analysis": ["silver_lineitem", "silver_customer", "silver_partsupp"],
    "gold_monthly_kpis": ["silver_lineitem"],
}


def model_builders(sources: Mapping[str, DataFrame], ctx: RunContext,
                   grain: str = "joined") -> dict[str, Callable[[dict[str, DataFrame]], DataFrame]]:
    """For each table, a function of its built inputs that returns its rows.

    At the entity grain, copies of customers, suppliers, parts and orders count
    once, so lookups repeat no offer or line. Offers and lines keep their own repeats.
    """
    def source(name: str) -> DataFrame:
        once = grain == "entity" and name in ENTITY_KEYS
        return sources[name].dropDuplicates([ENTITY_KEYS[name]]) if once else sources[name]

    builders: dict[str, Callable[[dict[str, DataFrame]], DataFrame]] = {
        "bronze_" + src[len("src_"):]: (lambda d, src=src: B.bronze_table(source(src), src, ctx))
        for src in SOURCES
    }
    builders.update({
        "silver_region": lambda d: S.silver_region(d["bronze_region"], ctx),
        "silver_nation": lambda d: S.silver_nation(d["bronze_nation"], d["silver_region"], ctx),
        "silver_customer": lambda d: S.silver_customer(d["bronze_customer"], d["silver_nation"], ctx),
        "silver_supplier": lambda d: S.silver_supplier(d["bronze_supplier"], d["silver_nation"], ctx),
        "silver_part": lambda d: S.silver_part(d["bronze_part"], ctx),
        "silver_partsupp": lambda d: S.silver_partsupp(d["bronze_partsupp"], d["silver_part"],
                                                       d["silver_supplier"], ctx),
        "silver_orders": lambda d: S.silver_orders(d["bronze_orders"], d["silver_customer"], ctx),
        "silver_lineitem": lambda d: S.silver_lineitem(d["bronze_lineitem"], d["silver_orders"], d["silver_part"],
                                                       d["silver_supplier"], ctx),
        "gold_customer_analytics": lambda d: G.gold_customer_analytics(d["silver_customer"], d["silver_orders"],
                                                                       d["silver_lineitem"], ctx, grain),
        "gold_sales_analytics": lambda d: G.gold_sales_analytics(d["silver_lineitem"], ctx),
        "gold_supplier_performance": lambda d: G.gold_supplier_performance(
            d["silver_supplier"], d["silver_partsupp"], d["silver_lineitem"], ctx, grain),
        "gold_regional_analysis": lambda d: G.gold_regional_analysis(d["silver_lineitem"], d["silver_customer"],
                                                                     d["silver_partsupp"], ctx),
        "gold_monthly_kpis": lambda d: G.gold_monthly_kpis(d["silver_lineitem"], ctx),
    })
    return builders


def ancestors(target: str) -> list[str]:
    """``target`` and every table it depends on, each after its inputs."""
    if target not in DEPENDS:
        raise KeyError(f"unknown warehouse table {target!r}")
    need: set[str] = set()
    stack = [target]
    while stack:
        t = stack.pop()
        if t not in need:
            need.add(t)
            stack.extend(DEPENDS[t])
    return [t for t in ALL_TABLES if t in need]


def build(tables: list[str], sources: Mapping[str, DataFrame], ctx: RunContext, wh: Warehouse | None,
          grain: str = "joined", given: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Build ``tables`` in dependency order.

    With a warehouse each table is stored and its readers get the stored
    copy; without one the tables stay lazy plans. ``given`` supplies already
    built inputs.
    """
    builders = model_builders(sources, ctx, grain)
    done: dict[str, DataFrame] = dict(given or {})
    for t in [x for x in ALL_TABLES if x in set(tables) and x not in done]:
        missing = [d for d in DEPENDS[t] if d not in done]
        if missing:
            raise ValueError(f"{t} needs {missing} built first")
        if wh is None:
            done[t] = builders[t](done)
            continue
        min_files = wh.spark.sparkContext.defaultParallelism if t in SPREAD_ON_LANDING else None
        with enough_partitions(wh.spark, (done[d] for d in DEPENDS[t])):
            done[t] = wh.write(builders[t](done), layer_of(t), t, min_files=min_files)
    return done


def lazy_tables(sources: Mapping[str, DataFrame], ctx: RunContext, tables: list[str] | None = None,
                grain: str = "joined") -> dict[str, DataFrame]:
    """Plans (not stored) for ``tables`` and their ancestors."""
    wanted: set[str] = set()
    for t in tables or ALL_TABLES:
        wanted.update(ancestors(t))
    return build(sorted(wanted, key=ALL_TABLES.index), sources, ctx, None, grain)


def row_counts(tables: Mapping[str, DataFrame], names: list[str], with_layer: bool = False) -> DataFrame:
    """One row per table: (layer,) table_name and row_count of the given frames."""
    parts = []
    for t in names:
        cols = ([F.lit(layer_of(t)).alias("layer")] if with_layer else []) + [F.lit(t).alias("table_name"),
                                                                               F.col("row_count")]
        parts.append(tables[t].agg(F.count(F.lit(1)).alias("row_count")).select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def in_force(wh: Warehouse, name: str = "built") -> Records:
    """The record of which folders hold the tables of one build, such as the last full one."""
    return Records(wh.spark, f"{wh.root}/{wh.dataset}/in_force/{name}")


def build_all(sources: Mapping[str, DataFrame], ctx: RunContext, wh: Warehouse, grain: str = "joined") -> dict[str, DataFrame]:
    """Store all 21 tables, then put them in force together. Until then readers have those of the build before."""
    built = build(ALL_TABLES, sources, ctx, wh, grain)
    in_force(wh).write({t: wh.written[t] for t in ALL_TABLES})
    return built


def warehouse_build(sources: Mapping[str, DataFrame], ctx: RunContext, wh: Warehouse,
                    grain: str = "joined") -> DataFrame:
    """Rebuild all 21 tables and report the stored row count of each."""
    built = build_all(sources, ctx, wh, grain)
    return row_counts(built, ALL_TABLES, with_layer=True)


def build_selected(target: str, sources: Mapping[str, DataFrame], ctx: RunContext, wh: Warehouse,
                   grain: str = "joined") -> DataFrame:
    """Store ``target`` and its ancestors only, and report their row counts."""
    order = ancestors(target)
    built = build(order, sources, ctx, wh, grain)
    return row_counts(built, order)
