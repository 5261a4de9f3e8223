"""Reusable relational steps: lineage, filters, lookups, grouping, windows, top-k.

Each helper is a thin composition of DataFrame calls so that Catalyst sees one
declarative plan. Joins name no physical strategy: Spark broadcasts a side whose
size allows it and splits skewed partitions of the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.context import RunContext

LINEAGE = ["_bronze_created_at", "_scale_factor", "_source_system"]


def stamp_lineage(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Add the three bronze lineage columns: load time, dataset label and origin label."""
    return df.withColumns({
        "_bronze_created_at": F.lit(ctx.load_time).cast("timestamp"),
        "_scale_factor": F.lit(ctx.scale_label),
        "_source_system": F.lit(ctx.source_label),
    })


def carry_lineage(ctx: RunContext, layer: str, alias: str | None = None) -> list[Column]:
    """Bronze lineage carried forward plus the creation time of ``layer``."""
    prefix = f"{alias}." if alias else ""
    return [F.col(prefix + c).alias(c) for c in LINEAGE] + [
        F.lit(ctx.load_time).cast("timestamp").alias(f"_{layer}_created_at")
    ]


def keep_valid(df: DataFrame, *rules: Column) -> DataFrame:
    """Keep rows where every rule is true; a NULL rule drops the row."""
    cond = None
    for r in rules:
        cond = r if cond is None else cond & r
    return df if cond is None else df.where(cond)


def lookup_join(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                cols: Mapping[str, str], matched_as: str | None = None) -> DataFrame:
    """Left lookup from ``child`` into ``parent``.

    Adds ``cols`` (output name -> parent column) and, with ``matched_as``, a
    boolean column that is true when a parent row matched. A child row that
    matches k parent rows appears k times; an unmatched one appears once with
    NULL lookups.
    """
    picked = [F.col(parent_key).alias("__lk")] + [F.col(src).alias(out) for out, src in cols.items()]
    if matched_as:
        picked.append(F.lit(True).alias(matched_as))
    right = parent.select(*picked)
    joined = child.join(right, child[child_key] == right["__lk"], "left").drop("__lk")
    return joined


def lookup_from_afar(child: DataFrame, parent: DataFrame, home: str, child_key: str, parent_key: str,
                     cols: Mapping[str, str], matched_as: str | None = None) -> DataFrame:
    """:func:`lookup_join` that leaves the rows of a wide ``child`` where they lie, dealt by its column ``home``.

    Only the different pairs of ``home`` and key go to the parent and come back with what
    they found. So the child is shuffled once for any number of such lookups, and a key
    that most rows share gathers none of them in one task. Meant for a ``home`` with few
    rows for each value, such as the lines of an order; rows without one find nothing.
    """
    pairs = child.where(F.col(child_key).isNotNull()).select(F.col(home).alias("__home"), F.col(child_key).alias("__key")).distinct()
    picked = [F.col(parent_key).alias("__lk")] + [F.col(src).alias(out) for out, src in cols.items()]
    if matched_as:
        picked.append(F.lit(True).alias(matched_as))
    found = pairs.join(parent.select(*picked), F.col("__key") == F.col("__lk")).drop("__lk").repartition("__home")
    # Equal keys are told by a range, as a second equality would have Spark shuffle the child by both columns.
    same = (F.col(home) == F.col("__home")) & F.col(child_key).between(F.col("__key"), F.col("__key"))
    return child.join(found, same, "left").drop("__home", "__key")


def anti_join(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key."""
    keys = parent.select(F.col(parent_key).alias("__ak")).where(F.col("__ak").isNotNull())
    return child.where(F.col(child_key).isNotNull()).join(
        keys, F.col(child_key) == F.col("__ak"), "left_anti")


def group_with_unknown(df: DataFrame, keys: Sequence[str], label: str = "UNKNOWN") -> list[Column]:
    """Grouping columns with NULL replaced by ``label``."""
    return [F.coalesce(F.col(k), F.lit(label)).alias(k) for k in keys]


def distinct_counts(df: DataFrame, keys: Sequence[Column | str], counts: Mapping[str, str | tuple[str, Column]]) -> DataFrame:
    """How many different non-NULL values each group has, exactly.

    ``counts`` names for each new column the column whose values count, or that and
    the condition for a row to count. Groups without any value may be missing. Each
    value travels alone with its keys, once for all of its counts, so measures of the
    same groups, which are best summed apart, are not copied for it. The rows are dealt
    by the column named first, so best name one with few rows for each value, as its
    repeats then meet before they travel.
    """
    wanted = {name: (c, F.lit(True)) if isinstance(c, str) else c for name, c in counts.items()}
    columns = list(dict.fromkeys(c for c, _ in wanted.values()))
    types = [df.schema[c].dataType for c in columns]
    slots = list(dict.fromkeys(types))
    bits = {name: 1 << i for i, name in enumerate(wanted)}
    cells: list[Column] = []
    for i, (column, kind) in enumerate(zip(columns, types, strict=True)):
        counted = [F.when(condition, F.lit(bits[name])).otherwise(F.lit(0)) for name, (c, condition) in wanted.items() if c == column]
        cells += [F.lit(i), reduce(Column.bitwiseOR, counted), *(F.col(column) if kind == t else F.lit(None).cast(t) for t in slots)]
    found = [f"__value{n}" for n in range(len(slots))]
    # A map task holds about one entry for each value of each of its rows, so it must not get a whole file's.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Keys of neighbouring entries are equal in sorted rows, and so take little room in the shuffle.
    spread = df.repartition(parts, columns[0]).sortWithinPartitions(*keys)
    each = spread.select(*keys, F.stack(F.lit(len(columns)), *cells).alias("__of", "__counts", *found))
    each = each.where(reduce(Column.__or__, (F.col(v).isNotNull() for v in found)))
    names = each.columns[:len(keys)]
    once = each.groupBy(*names, "__of", *found).agg(F.bit_or("__counts").alias("__counts"))
    return once.groupBy(*names).agg(*(F.count_if(F.col("__counts").bitwiseAND(F.lit(bit)) != 0).alias(name) for name, bit in bits.items()))


def with_distinct_counts(groups: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``groups`` with the columns of :func:`distinct_counts` for the same keys; NULL keys are equal."""
    names = [c for c in counts.columns if c not in keys]
    other = counts.select(*(F.col(k).alias(f"__{k}") for k in keys), *(F.col(c).alias(f"__{c}") for c in names))
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys))
    return groups.join(other, same, "left").select(*groups.columns, *(F.coalesce(F.col(f"__{c}"), F.lit(0)).alias(c) for c in names))


def previous_period(order_by: str, cols: Sequence[str]) -> dict[str, Column]:
    """Value of each column on the previous row in ``order_by`` order.

    The window has no partition, so it runs in one task; use it only on an
    already aggregated table with one row per period.
    """
    w = Window.orderBy(F.col(order_by))
    return {f"prev_{c}": F.lag(F.col(c)).over(w) for c in cols}


def top_k(df: DataFrame, by: str, n: int, tiebreak: Sequence[str] = (), ascending: bool = False) -> DataFrame:
    """The n rows with the largest (or smallest) ``by``, ties broken by ``tiebreak`` ascending.

    Planned as a bounded top-k per task plus a final merge, never a full sort.
    """
    order = [F.col(by).asc() if ascending else F.col(by).desc()] + [F.col(t).asc() for t in tiebreak]
    return df.orderBy(*order).limit(n)
