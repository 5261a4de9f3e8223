"""Column expressions: text cleaning, calendar parts, money, bands and flags.

Every function returns a ``Column`` built from Spark's own expressions, so the
models stay inside whole-stage code generation and need no Python at run time.
Divisions never raise: a zero or NULL divisor gives NULL whatever the
session's ANSI setting.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _c(x: ColumnLike) -> Column:
    return F.col(x) if isinstance(x, str) else x


# ----- text -----------------------------------------------------------------

def clean_text(s: ColumnLike) -> Column:
    """Strip outer spaces; tabs and inner spaces stay."""
    return F.trim(_c(s))


def clean_code(s: ColumnLike) -> Column:
    """Trim and upper-case a code or label."""
    return F.upper(F.trim(_c(s)))


def is_blank(s: ColumnLike) -> Column:
    """True when NULL or empty after trimming; never NULL."""
    c = _c(s)
    return c.isNull() | (F.trim(c) == F.lit(""))


def split_token(s: ColumnLike, i: int, sep: str = " ") -> Column:
    """The i-th (1-based) token of ``s`` split on each single ``sep``; NULL when absent."""
    return F.get(F.split(_c(s), sep, -1), F.lit(i - 1))


# ----- dates ----------------------------------------------------------------

def calendar_parts(d: ColumnLike, prefix: str) -> list[Column]:
    """``<prefix>_year``, ``_quarter`` and ``_month`` of a date."""
    c = _c(d)
    return [F.year(c).alias(f"{prefix}_year"), F.quarter(c).alias(f"{prefix}_quarter"),
            F.month(c).alias(f"{prefix}_month")]


def day_of_week(d: ColumnLike) -> Column:
    """Weekday number, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_c(d))


def period_start(d: ColumnLike, unit: str) -> Column:
    """First day of the month, quarter or year, as a date."""
    return F.trunc(_c(d), unit)


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(_c(end), _c(start))


def active_years(first: ColumnLike, last: ColumnLike, basis: str = "elapsed") -> Column:
    """Years a span covers: elapsed (floor(days / 365.25) + 1) or calendar years touched."""
    if basis == "elapsed":
        return F.floor(F.datediff(_c(last), _c(first)) / F.lit(365.25)) + F.lit(1)
    if basis == "calendar":
        return F.year(_c(last)) - F.year(_c(first)) + F.lit(1)
    raise ValueError(f"unknown year basis {basis!r}")


def shift_date(day: str | dt.date, days: int) -> Column:
    """A date literal moved by ``days`` (negative moves back)."""
    base = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    return F.date_add(F.lit(base), days)


def age_days(d: ColumnLike, as_of: dt.date) -> Column:
    """Days from ``d`` up to the run's as-of date."""
    return F.datediff(F.lit(as_of), _c(d))


# ----- money ----------------------------------------------------------------

def line_amounts(e: ColumnLike, d: ColumnLike, t: ColumnLike) -> dict[str, Column]:
    """Exact decimal amounts of a line from price ``e``, discount ``d`` and tax ``t``."""
    e, d, t = _c(e), _c(d), _c(t)
    discounted = e * (F.lit(1) - d)
    return {
        "discounted_price": discounted,
        "final_price": discounted * (F.lit(1) + t),
        "discount_amount": e * d,
        "tax_amount": discounted * t,
    }


def safe_divide(a: ColumnLike, b: ColumnLike) -> Column:
    """a / b as a double, NULL when b is 0 or NULL."""
    return F.try_divide(_c(a).cast("double"), _c(b).cast("double"))


def unit_price(e: ColumnLike, q: ColumnLike) -> Column:
    """Price of one unit of a line from its price ``e`` and quantity ``q``."""
    return safe_divide(e, F.when(_c(q) != 0, _c(q)))


def exceeds_tolerance(a: ColumnLike, b: ColumnLike, tol: float) -> Column:
    """|a - b| > tol; NULL when either side is NULL."""
    return F.abs(_c(a) - _c(b)) > F.lit(tol)


# ----- labels and flags -----------------------------------------------------

_OPS = {
    ">=": lambda c, v: c >= v,
    ">": lambda c, v: c > v,
    "<=": lambda c, v: c <= v,
    "<": lambda c, v: c < v,
    "=": lambda c, v: c == v,
}


def threshold_band(value: ColumnLike, bands: Sequence[tuple[object, str]], default: str,
                   op: str = ">=") -> Column:
    """Label of the first band whose threshold ``value`` meets; NULL gets ``default``."""
    c = _c(value)
    compare = _OPS[op]
    expr = None
    for threshold, label in bands:
        cond = compare(c, F.lit(threshold))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def map_values(value: ColumnLike, groups: Sequence[tuple[Iterable[str], str]], default: str) -> Column:
    """Map sets of codes to labels; anything else, NULL included, gets ``default``."""
    c = _c(value)
    expr = None
    for codes, label in groups:
        cond = c.isin(list(codes))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def compare_label(predicate: Column, yes: str, no: str) -> Column:
    """``yes`` where the predicate holds, ``no`` where it fails or is NULL."""
    return F.when(predicate, F.lit(yes)).otherwise(F.lit(no))


def trade_type(customer_region: ColumnLike, supplier_region: ColumnLike) -> Column:
    """Whether a line stays within a region; an unknown region counts as another."""
    return compare_label(_c(customer_region) == _c(supplier_region), "DOMESTIC", "INTERNATIONAL")


def flag(predicate: Column) -> Column:
    """A quality flag that is never NULL: a NULL predicate counts as false."""
    return F.coalesce(predicate, F.lit(False))


# ----- aggregate helpers ------------------------------------------------------

def mean(x: ColumnLike) -> Column:
    """Mean of the non-NULL values as a double: the exact sum divided once by the count."""
    c = _c(x)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def rate(predicate: Column) -> Column:
    """Share of all rows where the predicate holds; NULL counts as false."""
    return F.try_divide(F.count_if(flag(predicate)).cast("double"), F.count(F.lit(1)).cast("double"))


def sum_if(predicate: Column, x: ColumnLike) -> Column:
    """Sum of ``x`` on rows where the predicate holds, 0 when none does."""
    return F.sum(F.when(predicate, _c(x)).otherwise(F.lit(0)))


def growth_pct(current: ColumnLike, previous: ColumnLike) -> Column:
    """(current - previous) / previous * 100, NULL unless previous > 0."""
    cur, prev = _c(current), _c(previous)
    return F.when(prev > 0, F.try_divide((cur - prev).cast("double"), prev.cast("double")) * F.lit(100.0))
