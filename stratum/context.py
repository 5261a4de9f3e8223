"""Run-wide settings: lineage labels, the load clock and the as-of date."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def _now() -> dt.datetime:
    # One load time per run, so every row written by the run carries the same
    # value. It keeps its time zone: Spark reads a time without one as local.
    return dt.datetime.now(dt.timezone.utc)


@dataclass(frozen=True)
class RunContext:
    """Values stamped on rows or used as "today" by one warehouse run.

    scale_label   the dataset label written to ``_scale_factor``
    source_label  the origin label written to ``_source_system``
    load_time     the load clock written to the ``_*_created_at`` columns
    as_of         the date that order ages and future-date checks measure against
    """

    scale_label: str = "tpch"
    source_label: str = "raw_parquet"
    load_time: dt.datetime = field(default_factory=_now)
    as_of: dt.date = dt.date(1998, 12, 31)
