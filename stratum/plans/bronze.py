"""Bronze layer: raw sources landed unchanged with three lineage columns.

Bronze never filters, renames, casts, trims or deduplicates; repeated rows,
NULLs, padding and case stay exactly as read. Only the declared source columns
are kept, so an extra column is dropped and a missing one fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratum.context import RunContext
from stratum.operators.relational import stamp_lineage
from stratum.sources.io import conform
from stratum.sources.schemas import SOURCES


def bronze_table(src: DataFrame, source_table: str, ctx: RunContext) -> DataFrame:
    """Declared columns of ``source_table`` in source order, then the lineage columns."""
    return stamp_lineage(conform(src, SOURCES[source_table], source_table), ctx)
