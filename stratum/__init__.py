"""stratum: a three-layer order and supply-chain warehouse built on Spark DataFrames.

Raw sources land unchanged in bronze with lineage columns, are cleaned and
enriched into silver dimensions and facts, and are aggregated into gold
business marts. Reports, data-quality checks, incremental change loading and
streaming ingestion are built on the same lazy DataFrame functions.
"""

from stratum.context import RunContext

__all__ = ["RunContext"]
