"""Cutting long lineages between the steps of multi-stage jobs.

Ordered steps (runs, neighbours, bounds) join small summaries back to their
input, so each step repeats its input's plan.  Stacked steps grow the plan
geometrically; writing the intermediate result to the shared checkpoint folder
keeps every plan short and makes a lost executor cost one step, not the whole
chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pelikan.session import shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back with a fresh plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
