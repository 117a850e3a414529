"""Broadcast only what is proven small.

``bounded_broadcast`` counts at most ``max_rows + 1`` rows of a side before
hinting a broadcast.  When the side is larger, it is left to the planner, which
shuffles it (and adaptive execution may still broadcast it from measured
sizes).  The check reads a bounded prefix, so it costs little on a large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (site crosswalk, candidate lists) stay far below this.
LOOKUP_ROWS = 100_000
# One row per patient; above this, a shuffled join is the safer plan.
PER_PATIENT_ROWS = 500_000


def is_few(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; no more than one above that are counted."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if is_few(df, max_rows) else df
