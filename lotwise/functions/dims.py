"""Size-checked broadcast of dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size in memory, in bytes, of a frame shipped whole to every task. Rate, split,
# rule and schedule tables sit far below it; anything larger is left to a shuffle join
# (which adaptive execution may still turn into a broadcast once real sizes are known).
BROADCAST_BYTES_LIMIT = 10 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of `df`, taken from the optimized plan without running it.

    For file scans it is the size of the files read, times `spark.sql.sources.fileCompressionFactor`
    for what they take in memory; filters and projections never raise
    it and aggregates keep their input's size, so it bounds the frame from above.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def dimension(df: DataFrame, max_bytes: int = BROADCAST_BYTES_LIMIT) -> DataFrame:
    """Return `df` marked for broadcast when its estimated size is at most `max_bytes`."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
