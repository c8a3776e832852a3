"""Top-1 per key: the correlated 'first row by some order' lookup as a window.

Filtering `row_number() == 1` lets Catalyst insert a per-partition group limit
before the shuffle, so a hot key ships one row per map task, not all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top1_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row in `order` (which should end in a unique
    column so the pick is deterministic)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
