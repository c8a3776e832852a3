"""Report layouts: selecting, renaming, repeating and adding constant columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def report_projection(df: DataFrame, layout: Sequence[tuple[str, str | Column]]) -> DataFrame:
    """Project `df` to a layout of (output name, source column name or
    expression). A source may appear several times; a literal Column adds a
    constant column."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in layout])
