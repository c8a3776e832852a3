"""Line versions: merging the versions of each ledger line into its current state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_KEY = "AL_PK"
EDIT_TIME = "AL_SystemLastEditTimeUtc"


def current_lines(versions: DataFrame, with_version_count: bool = False) -> DataFrame:
    """One row per line id: the version with the latest edit time.

    Versions sharing a line id and edit time are exact copies, so the pick is
    deterministic. This is a grouped `max_by` over the line id, which Spark
    pre-aggregates on the map side before the shuffle on AL_PK. With
    `with_version_count`, adds the number of distinct edit times seen.
    """
    cols = versions.columns
    aggs = [F.max_by(F.struct(*cols), F.col(EDIT_TIME)).alias("_v")]
    if with_version_count:
        aggs.append(F.count_distinct(EDIT_TIME).cast("int").alias("version_count"))
    merged = versions.groupBy(LINE_KEY).agg(*aggs)
    out = [F.col(f"_v.{c}").alias(c) for c in cols]
    if with_version_count:
        out.append(F.col("version_count"))
    return merged.select(*out)


def versions_touching(versions: DataFrame, documents: DataFrame) -> DataFrame:
    """All versions of every line id that some version places in one of
    `documents` (AH_PK). A line may have moved, so its latest version can still
    name another document; merging the result gives the lines that stayed."""
    scope = documents.select(F.col("AH_PK").alias("AL_AH"))
    touched = versions.select(LINE_KEY, "AL_AH").join(scope, "AL_AH", "left_semi").select(LINE_KEY).distinct()
    return versions.join(touched, LINE_KEY, "left_semi")
