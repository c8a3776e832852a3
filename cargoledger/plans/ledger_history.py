"""The ledger at two or more points in time: changed lines and month-end accruals."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoledger.operators.filters import as_timestamp, zoneless
from cargoledger.operators.versions import EDIT_TIME, LINE_KEY
from cargoledger.sources.tables import Tables

DEFAULT_SINCE = datetime(2024, 1, 1)
DEFAULT_UNTIL = datetime(2024, 7, 1)
OLD_COLUMNS = ["AL_AH", "AL_GSTVAT", "AL_OSAmount", "AL_LineAmount"]


def ledger_line_changes(t: Tables, since: datetime | str = DEFAULT_SINCE, until: datetime | str = DEFAULT_UNTIL) -> DataFrame:
    """Ledger lines whose state at `until` is new or differs from that at `since`.

    A line's state at a time is its latest version written by then; edit times
    alone make no difference. Both states come from one grouping by line id.
    """
    since, until = as_timestamp(since), as_timestamp(until)
    if since > until:
        raise ValueError(f"since ({since}) is after until ({until})")
    versions = t.line_versions.where(F.col(EDIT_TIME) <= zoneless(until))
    version, edited = F.struct(*versions.columns), F.col(EDIT_TIME)
    states = versions.groupBy(LINE_KEY).agg(
        F.max_by(version, edited).alias("now"), F.max_by(version, F.when(edited <= zoneless(since), edited)).alias("then")
    )
    compared = [c for c in versions.columns if c != EDIT_TIME]
    now, then = (F.struct(*[F.col(f"{state}.{c}") for c in compared]) for state in ("now", "then"))
    change = F.when(F.col("then").isNull(), "NEW").when(now != then, "CHANGED")
    return states.withColumn("change", change).where(F.col("change").isNotNull()).select(
        LINE_KEY, "change", *[f"now.{c}" for c in versions.columns if c != LINE_KEY], *[F.col(f"then.{c}").alias(f"old_{c}") for c in OLD_COLUMNS]
    )


def charge_sides(t: Tables) -> DataFrame:
    """Cost and sell sides with an amount, of charges whose shipment has departed: JR_GC, side, amount, line, departed."""
    departures = t.jobs.select("JH_PK", "JH_ParentID").join(
        t.shipments.where("JS_E_DEP IS NOT NULL").select("JS_PK", F.to_date("JS_E_DEP").alias("departed")), F.col("JH_ParentID") == F.col("JS_PK")
    )
    both = F.array(
        F.struct(F.lit("COST").alias("side"), F.col("JR_LocalCostAmt").alias("amount"), F.col("JR_AL_APLine").alias("line")),
        F.struct(F.lit("SELL").alias("side"), F.col("JR_LocalSellAmt").alias("amount"), F.col("JR_AL_ARLine").alias("line")),
    )
    sides = t.charges.select("JR_JH", "JR_GC", F.explode(both).alias("s")).select("JR_JH", "JR_GC", "s.*").where("amount <> 0")
    return sides.join(departures, F.col("JR_JH") == F.col("JH_PK")).select("JR_GC", "side", "amount", "line", "departed")


def month_end_accruals(t: Tables, first_month: str = "2021-01", last_month: str = "2024-12") -> DataFrame:
    """Per company, side and month end: charge sides of departed shipments that were not posted by then.

    A side opens at the end of the month of departure and closes at the end of
    the month in which its ledger document is posted, if it ever is. These
    events are added up per month and then in date order, so no side is
    repeated for every month that it stays open.
    """
    first, last = (F.last_day(F.lit(date.fromisoformat(f"{m}-01"))) for m in (first_month, last_month))
    sides = charge_sides(t)
    documents = t.headers.where("AH_PostDate IS NOT NULL").select("AH_PK", F.to_date("AH_PostDate").alias("posted"))
    posted = t.lines_of("AL_PK", "AL_AH").join(documents, F.col("AL_AH") == F.col("AH_PK")).select("AL_PK", "posted")
    opened = sides.select("JR_GC", "side", F.greatest(F.last_day("departed"), first).alias("month_end"), F.lit(1).alias("n"), "amount")
    closed = sides.where("line IS NOT NULL").join(posted, F.col("line") == F.col("AL_PK")).select(
        "JR_GC", "side", F.greatest(F.last_day("departed"), F.last_day("posted"), first).alias("month_end"), F.lit(-1).alias("n"), -F.col("amount")
    )
    events = opened.union(closed).where(F.col("month_end") <= last).groupBy("JR_GC", "side", "month_end").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount")
    )
    by_date = Window.partitionBy("JR_GC", "side").orderBy("month_end")
    level = events.select(
        "JR_GC", "side", F.trunc("month_end", "month").alias("start"),
        F.coalesce(F.add_months(F.trunc(F.lead("month_end").over(by_date), "month"), -1), F.trunc(last, "month")).alias("end"),
        F.sum("n").over(by_date).alias("open_count"), F.sum("amount").over(by_date).cast("decimal(29,4)").alias("open_amount"),
    ).where("open_count > 0")
    months = F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 MONTH")))
    return level.withColumn("month", months).select("JR_GC", "side", F.last_day("month").alias("month_end"), "open_count", "open_amount")


def run_ledger_line_changes(spark: SparkSession, location: str) -> DataFrame:
    """Ledger lines new or changed in the first half of 2024."""
    return ledger_line_changes(Tables(spark, location))


def run_month_end_accruals(spark: SparkSession, location: str) -> DataFrame:
    """Unposted cost and revenue of departed shipments at every month end from 2021 to 2024."""
    return month_end_accruals(Tables(spark, location))
