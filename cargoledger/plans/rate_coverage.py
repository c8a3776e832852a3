"""Periods in which a currency has no valid reference rate, or several at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoledger.functions.text import norm
from cargoledger.sources.tables import Tables


def rate_coverage_gaps(t: Tables, home: str = "MYR") -> DataFrame:
    """Per foreign currency, its longest periods without a valid BUY rate (GAP) or with several (OVERLAP), and the ledger lines posted in them.

    Every rate adds one to its currency's coverage when it starts and takes one
    away just after it ends; a period lasts as long as the coverage stays none,
    one or more than one.
    """
    moment = F.expr("INTERVAL 0.000001 SECOND")
    stored = t.reference_rates.withColumn("currency", norm("RE_RX_NKExCurrency"))
    rates = stored.where((norm("RE_ExRateType") == "BUY") & F.col("RE_SellRate").isNotNull() & (F.col("RE_StartDate") <= F.col("RE_ExpiryDate")))
    documents = t.headers.select("AH_PK", "AH_PostDate")
    lines = t.lines_of("AL_AH", "AL_RX_NKTransactionCurrency").select("AL_AH", norm("AL_RX_NKTransactionCurrency").alias("currency"))
    known = stored.select("currency").union(lines.select("currency")).where(F.col("currency") != home).distinct()
    events = (
        rates.select("currency", F.col("RE_StartDate").alias("at"), F.lit(1).alias("n"))
        .union(rates.select("currency", F.col("RE_ExpiryDate") + moment, F.lit(-1)))
        .join(known, "currency", "left_semi")
        .union(known.select("currency", F.lit(None).cast("timestamp_ntz"), F.lit(0)))
    )
    by_time = Window.partitionBy("currency").orderBy(F.col("at").asc_nulls_first())
    level = events.groupBy("currency", "at").agg(F.sum("n").alias("n")).withColumn("level", F.least(F.sum("n").over(by_time), F.lit(2)))
    changes = level.withColumn("_before", F.lag("level").over(by_time)).where("_before IS NULL OR level <> _before")
    periods = changes.withColumn("until", F.lead("at").over(by_time)).where("level <> 1").select("currency", "level", "at", "until")
    posted = lines.join(documents, F.col("AL_AH") == F.col("AH_PK")).where("AH_PostDate IS NOT NULL").select(F.col("currency").alias("_currency"), "AH_PostDate")
    within = (F.col("currency") == F.col("_currency")) & F.expr("(at IS NULL OR AH_PostDate >= at) AND (until IS NULL OR AH_PostDate < until)")
    counts = posted.join(t.small(periods), within).groupBy("currency", "level", "at").agg(F.count(F.lit(1)).alias("line_count"))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("currency", "level", "at")]
    gap = F.col("p.level") == 0
    return periods.alias("p").join(counts.alias("c"), same, "left").select(
        "p.currency", F.when(gap, "GAP").otherwise("OVERLAP").alias("kind"),
        # A gap is named by the valid moments around it, an overlap by its own first and last.
        F.when(gap, F.col("p.at") - moment).otherwise(F.col("p.at")).alias("start_time"),
        F.when(gap, F.col("until")).otherwise(F.col("until") - moment).alias("end_time"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
    )


def run_rate_coverage_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Periods without a valid reference rate or with several, per currency, with the ledger lines posted in them."""
    return rate_coverage_gaps(Tables(spark, location))
