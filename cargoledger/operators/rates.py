"""Job exchange rates: deduplication, currency ranking and the six rate slots.

All three steps are keyed by job, so the rates are repartitioned by job once
and the per-(job, currency) window, the per-job ranking and the per-job pivot
all reuse that partitioning (one shuffle for the whole chain).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoledger.functions.money import format_amount
from cargoledger.functions.text import norm

SLOTS = 6


def dedupe_job_rates(job_rates: DataFrame, by_job: bool = True) -> DataFrame:
    """One rate per (job, normalised currency), NULL currency one group: the
    row with the highest JF_PK, whatever its rate. Columns JF_JH, currency,
    JF_PK, JF_BaseRate, JF_OH_Org."""
    r = job_rates.select("JF_JH", norm("JF_RX_NKRateCurrency").alias("currency"), "JF_PK", "JF_BaseRate", "JF_OH_Org")
    if by_job:
        r = r.repartition("JF_JH")
    w = Window.partitionBy("JF_JH", "currency").orderBy(F.col("JF_PK").desc())
    return r.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def rank_job_currencies(deduped: DataFrame) -> DataFrame:
    """Adds slot: 1, 2, ... per job in ascending binary currency order, NULL first."""
    w = Window.partitionBy("JF_JH").orderBy(F.col("currency").asc_nulls_first())
    return deduped.withColumn("slot", F.row_number().over(w))


def job_rate_slots(job_rates: DataFrame, orgs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Per job with rates: Rate_i, Curr_i and CurrOrg_i (the rate
    organisation's full name) for the rates ranked 1..slots; later ones dropped."""
    named = job_rates.join(
        orgs.select(F.col("OH_PK").alias("_org"), F.col("OH_FullName").alias("_org_name")),
        F.col("JF_OH_Org") == F.col("_org"),
        "left",
    ).drop("_org")
    ranked = _ranked_with_names(named).where(F.col("slot") <= slots)
    aggs = []
    for i in range(1, slots + 1):
        hit = F.col("slot") == i
        aggs += [
            F.max(F.when(hit, F.col("JF_BaseRate"))).alias(f"Rate{i}"),
            F.max(F.when(hit, F.col("currency"))).alias(f"Curr{i}"),
            F.max(F.when(hit, F.col("_org_name"))).alias(f"CurrOrg{i}"),
        ]
    return ranked.groupBy(F.col("JF_JH").alias("JH_PK")).agg(*aggs)


def _ranked_with_names(named: DataFrame) -> DataFrame:
    """Deduplicated, ranked rates that keep the organisation name column."""
    r = named.select(
        "JF_JH", norm("JF_RX_NKRateCurrency").alias("currency"), "JF_PK", "JF_BaseRate", "JF_OH_Org", "_org_name"
    ).repartition("JF_JH")
    w = Window.partitionBy("JF_JH", "currency").orderBy(F.col("JF_PK").desc())
    r = r.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
    return rank_job_currencies(r)


def with_rate_labels(slots_df: DataFrame, home: str = "JPY", slots: int = SLOTS) -> DataFrame:
    """Adds BaseRate{i}Display = Curr_i + ' : <home> ' + the formatted rate;
    NULL when the slot's rate or currency is NULL."""
    cols = [
        F.concat(F.col(f"Curr{i}"), F.lit(f" : {home} "), format_amount(f"Rate{i}")).alias(f"BaseRate{i}Display")
        for i in range(1, slots + 1)
    ]
    return slots_df.select("*", *cols)


def rate_labels(slots_df: DataFrame, home: str = "JPY", slots: int = SLOTS) -> DataFrame:
    """Per job: the six rate labels."""
    return with_rate_labels(slots_df, home, slots).select("JH_PK", *[f"BaseRate{i}Display" for i in range(1, slots + 1)])
