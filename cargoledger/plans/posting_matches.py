"""Unposted charges and the ledger: proposed matches and the time documents take."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoledger.functions.text import norm
from cargoledger.plans.finance import _sides, unposted_charges
from cargoledger.sources.tables import Tables

JOB_KEYS = ["job", "side", "currency"]


def _without(items: DataFrame, matched: DataFrame) -> DataFrame:
    """Items that no match has taken, stored so that rounds don't pile up."""
    taken = matched.select("side", F.lit(False).alias("is_line"), F.col("JR_PK").alias("id")).union(
        matched.select("side", F.lit(True), F.col("AL_PK"))
    )
    return items.join(taken, ["side", "is_line", "id"], "left_anti").checkpoint()


def _pair_up(items: DataFrame, keys: list[str], values: DataFrame) -> DataFrame:
    """Match the first charge with the first line by key, the second with the second and so on, of every
    row of `values` (keys, charge_value, line_value, and whether only the first may match)."""
    order = Window.partitionBy(*keys, "is_line", "value").orderBy("id")
    numbered = items.withColumn("n", F.row_number().over(order))
    charges = numbered.where(~F.col("is_line")).select(*keys, F.col("value").alias("charge_value"), "n", F.col("id").alias("JR_PK"))
    lines = numbered.where("is_line").select(*keys, F.col("value").alias("line_value"), "n", F.col("id").alias("AL_PK"))
    pairs = charges.join(values, [*keys, "charge_value"]).join(lines, [*keys, "line_value", "n"])
    return pairs.where("n = 1 OR NOT first_only").select("side", "JR_PK", "AL_PK")


def _nearest_values(items: DataFrame, keys: list[str]) -> DataFrame:
    """Charge and line amounts that are nearest to each other within a group.

    No amount is shared by charges and lines any more. Of two equally near
    amounts the one with the lowest key counts, and then only for one match.
    """
    values = items.groupBy(*keys, "value", "is_line").agg(F.min("id").alias("first"))
    other = {}
    for name, order in (("below", F.col("value")), ("above", F.col("value").desc())):
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        row = F.struct("value", "first")
        line, charge = (F.last(F.when(F.col("is_line") == of, row), ignorenulls=True).over(before) for of in (True, False))
        other[name] = F.when(F.col("is_line"), charge).otherwise(line)
    found = values.select("*", *[c.alias(n) for n, c in other.items()])
    below, above = F.col("value") - F.col("below.value"), F.col("above.value") - F.col("value")
    lower = F.col("above").isNull() | (below < above) | ((below == above) & (F.col("below.first") < F.col("above.first")))
    nearest = F.when(F.col("below").isNotNull() & lower, F.col("below.value")).otherwise(F.col("above.value"))
    found = found.select(*keys, "is_line", "value", nearest.alias("nearest"), F.coalesce(below == above, F.lit(False)).alias("tied"))
    charges = found.where(~F.col("is_line")).select(*keys, F.col("value").alias("charge_value"), F.col("nearest").alias("line_value"), "tied")
    lines = found.where("is_line").select(*keys, F.col("nearest").alias("charge_value"), F.col("value").alias("line_value"), F.col("tied").alias("_tied"))
    both = charges.join(lines, [*keys, "charge_value", "line_value"])
    return both.select(*keys, "charge_value", "line_value", (F.col("tied") | F.col("_tied")).alias("first_only"))


def closest_matches(items: DataFrame, keys: list[str]) -> list[DataFrame]:
    """Match charges and lines within groups by closest amount, each once.

    `items` has the keys, side, is_line, id and value (amount without sign). A
    pair that is the best for both its charge and its line is what a walk down
    the ranking of all pairs would take, so each round takes all such pairs at
    once, without listing the pairs of a group. Ties go to the lowest keys.
    """
    both = items.groupBy(*keys).agg(F.count_distinct("is_line").alias("_kinds")).where("_kinds = 2").select(*keys)
    items = items.join(both, keys).checkpoint()
    same = items.select(*keys, F.col("value").alias("charge_value"), F.col("value").alias("line_value"), F.lit(False).alias("first_only")).distinct()
    found = [_pair_up(items, keys, same).checkpoint()]
    while True:
        items = _without(items, found[-1])
        matched = _pair_up(items, keys, _nearest_values(items, keys)).checkpoint()
        if matched.isEmpty():
            return found
        found.append(matched)


def suggest_posting_matches(t: Tables) -> DataFrame:
    """For unposted charge sides, the unclaimed ledger line of the same job, ledger and currency they most likely
    belong to: lines of the same charge code first, then the closest amount."""
    charges = t.charges.select("JR_PK", "JR_JH", "JR_AC")
    detail = _sides(t.charges).select("JR_PK", "side", F.col("currency").alias("_currency"))
    open_sides = unposted_charges(t).join(detail, ["JR_PK", "side"]).join(charges, "JR_PK").select(
        F.col("JR_JH").alias("job"), "side", norm("_currency").alias("currency"), F.col("JR_AC").alias("code"),
        F.lit(False).alias("is_line"), F.col("JR_PK").alias("id"), F.col("os_amount").alias("amount"),
    )
    claimed = t.raw("job_charge").select(F.explode(F.array("JR_AL_APLine", "JR_AL_ARLine")).alias("AL_PK")).where("AL_PK IS NOT NULL")
    lines = t.lines_of("AL_PK", "AL_AH", "AL_AC", "AL_RX_NKTransactionCurrency", "AL_OSAmount").join(claimed.distinct(), "AL_PK", "left_anti")
    side = F.when(norm("AH_Ledger") == "AP", "COST").when(norm("AH_Ledger") == "AR", "SELL")
    documents = t.headers.select("AH_PK", F.col("AH_JH").alias("job"), side.alias("side"))
    free = lines.join(documents, F.col("AL_AH") == F.col("AH_PK")).select(
        "job", "side", norm("AL_RX_NKTransactionCurrency").alias("currency"), F.col("AL_AC").alias("code"),
        F.lit(True).alias("is_line"), F.col("AL_PK").alias("id"), F.col("AL_OSAmount").alias("amount"),
    )
    items = open_sides.unionByName(free).where("job IS NOT NULL AND side IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL")
    items = items.withColumn("value", F.abs("amount")).checkpoint()
    same_code = closest_matches(items.where("code IS NOT NULL"), [*JOB_KEYS, "code"])
    rest = items
    for found in same_code:
        rest = _without(rest, found)
    other_code = closest_matches(rest, JOB_KEYS)
    matches = [m.withColumn("same_charge_code", F.lit(same)) for same, found in ((True, same_code), (False, other_code)) for m in found]
    out = matches[0]
    for m in matches[1:]:
        out = out.unionByName(m)
    charge = items.where(~F.col("is_line")).select(F.col("id").alias("JR_PK"), "side", F.col("amount").alias("charge_amount"))
    line = items.where("is_line").select(F.col("id").alias("AL_PK"), F.col("amount").alias("line_amount"))
    apart = F.abs(F.abs("charge_amount") - F.abs("line_amount")).cast("decimal(20,4)")
    return out.join(charge, ["JR_PK", "side"]).join(line, "AL_PK").select(
        "JR_PK", "side", "AL_PK", "same_charge_code", "charge_amount", "line_amount", apart.alias("difference")
    )


def time_to_posting(t: Tables, as_of: date | str = date(2024, 12, 31)) -> DataFrame:
    """Per intake channel, the share of received documents still unposted after each number of days.

    A product-limit (Kaplan-Meier) estimate: documents that are open on `as_of`
    count as at risk for as long as they have been watched.
    """
    end = F.lit(date.fromisoformat(as_of) if isinstance(as_of, str) else as_of)
    receipts = t.raw("acc_document_intake").select("AI_AH", F.to_date("AI_ReceivedDate").alias("received"), "AI_PK", norm("AI_Channel").alias("channel"))
    receipts = receipts.where(F.col("received") <= end).groupBy("AI_AH").agg(F.min(F.struct("received", "AI_PK", "channel")).alias("r"))
    documents = receipts.join(t.headers.select("AH_PK", F.to_date("AH_PostDate").alias("posted")), F.col("AI_AH") == F.col("AH_PK"))
    is_posted = F.coalesce(F.col("posted") <= end, F.lit(False))
    days = F.greatest(F.datediff(F.when(is_posted, F.col("posted")).otherwise(end), F.col("r.received")), F.lit(0))
    per_day = documents.groupBy(F.col("r.channel").alias("channel"), days.alias("days")).agg(
        F.count(F.lit(1)).alias("_ended"), F.count_if(is_posted).alias("posted")
    )
    by_days = Window.partitionBy("channel").orderBy("days")
    at_risk = F.sum("_ended").over(Window.partitionBy("channel").orderBy(F.col("days").desc()))
    shares = per_day.withColumn("at_risk", at_risk).withColumn("open_share", F.product(1 - F.col("posted") / F.col("at_risk")).over(by_days))
    return shares.where("posted > 0").select("channel", "days", "at_risk", "posted", "open_share")


def run_suggest_posting_matches(spark: SparkSession, location: str) -> DataFrame:
    """The unclaimed ledger line that each unposted charge side most likely belongs to."""
    return suggest_posting_matches(Tables(spark, location))


def run_time_to_posting(spark: SparkSession, location: str) -> DataFrame:
    """Share of received documents still unposted after each number of days, per channel, as of 2024-12-31."""
    return time_to_posting(Tables(spark, location))
