"""Finance and logistics analyses over the ledger and operations tables.

Every analysis is a grouped aggregation (partial aggregation before the
shuffle, so hot organisations, charge codes or carriers are combined
map-side) over the same cleaned inputs the reports use: current ledger lines,
charges without repeat rows, and side tables reduced per key.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoledger.functions.money import convert_to_home, todays_rate
from cargoledger.functions.text import norm
from cargoledger.operators import logistics, lookups
from cargoledger.operators.lookups import charge_map_by_pattern
from cargoledger.sources.tables import Tables

SUM_TYPE = "decimal(29,4)"
QTY_SUM_TYPE = "decimal(22,3)"
LEDGER_HOME = "MYR"
LATE_AFTER_DAYS = 30
DEFAULT_AS_OF = date(2024, 12, 31)
TOP_DEBTORS = 10


def _sum0(c: str) -> F.Column:
    """Sum skipping NULLs; an empty or all-NULL sum gives 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE)


def _month(c: str) -> F.Column:
    """First day of the month, as a date (NULL stays NULL)."""
    return F.trunc(F.to_date(F.col(c)), "month")


def _margin(df: DataFrame) -> DataFrame:
    return df.withColumn("margin", (F.col("local_sell") - F.col("local_cost")).cast("decimal(30,4)"))


# -- job profitability -----------------------------------------------------------
def job_profit_summary(t: Tables) -> DataFrame:
    """Per job with charges: charge count, local sell, local cost and margin.
    Amounts are each charge's company currency, summed as they are."""
    c = t.charges.select("JR_PK", "JR_JH", "JR_LocalSellAmt", "JR_LocalCostAmt")
    per_job = c.groupBy("JR_JH").agg(
        F.count("JR_PK").alias("charge_count"),
        _sum0("JR_LocalSellAmt").alias("local_sell"),
        _sum0("JR_LocalCostAmt").alias("local_cost"),
    )
    j = t.jobs.select("JH_PK", "JH_JobNum")
    out = j.join(per_job, j["JH_PK"] == per_job["JR_JH"], "inner")
    return _margin(out).select("JH_PK", "JH_JobNum", "charge_count", "local_sell", "local_cost", "margin")


def monthly_company_margin(t: Tables) -> DataFrame:
    """Per charge company and month of shipment departure: charges, sell, cost, margin."""
    c = t.charges.select("JR_PK", "JR_JH", "JR_GC", "JR_LocalSellAmt", "JR_LocalCostAmt")
    j = t.jobs.select("JH_PK", "JH_ParentID")
    s = t.shipments.select("JS_PK", "JS_E_DEP")
    x = c.join(j, c["JR_JH"] == j["JH_PK"], "inner").join(s, F.col("JH_ParentID") == F.col("JS_PK"), "inner")
    out = x.groupBy("JR_GC", _month("JS_E_DEP").alias("month")).agg(
        F.count("JR_PK").alias("charge_count"),
        _sum0("JR_LocalSellAmt").alias("local_sell"),
        _sum0("JR_LocalCostAmt").alias("local_cost"),
    )
    return _margin(out)


def top_debtors_by_sell(t: Tables, n: int = TOP_DEBTORS) -> DataFrame:
    """The n debtors with the largest total local sell (ties by lower key)."""
    per_debtor = (
        t.charges.where(F.col("JR_OH_SellAccount").isNotNull())
        .groupBy(F.col("JR_OH_SellAccount").alias("OH_PK"))
        .agg(_sum0("JR_LocalSellAmt").alias("total_sell"))
    )
    top = per_debtor.orderBy(F.col("total_sell").desc(), F.col("OH_PK").asc()).limit(n)
    o = t.orgs.select(F.col("OH_PK").alias("_oh"), "OH_Code")
    top = top.join(o, top["OH_PK"] == o["_oh"], "left").drop("_oh")
    # Numbering the at most n winners needs no partitioning.
    rank = F.row_number().over(Window.orderBy(F.col("total_sell").desc(), F.col("OH_PK").asc()))
    return top.select(rank.cast("int").alias("rank"), "OH_PK", "OH_Code", "total_sell")


# -- ledger --------------------------------------------------------------------------
def current_lines_of_documents(t: Tables) -> DataFrame:
    """Current lines joined to their (existing) document."""
    h = t.headers.select("AH_PK", "AH_JH", "AH_GC", "AH_Ledger", "AH_TransactionType", "AH_PostDate", "AH_InvoiceDate")
    lines = t.lines_of("AL_PK", "AL_AH", "AL_RX_NKTransactionCurrency", "AL_OSAmount")
    return lines.join(h, F.col("AL_AH") == F.col("AH_PK"), "inner")


def currency_exposure_monthly(t: Tables) -> DataFrame:
    """Per company, ledger, post month and currency: line count and OS total."""
    x = current_lines_of_documents(t)
    return x.groupBy(
        "AH_GC",
        norm("AH_Ledger").alias("ledger"),
        _month("AH_PostDate").alias("month"),
        norm("AL_RX_NKTransactionCurrency").alias("currency"),
    ).agg(F.count("AL_PK").alias("line_count"), _sum0("AL_OSAmount").alias("os_total"))


def missing_rate_lines(t: Tables, home: str = LEDGER_HOME) -> DataFrame:
    """Foreign-currency current lines with no valid reference BUY rate at posting,
    counted per currency and post month."""
    x = current_lines_of_documents(t).where(
        F.col("AL_RX_NKTransactionCurrency").isNotNull() & (norm("AL_RX_NKTransactionCurrency") != home)
    )
    x = lookups.rate_validity_lookup(
        x, t.reference_rates, "AL_RX_NKTransactionCurrency", "AH_PostDate", ["AL_PK"],
        broadcast_rates=t.reference_is_small(),
    )
    x = x.where(todays_rate("AL_RX_NKTransactionCurrency", "RE_SellRate", home).isNull())
    return x.groupBy(norm("AL_RX_NKTransactionCurrency").alias("currency"), _month("AH_PostDate").alias("month")).agg(
        F.count("AL_PK").alias("line_count")
    )


def rate_drift_monthly(t: Tables, home: str = LEDGER_HOME) -> DataFrame:
    """Per foreign currency and post month: how far the job exchange rates used
    on current lines drift from the reference BUY rate valid at posting.
    Lines count when both rates are present and non-zero; drift is
    |job rate - reference rate| / reference rate."""
    cur = "AL_RX_NKTransactionCurrency"
    x = current_lines_of_documents(t).where(F.col(cur).isNotNull() & (norm(cur) != home))
    x = lookups.job_rate_lookup(x, t.job_rates, "AH_JH", cur)
    x = lookups.rate_validity_lookup(x, t.reference_rates, cur, "AH_PostDate", ["AL_PK"], broadcast_rates=t.reference_is_small())
    x = x.where(
        F.col("JF_BaseRate").isNotNull() & (F.col("JF_BaseRate") != 0) & F.col("RE_SellRate").isNotNull() & (F.col("RE_SellRate") != 0)
    )
    drift = F.abs(F.col("JF_BaseRate").cast("double") - F.col("RE_SellRate").cast("double")) / F.col("RE_SellRate").cast("double")
    return x.groupBy(norm(cur).alias("currency"), _month("AH_PostDate").alias("month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.avg(drift).alias("avg_drift"),
        F.max(drift).alias("max_drift"),
    )


def late_postings(t: Tables, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per company and ledger: documents, documents posted more than `after_days`
    days after invoicing, and the longest delay in whole days."""
    h = t.headers.where(F.col("AH_InvoiceDate").isNotNull() & F.col("AH_PostDate").isNotNull())
    delay = F.expr("timestampdiff(SECOND, AH_InvoiceDate, AH_PostDate) div 86400").cast("int")
    h = h.select("AH_GC", norm("AH_Ledger").alias("ledger"), delay.alias("_delay"))
    return h.groupBy("AH_GC", "ledger").agg(
        F.count(F.lit(1)).alias("document_count"),
        F.count(F.when(F.col("_delay") > after_days, 1)).alias("late_count"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def duplicate_invoice_numbers(t: Tables) -> DataFrame:
    """Document numbers (upper-cased, trimmed) used by two or more documents."""
    h = t.headers.where(F.col("AH_TransactionNum").isNotNull())
    g = h.groupBy(F.upper(F.trim("AH_TransactionNum")).alias("TransactionNum")).agg(
        F.count("AH_PK").alias("document_count"), F.min("AH_PK").alias("min_AH_PK"), F.max("AH_PK").alias("max_AH_PK")
    )
    return g.where(F.col("document_count") >= 2)


def receivables_due_buckets(t: Tables, as_of: date | str = DEFAULT_AS_OF, home: str = LEDGER_HOME) -> DataFrame:
    """Receivables invoices per company aged into due-date buckets as of a date,
    with their current lines converted to the home currency at the job rate."""
    if isinstance(as_of, str):
        as_of = date.fromisoformat(as_of)
    if isinstance(as_of, datetime):
        as_of = as_of.date()
    h = t.headers.where(
        (norm("AH_Ledger") == "AR")
        & (norm("AH_TransactionType") == "INV")
        & F.col("AH_InvoiceDate").isNotNull()
        & F.col("AH_GC").isNotNull()
    )
    cod = F.coalesce(norm("AH_InvoiceTerm") == "COD", F.lit(False))
    due = F.when(cod, F.col("AH_InvoiceDate")).otherwise(
        F.timestamp_add("DAY", F.coalesce(F.col("AH_InvoiceTermDays"), F.lit(0)), F.col("AH_InvoiceDate"))
    )
    overdue = F.datediff(F.lit(as_of), F.to_date(due))
    bucket = (
        F.when(overdue <= 0, "CURRENT").when(overdue <= 30, "1-30").when(overdue <= 60, "31-60")
        .when(overdue <= 90, "61-90").otherwise("90+")
    )
    docs = h.select("AH_PK", "AH_JH", "AH_GC", bucket.alias("bucket"))
    lines = t.lines_in(docs, "AL_PK", "AL_AH", "AL_RX_NKTransactionCurrency", "AL_LineAmount")
    x = lookups.with_lines(docs, lines)
    x = lookups.job_rate_lookup(x, t.job_rates, "AH_JH", "AL_RX_NKTransactionCurrency")
    x = x.withColumn("_local", convert_to_home("AL_LineAmount", "AL_RX_NKTransactionCurrency", "JF_BaseRate", home))
    per_doc = x.groupBy("AH_PK", "AH_GC", "bucket").agg(F.sum("_local").alias("_amount"))
    return per_doc.groupBy("AH_GC", "bucket").agg(
        F.count("AH_PK").alias("document_count"), _sum0("_amount").alias("amount")
    )


# -- charges against the ledger --------------------------------------------------
def _sides(charges: DataFrame) -> DataFrame:
    """One row per charge side: side, OS amount, currency and posted line id
    (one pass over the charges: each row yields its two sides)."""
    sides = F.array(
        F.struct(
            F.lit("COST").alias("side"), F.col("JR_OSCostAmt").alias("os_amount"),
            F.col("JR_RX_NKCostCurrency").alias("currency"), F.col("JR_AL_APLine").alias("line"),
        ),
        F.struct(
            F.lit("SELL").alias("side"), F.col("JR_OSSellAmt").alias("os_amount"),
            F.col("JR_RX_NKSellCurrency").alias("currency"), F.col("JR_AL_ARLine").alias("line"),
        ),
    )
    return charges.select("JR_PK", F.explode(sides).alias("s")).select("JR_PK", "s.*")


def unposted_charges(t: Tables) -> DataFrame:
    """Charge sides with a non-zero amount and no posted ledger line."""
    s = _sides(t.charges).where(F.col("os_amount").isNotNull() & (F.col("os_amount") != 0))
    known = t.line_versions.select(F.col("AL_PK").alias("line")).distinct()
    # Sides that name no line are unposted without a look, and would all meet in one partition.
    named = s.where("line IS NOT NULL").join(known, "line", "left_anti")
    return named.select("JR_PK", "side", "os_amount").union(s.where("line IS NULL").select("JR_PK", "side", "os_amount"))


def charge_posting_reconciliation(t: Tables) -> DataFrame:
    """Posted charge sides whose current ledger line differs in absolute amount
    or in currency (NULL differs from a value; two NULLs agree)."""
    s = _sides(t.charges).where(F.col("line").isNotNull())
    lines = t.lines_of("AL_PK", "AL_OSAmount", "AL_RX_NKTransactionCurrency")
    x = s.join(lines, s["line"] == lines["AL_PK"], "inner")
    amount_differs = ~F.abs("AL_OSAmount").eqNullSafe(F.abs("os_amount"))
    currency_differs = ~norm("AL_RX_NKTransactionCurrency").eqNullSafe(norm("currency"))
    x = x.where(amount_differs | currency_differs)
    return x.select(
        "JR_PK",
        "side",
        "AL_PK",
        F.col("os_amount").alias("charge_amount"),
        F.col("AL_OSAmount").alias("line_amount"),
        (F.abs("AL_OSAmount") - F.abs("os_amount")).cast("decimal(20,4)").alias("difference"),
    )


def unmapped_charge_usage(t: Tables) -> DataFrame:
    """Charge codes without an AP account mapping that current lines use:
    line count and total absolute OS amount."""
    mapped = charge_map_by_pattern(t.charge_codes.select("AC_PK", "AC_Code", "AC_ChargeGroup"), t.charge_map)
    unmapped = t.small(mapped.where(F.col("AP_Code").isNull()).select("AC_PK", "AC_Code"))
    usage = t.lines_of("AL_PK", "AL_AC", "AL_OSAmount").where(F.col("AL_AC").isNotNull()).groupBy("AL_AC").agg(
        F.count("AL_PK").alias("line_count"),
        F.coalesce(F.sum(F.abs("AL_OSAmount")), F.lit(0)).cast(SUM_TYPE).alias("total_abs_amount"),
    )
    return unmapped.join(usage, unmapped["AC_PK"] == usage["AL_AC"], "inner").select(
        "AC_PK", "AC_Code", "line_count", "total_abs_amount"
    )


# -- logistics -------------------------------------------------------------------------
def carrier_teu_by_month(t: Tables) -> DataFrame:
    """Per carrier (of the shipment's consol) and departure month: shipments and full-load TEU."""
    s = t.shipments.select("JS_PK", _month("JS_E_DEP").alias("month"), logistics.container_columns()["TEUSum"].alias("_teu"))
    carrier = lookups.agent_codes(t.consols, t.orgs, {"CarrierCode": lookups.AGENT_ROLES["CarrierCode"]})
    x = lookups.single_consol(s, t.links, t.consols).where(F.col("JK_PK").isNotNull()).join(carrier, "JK_PK", "left")
    return x.groupBy("CarrierCode", "month").agg(
        F.count("JS_PK").alias("shipment_count"),
        F.coalesce(F.sum("_teu"), F.lit(0)).cast(QTY_SUM_TYPE).alias("teu"),
    )


def trade_lane_volume(t: Tables) -> DataFrame:
    """Per origin and destination country: shipments, weight in KG and full-load TEU."""
    s = t.shipments.select(
        "JS_PK", "JS_RL_NKOrigin", "JS_RL_NKDestination", "JS_ActualWeight", "JS_UnitOfWeight",
        logistics.container_columns()["TEUSum"].alias("_teu"),
    )
    s = logistics.convert_quantity(s, t.unit_factors, "JS_ActualWeight", "JS_UnitOfWeight", "KG", "_kg", t.reference_is_small())
    return s.groupBy(
        F.left(norm("JS_RL_NKOrigin"), F.lit(2)).alias("origin_country"),
        F.left(norm("JS_RL_NKDestination"), F.lit(2)).alias("destination_country"),
    ).agg(
        F.count("JS_PK").alias("shipment_count"),
        F.coalesce(F.sum("_kg"), F.lit(0)).cast(QTY_SUM_TYPE).alias("weight_kg"),
        F.coalesce(F.sum("_teu"), F.lit(0)).cast(QTY_SUM_TYPE).alias("teu"),
    )


# -- jobs over a folder of tables ---------------------------------------------------------
def run_job_profit_summary(spark: SparkSession, location: str) -> DataFrame:
    """Charges, local sell, local cost and margin per job."""
    return job_profit_summary(Tables(spark, location))


def run_monthly_company_margin(spark: SparkSession, location: str) -> DataFrame:
    """Charges, sell, cost and margin per company and departure month."""
    return monthly_company_margin(Tables(spark, location))


def run_top_debtors_by_sell(spark: SparkSession, location: str) -> DataFrame:
    """The ten debtors with the largest local sell."""
    return top_debtors_by_sell(Tables(spark, location))


def run_currency_exposure_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Current lines and OS totals per company, ledger, post month and currency."""
    return currency_exposure_monthly(Tables(spark, location))


def run_missing_rate_lines(spark: SparkSession, location: str) -> DataFrame:
    """Foreign-currency current lines without a valid reference rate, per currency and month."""
    return missing_rate_lines(Tables(spark, location))


def run_rate_drift_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Drift of job exchange rates from reference rates per currency and post month."""
    return rate_drift_monthly(Tables(spark, location))


def run_late_postings(spark: SparkSession, location: str) -> DataFrame:
    """Documents, late documents and longest delay per company and ledger."""
    return late_postings(Tables(spark, location))


def run_duplicate_invoice_numbers(spark: SparkSession, location: str) -> DataFrame:
    """Document numbers used by more than one document."""
    return duplicate_invoice_numbers(Tables(spark, location))


def run_receivables_due_buckets(spark: SparkSession, location: str) -> DataFrame:
    """Receivables invoices aged into due buckets as of 2024-12-31, in MYR."""
    return receivables_due_buckets(Tables(spark, location))


def run_unposted_charges(spark: SparkSession, location: str) -> DataFrame:
    """Charge sides with an amount and no posted ledger line."""
    return unposted_charges(Tables(spark, location))


def run_charge_posting_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Posted charge sides that differ from their current ledger line."""
    return charge_posting_reconciliation(Tables(spark, location))


def run_unmapped_charge_usage(spark: SparkSession, location: str) -> DataFrame:
    """Use of charge codes that have no AP account mapping."""
    return unmapped_charge_usage(Tables(spark, location))


def run_carrier_teu_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Shipments and full-load TEU per carrier and departure month."""
    return carrier_teu_by_month(Tables(spark, location))


def run_trade_lane_volume(spark: SparkSession, location: str) -> DataFrame:
    """Shipments, weight and full-load TEU per country pair."""
    return trade_lane_volume(Tables(spark, location))
