"""Payables and receivables line exports of one company (home currency MYR).

One pipeline with two ledger profiles:

* payables (AP): every document type; line total and converted amount lose
  their sign (tax keeps it); charge codes map to accounts through stored LIKE
  patterns, 'ERROR' in the code column when unmapped; the registration kept is
  the LSC number containing '|400', cut after its first pipe.
* receivables (AR): invoices only; amounts keep their sign; charge codes map by
  exact match, with 'ERROR' in a column of its own; the registration kept is
  the LSC number containing '300', cut before its first pipe.

Plan shape: the scope filters reach the header scan; only line ids that touch a
document in scope are merged; headers join their job (inner) and current lines (left); the reference rate at posting is a
broadcast range lookup that keeps the partitioning; job rates are a top-1 per
(job, currency) joined on keys; code tables are broadcast behind a size check.
The final sort on job number is a range shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.functions.codes import TAX_CODE_MAPS, map_tax_code
from cargoledger.functions.money import base_rate, convert_to_home, todays_rate
from cargoledger.functions.text import after_first_pipe, before_first_pipe, payment_terms
from cargoledger.operators.filters import invoice_date_range, ledger_scope, optional_key_filter
from cargoledger.operators.lookups import (
    charge_map_by_pattern,
    charge_map_exact,
    job_invoice_lines,
    job_rate_lookup,
    rate_validity_lookup,
    registration_lookup,
)
from cargoledger.sources.tables import Tables

HOME_CURRENCY = "MYR"
# Default scope of the exports: the MYR company, invoices of 2022 and 2023.
DEFAULT_COMPANY = 2300000000002
DEFAULT_FROM = datetime(2022, 1, 1)
DEFAULT_TO = datetime(2023, 12, 31)

AP_COLUMNS = [
    "InvoiceDate", "InvoiceNum", "CostCurr", "ChargeDesc", "LocalTaxAmount", "LineTotal", "TaxCode",
    "ChargeCode", "JobNum", "Sales", "CleanCustomsRegNo", "ChargeMappedCode", "LocalAmount", "BaseRate",
    "InvoiceTerms", "TodaysRate", "MappedTaxCode",
]
AR_COLUMNS = [
    "InvoiceDate", "InvoiceNum", "CostCurr", "ChargeDesc", "LocalTaxAmount", "LineTotal", "TaxCode",
    "ChargeCode", "JobNum", "Sales", "ChargeMappedCodeError", "ChargeMappedCode", "LocalAmount", "BaseRate",
    "CleanCustomsRegNo", "InvoiceTerms", "TodaysRate", "MappedTaxCode",
]


def mapped_charge_codes(t: Tables, ledger: str) -> DataFrame:
    """Per charge-code row: AC_PK, AC_Code and the account code of the ledger
    (AP by LIKE pattern, AR by exact match); a small table."""
    codes = t.charge_codes
    if ledger == "AP":
        return charge_map_by_pattern(codes, t.charge_map).select("AC_PK", "AC_Code", F.col("AP_Code").alias("_account"))
    return charge_map_exact(codes, t.charge_map).select("AC_PK", "AC_Code", F.col("AR_Code").alias("_account"))


def ledger_lines(
    t: Tables,
    ledger: str,
    company=DEFAULT_COMPANY,
    from_date: datetime | str | None = DEFAULT_FROM,
    to_date: datetime | str | None = DEFAULT_TO,
    organisation=None,
    home: str = HOME_CURRENCY,
) -> DataFrame:
    """Scoped document lines of one ledger with every lookup attached (unprojected)."""
    doc_type = "INV" if ledger == "AR" else None
    h = ledger_scope(t.documents_of(company, ledger), company, ledger, doc_type)
    h = invoice_date_range(h, "AH_InvoiceDate", from_date, to_date)
    h = optional_key_filter(h, "AH_OH", organisation, t.orgs.select("OH_PK"), "OH_PK")
    h = h.select(
        "AH_PK", "AH_JH", "AH_OH", "AH_TransactionNum", "AH_InvoiceTerm", "AH_InvoiceTermDays",
        "AH_InvoiceDate", "AH_PostDate",
    )
    jobs = t.jobs.select("JH_PK", "JH_JobNum", "JH_GS_NKRepSales")
    lines = t.lines_in(
        h, "AL_PK", "AL_AH", "AL_AT", "AL_AC", "AL_RX_NKTransactionCurrency", "AL_Desc", "AL_GSTVAT", "AL_OSAmount", "AL_LineAmount"
    )
    # Few organisations have most documents: documents meet the registrations before their lines multiply them.
    reg = registration_lookup(t.org_registrations, ledger).select(F.col("OH_PK").alias("_reg_org"), "OK_CustomsRegNo")
    h = h.join(reg, h["AH_OH"] == reg["_reg_org"], "left").drop("_reg_org")
    bounded = t.reference_is_small()

    def reference_rate(matched: DataFrame) -> DataFrame:
        return rate_validity_lookup(
            matched, t.reference_rates, "AL_RX_NKTransactionCurrency", "AH_PostDate", ["AH_PK", "AL_PK"],
            broadcast_rates=bounded,
        )

    x = job_invoice_lines(jobs, h, lines, on_matched=reference_rate)
    x = job_rate_lookup(x, t.job_rates, "AH_JH", "AL_RX_NKTransactionCurrency")
    tax = t.small(t.tax_codes.select("AT_PK", "AT_Code"))
    x = x.join(tax, x["AL_AT"] == tax["AT_PK"], "left")
    charges = t.small(mapped_charge_codes(t, ledger))
    return x.join(charges, x["AL_AC"] == charges["AC_PK"], "left")


def _common(home: str) -> dict:
    return {
        "InvoiceDate": F.col("AH_InvoiceDate"),
        "InvoiceNum": F.col("AH_TransactionNum"),
        "CostCurr": F.col("AL_RX_NKTransactionCurrency"),
        "ChargeDesc": F.col("AL_Desc"),
        "LocalTaxAmount": F.col("AL_GSTVAT"),
        "TaxCode": F.col("AT_Code"),
        "ChargeCode": F.col("AC_Code"),
        "JobNum": F.col("JH_JobNum"),
        "Sales": F.col("JH_GS_NKRepSales"),
        "BaseRate": base_rate("AL_RX_NKTransactionCurrency", "JF_BaseRate", home),
        "InvoiceTerms": payment_terms("AH_InvoiceTerm", "AH_InvoiceTermDays"),
        "TodaysRate": todays_rate("AL_RX_NKTransactionCurrency", "RE_SellRate", home),
    }


def order_by_job(df: DataFrame) -> DataFrame:
    """Ascending binary order of JobNum, missing job numbers first."""
    return df.orderBy(F.col("JobNum").asc_nulls_first())


def ap_invoice_lines(
    t: Tables,
    company=DEFAULT_COMPANY,
    from_date=DEFAULT_FROM,
    to_date=DEFAULT_TO,
    organisation=None,
    home: str = HOME_CURRENCY,
    sort: bool = True,
) -> DataFrame:
    """Payables line export (17 columns), sorted by job number."""
    x = ledger_lines(t, "AP", company, from_date, to_date, organisation, home)
    local = convert_to_home("AL_LineAmount", "AL_RX_NKTransactionCurrency", "JF_BaseRate", home)
    cols = _common(home) | {
        "LineTotal": F.abs("AL_OSAmount"),
        "CleanCustomsRegNo": after_first_pipe("OK_CustomsRegNo"),
        "ChargeMappedCode": F.coalesce(F.col("_account"), F.lit("ERROR")),
        "LocalAmount": F.abs(local),
        "MappedTaxCode": map_tax_code("AT_Code", TAX_CODE_MAPS["AP"]),
    }
    out = x.select(*[cols[c].alias(c) for c in AP_COLUMNS])
    return order_by_job(out) if sort else out


def ar_invoice_lines(
    t: Tables,
    company=DEFAULT_COMPANY,
    from_date=DEFAULT_FROM,
    to_date=DEFAULT_TO,
    organisation=None,
    home: str = HOME_CURRENCY,
    sort: bool = True,
) -> DataFrame:
    """Receivables invoice line export (18 columns, ChargeCode once), sorted by job number."""
    x = ledger_lines(t, "AR", company, from_date, to_date, organisation, home)
    cols = _common(home) | {
        "LineTotal": F.col("AL_OSAmount"),
        "ChargeMappedCodeError": F.when(F.col("_account").isNull(), F.lit("ERROR")),
        "ChargeMappedCode": F.col("_account"),
        "LocalAmount": convert_to_home("AL_LineAmount", "AL_RX_NKTransactionCurrency", "JF_BaseRate", home),
        "CleanCustomsRegNo": before_first_pipe("OK_CustomsRegNo"),
        "MappedTaxCode": map_tax_code("AT_Code", TAX_CODE_MAPS["AR"]),
    }
    out = x.select(*[cols[c].alias(c) for c in AR_COLUMNS])
    return order_by_job(out) if sort else out


# -- jobs over a folder of tables ---------------------------------------------
def run_ap_invoice_lines(spark: SparkSession, location: str) -> DataFrame:
    """Payables export with the default scope."""
    return ap_invoice_lines(Tables(spark, location))


def run_ar_invoice_lines(spark: SparkSession, location: str) -> DataFrame:
    """Receivables export with the default scope."""
    return ar_invoice_lines(Tables(spark, location))


def run_order_by_job(spark: SparkSession, location: str) -> DataFrame:
    """The payables export in job-number order, three columns shown."""
    return ap_invoice_lines(Tables(spark, location)).select("JobNum", "InvoiceNum", "LineTotal")
