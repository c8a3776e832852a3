"""Delivering reports to storage.

* write_ledger_exports: the payables and receivables exports in one Parquet
  folder partitioned by ledger and invoice year, replaced on every run.
* run_reports: the four reports, each written to its own folder completely or
  not at all (written to a staging folder, then moved into place); a new run
  after a stop keeps finished reports and writes the rest.
* current line table and line validation with a quarantine folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.operators.versions import current_lines
from cargoledger.plans import charge_sheet, ledger_export, shipment_header
from cargoledger.sources import storage
from cargoledger.sources.tables import Tables

EXPORT_COLUMNS = [
    "ledger", "invoice_year", "InvoiceDate", "InvoiceNum", "CostCurr", "ChargeDesc", "LocalTaxAmount", "LineTotal",
    "TaxCode", "ChargeCode", "JobNum", "Sales", "ChargeMappedCode", "ChargeMappedCodeError", "LocalAmount",
    "BaseRate", "CleanCustomsRegNo", "InvoiceTerms", "TodaysRate", "MappedTaxCode",
]


class IncompleteWrite(RuntimeError):
    """A written folder does not read back the rows that were written."""


def ledger_exports(t: Tables, **scope) -> DataFrame:
    """AP and AR export rows with their ledger and invoice year (AP rows have a
    NULL ChargeMappedCodeError)."""
    ap = ledger_export.ap_invoice_lines(t, sort=False, **scope).withColumn("ChargeMappedCodeError", F.lit(None).cast("string"))
    ar = ledger_export.ar_invoice_lines(t, sort=False, **scope)
    both = ap.withColumn("ledger", F.lit("AP")).unionByName(ar.withColumn("ledger", F.lit("AR")))
    return both.withColumn("invoice_year", F.year("InvoiceDate")).select(*EXPORT_COLUMNS)


def write_ledger_exports(t: Tables, path: str, **scope) -> DataFrame:
    """Replace `path` with the exports partitioned by ledger and invoice year,
    check the row count read back, and return the folder's content."""
    rows = ledger_exports(t, **scope)
    rows.write.mode("overwrite").partitionBy("ledger", "invoice_year").parquet(path)
    back = t.spark.read.schema(rows.schema).parquet(path).select(*EXPORT_COLUMNS)
    written, read = rows.count(), back.count()
    if written != read:
        raise IncompleteWrite(f"{path}: wrote {written} rows, read back {read}")
    return back


def run_write_report(spark: SparkSession, location: str) -> DataFrame:
    """Write both exports (default scope) into a new shared folder and read it back."""
    return write_ledger_exports(Tables(spark, location), storage.work_dir(spark, "ledger_exports"))


REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "ap_invoice_lines": lambda t, **kw: ledger_export.ap_invoice_lines(t, sort=False, **kw),
    "ar_invoice_lines": lambda t, **kw: ledger_export.ar_invoice_lines(t, sort=False, **kw),
    "shipment_charge_sheet": lambda t, **kw: charge_sheet.shipment_charge_sheet(t, **kw),
    "shipment_header": lambda t, **kw: shipment_header.shipment_header(t, **kw),
}


def run_reports(t: Tables, output: str, params: dict[str, dict] | None = None) -> DataFrame:
    """Write each report to `output/<report>`; a report already complete there
    (marked by its _SUCCESS file) is left untouched. A folder of that name that
    is no complete report is somebody else's and stops the run. Returns
    (report, row_count) read from the folders."""
    spark = t.spark
    params = params or {}
    for name, build in REPORTS.items():
        final = f"{output.rstrip('/')}/{name}"
        if storage.exists(spark, f"{final}/_SUCCESS"):
            continue
        if storage.exists(spark, final):
            raise FileExistsError(f"{final} exists and holds no complete report")
        staging = f"{output.rstrip('/')}/_staging/{name}-{uuid.uuid4().hex}"
        build(t, **params.get(name, {})).write.mode("overwrite").parquet(staging)
        if not storage.rename(spark, staging, final):
            raise IncompleteWrite(f"could not move {staging} to {final}")
    counts = [
        spark.read.parquet(f"{output.rstrip('/')}/{name}").select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count"))
        .groupBy("report").agg(F.sum("row_count").cast("bigint").alias("row_count"))
        for name in REPORTS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_run_reports(spark: SparkSession, location: str) -> DataFrame:
    """All four reports with default parameters into a new shared folder."""
    return run_reports(Tables(spark, location), storage.work_dir(spark, "reports"))


# -- ledger lines ----------------------------------------------------------------
def write_current_lines(t: Tables, path: str) -> DataFrame:
    """Write the merged line table (one row per AL_PK with its version count),
    clustered by AL_PK as the merge leaves it, and return it read back."""
    merged = current_lines(t.line_versions, with_version_count=True)
    merged.sortWithinPartitions("AL_PK").write.mode("overwrite").parquet(path)
    return t.spark.read.parquet(path)


def run_current_invoice_lines(spark: SparkSession, location: str) -> DataFrame:
    """Merge line versions into a new shared folder keyed by line id and read it back."""
    return write_current_lines(Tables(spark, location), storage.work_dir(spark, "current_lines"))


def line_checks(t: Tables) -> DataFrame:
    """One row per (current line, failed rule)."""
    x = t.lines
    heads = t.headers.select(F.col("AH_PK").alias("_ah")).distinct()
    tax = t.small(t.tax_codes.select(F.col("AT_PK").alias("_at")))
    codes = t.small(t.charge_codes.select(F.col("AC_PK").alias("_ac")))
    x = x.join(heads, x["AL_AH"] == heads["_ah"], "left").join(tax, x["AL_AT"] == tax["_at"], "left")
    x = x.join(codes, x["AL_AC"] == codes["_ac"], "left")
    cur = F.col("AL_RX_NKTransactionCurrency")
    rules = [
        ("HEADER_MISSING", F.col("_ah").isNull()),
        ("TAX_MISSING", F.col("_at").isNull()),
        ("CHARGE_MISSING", F.col("_ac").isNull()),
        ("CURRENCY_NULL", cur.isNull()),
        ("CURRENCY_UNNORMAL", cur.isNotNull() & (cur != F.upper(F.trim(cur)))),
        ("AMOUNT_NULL", F.col("AL_OSAmount").isNull()),
    ]
    failed = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return x.select("AL_PK", F.explode(F.filter(failed, lambda r: r.isNotNull())).alias("rule"))


def validate_invoice_lines(t: Tables, quarantine: str) -> DataFrame:
    """Write failing (line, rule) rows to the quarantine folder and return them."""
    found = line_checks(t)
    found.write.mode("overwrite").partitionBy("rule").parquet(quarantine)
    return t.spark.read.schema(found.schema).parquet(quarantine).select("AL_PK", "rule")


def run_validate_invoice_lines(spark: SparkSession, location: str) -> DataFrame:
    """Check current lines and write failing (line, rule) rows to a new quarantine folder."""
    return validate_invoice_lines(Tables(spark, location), storage.work_dir(spark, "line_quarantine"))

