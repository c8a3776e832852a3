"""Invoices for other systems: tax returns and complete electronic documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.functions.codes import AP_TAX_CODES, AR_TAX_CODES, map_tax_code
from cargoledger.functions.money import convert_to_home
from cargoledger.functions.text import norm
from cargoledger.operators.lookups import job_rate_lookup, with_lines
from cargoledger.sources import storage
from cargoledger.sources.tables import Tables

HOME = "MYR"
SUM_TYPE = "decimal(29,4)"


def _total(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE)


def _amounts(t: Tables, rows: DataFrame) -> DataFrame:
    """Ledger lines with LocalAmount, their amount in the home currency."""
    rated = job_rate_lookup(rows, t.job_rates, "AH_JH", "AL_RX_NKTransactionCurrency")
    return rated.withColumn("LocalAmount", convert_to_home("AL_LineAmount", "AL_RX_NKTransactionCurrency", "JF_BaseRate", HOME))


def _tax_codes(t: Tables) -> DataFrame:
    """Each tax key's smallest code."""
    codes = t.code_rows("TAX", "tax").groupBy("AT_PK").agg(F.min(norm("AT_Code")).alias("AT_Code"))
    return t.small(codes.withColumnRenamed("AT_PK", "AL_AT"))


def service_tax_return(t: Tables) -> DataFrame:
    """Per company, ledger, invoice month and mapped tax code: lines, taxable amount and tax, with their signs."""
    ledger = norm("AH_Ledger")
    exported = (ledger == "AP") | ((ledger == "AR") & (norm("AH_TransactionType") == "INV"))
    documents = t.headers.where(exported & F.col("AH_GC").isNotNull()).select(
        F.col("AH_PK").alias("AL_AH"), "AH_JH", "AH_GC", ledger.alias("ledger"), F.trunc(F.to_date("AH_InvoiceDate"), "month").alias("month")
    )
    documents = documents.join(t.jobs.select(F.col("JH_PK").alias("AH_JH")), "AH_JH", "left_semi")
    lines = t.lines_of("AL_PK", "AL_AH", "AL_AT", "AL_RX_NKTransactionCurrency", "AL_GSTVAT", "AL_LineAmount")
    x = _amounts(t, lines.join(documents, "AL_AH")).join(_tax_codes(t), "AL_AT", "left")
    mapped = F.when(F.col("ledger") == "AP", map_tax_code("AT_Code", AP_TAX_CODES)).otherwise(map_tax_code("AT_Code", AR_TAX_CODES))
    return x.groupBy("AH_GC", "ledger", "month", mapped.alias("MappedTaxCode")).agg(
        F.count(F.lit(1)).alias("line_count"), _total("LocalAmount").alias("taxable_amount"), _total("AL_GSTVAT").alias("tax_amount")
    )


LINE_FIELDS = ["AL_PK", "ChargeDesc", "ChargeCode", "Currency", "LineTotal", "LocalAmount", "LocalTaxAmount", "MappedTaxCode"]


def invoice_documents(t: Tables) -> DataFrame:
    """One row per receivables invoice with its lines, tax breakdown, totals and what it lacks.

    Lines are added up per tax code first, then gathered per document.
    """
    invoices = t.headers.where((norm("AH_Ledger") == "AR") & (norm("AH_TransactionType") == "INV"))
    heads = invoices.select("AH_PK", "AH_JH", "AH_OH", F.col("AH_TransactionNum").alias("InvoiceNum"), F.col("AH_InvoiceDate").alias("InvoiceDate"))
    lines = t.lines_of("AL_PK", "AL_AH", "AL_AT", "AL_AC", "AL_RX_NKTransactionCurrency", "AL_Desc", "AL_GSTVAT", "AL_OSAmount", "AL_LineAmount")
    codes = t.code_rows("CHARGE", "charge").groupBy(F.col("AC_PK").alias("AL_AC")).agg(F.min(norm("AC_Code")).alias("ChargeCode"))
    x = _amounts(t, lines.join(heads.select("AH_PK", "AH_JH"), F.col("AL_AH") == F.col("AH_PK")))
    x = x.join(t.small(codes), "AL_AC", "left").join(_tax_codes(t), "AL_AT", "left").select(
        "AH_PK", "AL_PK", F.col("AL_Desc").alias("ChargeDesc"), "ChargeCode", norm("AL_RX_NKTransactionCurrency").alias("Currency"),
        F.col("AL_OSAmount").alias("LineTotal"), "LocalAmount", F.col("AL_GSTVAT").alias("LocalTaxAmount"), map_tax_code("AT_Code", AR_TAX_CODES).alias("MappedTaxCode"),
    )
    per_tax = x.groupBy("AH_PK", "MappedTaxCode").agg(
        _total("LocalAmount").alias("taxable_amount"), _total("LocalTaxAmount").alias("tax_amount"), F.collect_list(F.struct(*LINE_FIELDS)).alias("lines")
    )
    per_document = per_tax.groupBy("AH_PK").agg(
        F.sort_array(F.flatten(F.collect_list("lines"))).alias("lines"),
        F.sort_array(F.collect_list(F.struct("MappedTaxCode", "taxable_amount", "tax_amount"))).alias("taxes"),
        _total("taxable_amount").alias("total_amount"), _total("tax_amount").alias("total_tax"),
    )
    debtors = t.orgs.select(F.col("OH_PK").alias("AH_OH"), F.col("OH_Code").alias("DebtorCode"), F.col("OH_FullName").alias("DebtorName"))
    x = heads.join(debtors, "AH_OH", "left").join(per_document, "AH_PK", "left")
    kinds = {f.name: f.dataType for f in per_document.schema}
    x = x.withColumns({c: F.coalesce(c, F.array().cast(kinds[c])) for c in ("lines", "taxes")})
    x = x.withColumns({c: F.coalesce(c, F.lit(0)).cast(SUM_TYPE) for c in ("total_amount", "total_tax")})
    lacks = {
        "InvoiceNum": F.coalesce(F.trim("InvoiceNum"), F.lit("")) == "", "InvoiceDate": F.col("InvoiceDate").isNull(),
        "DebtorCode": F.coalesce(F.trim("DebtorCode"), F.lit("")) == "", "lines": F.size("lines") == 0,
    }
    missing = F.array_compact(F.array(*[F.when(absent, name) for name, absent in lacks.items()]))
    return x.select(
        "AH_PK", "InvoiceNum", "InvoiceDate", "DebtorCode", "DebtorName", "lines", "taxes", "total_amount", "total_tax", missing.alias("missing")
    )


def write_invoice_documents(t: Tables, folder: str) -> DataFrame:
    """Write complete documents to `folder`/complete and the others to `folder`/incomplete, and return both read back."""
    documents = invoice_documents(t)
    documents.withColumn("state", F.when(F.size("missing") == 0, "complete").otherwise("incomplete")).write.partitionBy("state").parquet(folder)
    return t.spark.read.schema(documents.schema).parquet(folder).select(*documents.columns)


def run_service_tax_return(spark: SparkSession, location: str) -> DataFrame:
    """Taxable amount and tax per company, ledger, invoice month and mapped tax code."""
    return service_tax_return(Tables(spark, location))


def run_invoice_documents(spark: SparkSession, location: str) -> DataFrame:
    """Write one nested document per receivables invoice into a new shared folder and read them back."""
    return write_invoice_documents(Tables(spark, location), storage.work_dir(spark, "invoice_documents"))
