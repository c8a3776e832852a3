"""Ledger export edge cases on hand-built tables."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from cargoledger.plans import ledger_export
from cargoledger.sources.tables import Tables
from tables import ref, table

D = Decimal
T = datetime(2023, 3, 1)


def _tables(spark):
    headers = [
        {"AH_PK": 1, "AH_JH": 10, "AH_OH": 5, "AH_GC": 2, "AH_TransactionNum": "AP1", "AH_Ledger": "ap ", "AH_TransactionType": "CRD",
         "AH_InvoiceTerm": "INV", "AH_InvoiceTermDays": None, "AH_InvoiceDate": T, "AH_PostDate": T},
        {"AH_PK": 2, "AH_JH": 10, "AH_OH": 99, "AH_GC": 2, "AH_TransactionNum": "AP2", "AH_Ledger": "AP", "AH_TransactionType": "INV",
         "AH_InvoiceTerm": "COD", "AH_InvoiceDate": T, "AH_PostDate": T},
        {"AH_PK": 3, "AH_JH": None, "AH_GC": 2, "AH_Ledger": "AP", "AH_InvoiceDate": T, "AH_PostDate": T},
        {"AH_PK": 4, "AH_JH": 10, "AH_GC": 2, "AH_Ledger": "AR", "AH_TransactionType": "INV", "AH_InvoiceDate": T, "AH_PostDate": T},
    ]
    lines = [
        {"AL_PK": 100, "AL_AH": 1, "AL_AT": 7, "AL_AC": 8, "AL_RX_NKTransactionCurrency": "USD", "AL_GSTVAT": D("-3"),
         "AL_OSAmount": D("-100"), "AL_LineAmount": D("-90"), "AL_SystemLastEditTimeUtc": T},
        {"AL_PK": 101, "AL_AH": 1, "AL_AT": None, "AL_AC": None, "AL_RX_NKTransactionCurrency": "EUR",
         "AL_OSAmount": D("50"), "AL_LineAmount": D("70"), "AL_SystemLastEditTimeUtc": T},
        {"AL_PK": 102, "AL_AH": 4, "AL_RX_NKTransactionCurrency": "USD", "AL_OSAmount": D("-100"), "AL_LineAmount": D("-60"),
         "AL_SystemLastEditTimeUtc": T},
    ]
    rates = [
        {"JF_PK": 2, "JF_JH": 10, "JF_RX_NKRateCurrency": "USD", "JF_BaseRate": D("8")},
        {"JF_PK": 1, "JF_JH": 10, "JF_RX_NKRateCurrency": "USD", "JF_BaseRate": D("4")},
        {"JF_PK": 3, "JF_JH": 10, "JF_RX_NKRateCurrency": "EUR", "JF_BaseRate": D("0")},
    ]
    frames = {
        "acc_transaction_header": table(spark, "acc_transaction_header", headers),
        "acc_transaction_lines": table(spark, "acc_transaction_lines", lines),
        "job_header": table(spark, "job_header", [{"JH_PK": 10, "JH_JobNum": "J10"}]),
        "job_ex_rate": table(spark, "job_ex_rate", rates),
        "org_header": table(spark, "org_header", [{"OH_PK": 5, "addresses": [], "cus_codes": [
            {"OK_PK": 2, "OK_CodeType": "lsc ", "OK_CustomsRegNo": "300-A|400-B"}]}]),
        "ref_exchange_rate": table(spark, "ref_exchange_rate", []),
        "ref_code": table(spark, "ref_code", [ref("TAX", AT_PK=7, AT_Code="SVC"), ref("CHARGE", AC_PK=8, AC_Code="FRT1"),
                                              ref("CHARGEMAP", Prefix="FRT%", AP_Code="A1", AR_Code="R1")]),
    }
    return Tables(spark, "unused", overrides=frames)


def test_payables_edge_cases(spark):
    t = _tables(spark)
    rows = {(r.InvoiceNum, r.CostCurr): r for r in ledger_export.ap_invoice_lines(t, company=2, from_date=None, to_date=None).collect()}
    assert set(rows) == {("AP1", "USD"), ("AP1", "EUR"), ("AP2", None)}
    usd = rows[("AP1", "USD")]
    assert (usd.LineTotal, usd.LocalAmount, usd.LocalTaxAmount, usd.BaseRate) == (D("100.0000"), D("22.5000"), D("-3.0000"), D("4.000000000"))
    assert (usd.MappedTaxCode, usd.ChargeMappedCode, usd.CleanCustomsRegNo, usd.InvoiceTerms) == ("PS-8", "A1", "400-B", " DAYS")
    eur = rows[("AP1", "EUR")]
    assert (eur.LocalAmount, eur.BaseRate, eur.ChargeMappedCode, eur.TodaysRate) == (D("70.0000"), D("0E-9"), "ERROR", None)
    lineless = rows[("AP2", None)]
    assert (lineless.LineTotal, lineless.BaseRate, lineless.ChargeMappedCode, lineless.InvoiceTerms) == (None, D("1.000000000"), "ERROR", "CASH")
    assert lineless.CleanCustomsRegNo is None


def test_scope_parameters(spark):
    t = _tables(spark)
    assert ledger_export.ap_invoice_lines(t, company=None, from_date=None, to_date=None).count() == 0
    assert ledger_export.ap_invoice_lines(t, company=2, from_date=None, to_date=None, organisation=99).count() == 0
    assert ledger_export.ap_invoice_lines(t, company=2, from_date=None, to_date=None, organisation=5).count() == 2
    ar = ledger_export.ar_invoice_lines(t, company=2, from_date=None, to_date=None).collect()
    assert [(r.LineTotal, r.LocalAmount, r.ChargeMappedCodeError) for r in ar] == [(D("-100.0000"), D("-15.0000"), "ERROR")]
