"""Invoice documents on a small hand-built ledger."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

from cargoledger.operators.versions import EDIT_TIME
from cargoledger.plans.invoicing import write_invoice_documents
from cargoledger.sources.tables import Tables
from tables import ref, table


def test_documents_hold_lines_taxes_and_what_they_lack(spark, tmp_path):
    day, old = datetime(2024, 5, 2), datetime(2024, 5, 1)
    head = {"AH_JH": 1, "AH_Ledger": "ar", "AH_TransactionType": "INV "}
    line = {"AL_AH": 1, "AL_RX_NKTransactionCurrency": "usd ", EDIT_TIME: day}
    frames = {
        "acc_transaction_header": [
            {**head, "AH_PK": 1, "AH_OH": 5, "AH_TransactionNum": "N1", "AH_InvoiceDate": day}, {**head, "AH_PK": 2, "AH_OH": 6, "AH_TransactionNum": "  "},
            {**head, "AH_PK": 3, "AH_TransactionType": "CRD"},
        ],
        "acc_transaction_lines": [
            {**line, "AL_PK": 12, "AL_AT": 7, "AL_AC": 8, "AL_Desc": "b", "AL_OSAmount": D("4"), "AL_LineAmount": D("-10"), "AL_GSTVAT": D("1")},
            {**line, "AL_PK": 11, "AL_AT": 7, "AL_LineAmount": D("5"), "AL_RX_NKTransactionCurrency": "MYR"},
            {**line, "AL_PK": 10, "AL_AT": 99, "AL_GSTVAT": D("2")}, {**line, "AL_PK": 10, "AL_AH": 2, EDIT_TIME: old},
        ],
        "job_ex_rate": [{"JF_PK": 1, "JF_JH": 1, "JF_RX_NKRateCurrency": "USD", "JF_BaseRate": D("4")}],
        "org_header": [{"OH_PK": 5, "OH_Code": "ACE", "OH_FullName": "Ace ", "addresses": [], "cus_codes": []}],
        "ref_code": [ref("TAX", AT_PK=7, AT_Code="svc"), ref("TAX", AT_PK=7, AT_Code="ZZ"), ref("CHARGE", AC_PK=8, AC_Code="frt ")],
        "ref_exchange_rate": [],
    }
    t = Tables(spark, "unused", overrides={name: table(spark, name, rows) for name, rows in frames.items()})
    got = {r.AH_PK: r for r in write_invoice_documents(t, str(tmp_path / "out")).collect()}
    assert set(got) == {1, 2}
    assert [tuple(x) for x in got[1].lines] == [
        (10, None, None, "USD", None, None, D("2"), None), (11, None, None, "MYR", None, D("5"), None, "SV-8"),
        (12, "b", "FRT", "USD", D("4"), D("-2.5"), D("1"), "SV-8"),
    ]
    assert [tuple(x) for x in got[1].taxes] == [(None, D("0"), D("2")), ("SV-8", D("2.5"), D("1"))]
    assert (got[1].DebtorName, got[1].total_amount, got[1].total_tax, got[1].missing) == ("Ace ", D("2.5"), D("3"), [])
    assert (got[2].lines, got[2].taxes, got[2].total_tax, got[2].missing) == ([], [], D("0"), ["InvoiceNum", "InvoiceDate", "DebtorCode", "lines"])
    assert spark.read.parquet(str(tmp_path / "out" / "state=complete")).count() == 1
