"""Properties: results ignore input order and partitioning, and the scalable
fallback paths give the same rows as the broadcast paths."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from cargoledger.operators import lookups
from cargoledger.plans import charge_sheet, finance, ledger_export
from cargoledger.plans.components import lines_with_documents
from cargoledger.sources.schemas import SOURCE_TABLES
from cargoledger.sources.tables import Tables


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def _shuffled(spark, location):
    frames = {}
    base = Tables(spark, location)
    for name in SOURCE_TABLES:
        df = base.raw(name)
        frames[name] = df.repartition(7).orderBy(F.rand(seed=11))
    return Tables(spark, location, overrides=frames)


def test_reports_ignore_input_order_and_partitioning(spark, odd):
    plain, shuffled = Tables(spark, odd), _shuffled(spark, odd)
    for build in (ledger_export.ar_invoice_lines, charge_sheet.shipment_charge_sheet, finance.receivables_due_buckets):
        assert _multiset(build(plain)) == _multiset(build(shuffled))


def test_rate_lookup_fallback_equals_broadcast(spark, sf001):
    t = Tables(spark, sf001)
    x = lines_with_documents(t).select("AL_PK", "AL_RX_NKTransactionCurrency", "AH_PostDate")
    fast = lookups.rate_validity_lookup(x, t.reference_rates, "AL_RX_NKTransactionCurrency", "AH_PostDate", ["AL_PK"], broadcast_rates=True)
    wide = lookups.rate_validity_lookup(x, t.reference_rates, "AL_RX_NKTransactionCurrency", "AH_PostDate", ["AL_PK"], broadcast_rates=False)
    cols = ["AL_PK", "RE_PK", "RE_SellRate"]
    assert _multiset(fast.select(*cols)) == _multiset(wide.select(*cols))


def test_unbounded_reference_tables_give_the_same_export(spark, odd):
    bounded = Tables(spark, odd)
    unbounded = Tables(spark, odd, broadcast_max_rows=0)
    assert not unbounded.reference_is_small()
    assert _multiset(ledger_export.ap_invoice_lines(bounded)) == _multiset(ledger_export.ap_invoice_lines(unbounded))
