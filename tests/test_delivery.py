"""Loading, writing, resumable report runs and incremental refresh."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cargoledger.plans import delivery
from cargoledger.plans.charge_sheet import shipment_charge_sheet
from cargoledger.plans.charge_sheet_refresh import ChargeSheetStore
from cargoledger.sources import loading
from cargoledger.sources.schemas import SOURCE_TABLES
from cargoledger.sources.tables import SchemaMismatch, Tables, read_table


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_schema_mismatch_fails_the_read(spark, tmp_path):
    bad = tmp_path / "data"
    spark.createDataFrame([("1", 2, "J", "S")], "JH_PK string, JH_ParentID long, JH_JobNum string, JH_GS_NKRepSales string") \
        .write.parquet(str(bad / "job_header.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(bad), "job_header")
    spark.createDataFrame([(1, 2)], "JH_PK long, JH_ParentID long").write.parquet(str(tmp_path / "m" / "job_header.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path / "m"), "job_header")


def test_load_quarantines_rejected_rows_and_normalises_codes(spark, odd, tmp_path):
    q = str(tmp_path / "quarantine")
    counts = {r.table_name: r for r in loading.load_tables(spark, odd, quarantine=q).collect()}
    assert set(counts) == set(SOURCE_TABLES)
    rejected = spark.read.json(q).groupBy("table_name").count().collect()
    for r in rejected:
        assert counts[r.table_name].rows_rejected == r["count"]
    assert sum(c.rows_rejected for c in counts.values()) == sum(r["count"] for r in rejected)
    for name, c in counts.items():
        assert c.rows_kept == loading.clean_table(spark, odd, name).count()
    ships = loading.clean_table(spark, odd, "job_shipment")
    modes = {r[0] for r in ships.select(F.explode("containers.Mode")).collect()}
    assert modes <= {"FCL", "LCL", None}
    lines = loading.clean_table(spark, odd, "acc_transaction_lines")
    cur = {r[0] for r in lines.select("AL_RX_NKTransactionCurrency").distinct().collect()}
    assert all(c is None or c == c.upper().rstrip(" ") for c in cur)


def test_write_report_replaces_on_rerun(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    path = str(tmp_path / "exports")
    first = delivery.write_ledger_exports(t, path).count()
    again = delivery.write_ledger_exports(t, path)
    assert again.count() == first
    ledgers = {r.ledger for r in again.select("ledger").distinct().collect()}
    assert ledgers == {"AP", "AR"}
    assert again.where("ledger = 'AP' AND ChargeMappedCodeError IS NOT NULL").count() == 0


def test_run_reports_resumes_without_rewriting(spark, odd, tmp_path):
    t = Tables(spark, odd)
    out = str(tmp_path / "reports")
    # An interrupted earlier run: one report half written in the staging folder.
    t.shipments.limit(3).write.parquet(f"{out}/_staging/shipment_header-earlier")
    counts = {r.report: r.row_count for r in delivery.run_reports(t, out).collect()}
    assert counts["shipment_header"] == delivery.REPORTS["shipment_header"](t).count()
    assert counts["ap_invoice_lines"] == delivery.REPORTS["ap_invoice_lines"](t).count()
    marker = os.path.join(out, "ap_invoice_lines", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    again = {r.report: r.row_count for r in delivery.run_reports(t, out).collect()}
    assert again == counts and os.path.getmtime(marker) == stamp


def test_run_reports_leaves_other_folders_alone(spark, odd, tmp_path):
    theirs = tmp_path / "reports" / "ap_invoice_lines"
    theirs.mkdir(parents=True)
    (theirs / "notes.txt").write_text("made up for the test")
    with pytest.raises(FileExistsError):
        delivery.run_reports(Tables(spark, odd), str(tmp_path / "reports"))
    assert (theirs / "notes.txt").exists()


def test_refresh_rebuilds_only_changed_shipments(spark, odd, tmp_path):
    t1 = Tables(spark, odd)
    store = ChargeSheetStore(spark, str(tmp_path / "store"), buckets=8)
    store.refresh(t1)
    assert _multiset(store.current()) == _multiset(shipment_charge_sheet(t1))

    charges = t1.raw("job_charge")
    some_job = charges.where("JR_JH IS NOT NULL").select("JR_JH").first()[0]
    changed = charges.withColumn(
        "JR_LocalSellAmt", F.when(F.col("JR_JH") == some_job, F.lit(1).cast("decimal(19,4)")).otherwise(F.col("JR_LocalSellAmt"))
    )
    links = t1.raw("job_con_ship_link")
    dropped = links.where(F.col("JN_PK") != links.select(F.min("JN_PK")).first()[0])
    t2 = Tables(spark, odd, overrides={"job_charge": changed, "job_con_ship_link": dropped})
    before = store.manifest()
    after = store.refresh(t2)
    assert _multiset(store.current()) == _multiset(shipment_charge_sheet(t2))
    untouched = [b for b, v in after["buckets"].items() if before["buckets"].get(b) == v]
    assert untouched, "a two-shipment change rewrote every bucket"
    third = store.refresh(t2)
    assert third["buckets"] == after["buckets"]


def test_written_current_lines_replace_the_merge(spark, odd, tmp_path):
    from cargoledger.plans import ledger_export

    t = Tables(spark, odd)
    merged = delivery.write_current_lines(t, str(tmp_path / "current"))
    assert merged.count() == merged.select("AL_PK").distinct().count()
    reused = Tables(spark, odd, overrides={"current_lines": merged})
    assert _multiset(ledger_export.ap_invoice_lines(reused)) == _multiset(ledger_export.ap_invoice_lines(t))


def test_interrupted_refresh_leaves_previous_state(spark, odd, tmp_path, monkeypatch):
    from cargoledger.plans import charge_sheet_refresh

    t1 = Tables(spark, odd)
    store = ChargeSheetStore(spark, str(tmp_path / "store"), buckets=4)
    store.refresh(t1)
    before = _multiset(store.current())
    charges = t1.raw("job_charge")
    changed = charges.withColumn("JR_LocalCostAmt", F.col("JR_LocalCostAmt") + F.lit(1))
    t2 = Tables(spark, odd, overrides={"job_charge": changed})

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the manifest")

    monkeypatch.setattr(charge_sheet_refresh.storage, "write_text", stop)
    with pytest.raises(RuntimeError):
        store.refresh(t2)
    monkeypatch.undo()
    assert _multiset(store.current()) == before
    store.refresh(t2)
    assert _multiset(store.current()) == _multiset(shipment_charge_sheet(t2))
