"""Plan shape and report properties."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cargoledger.plans import charge_sheet, ledger_export, shipment_header
from cargoledger.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_without_cartesian_products(spark, sf001):
    t = Tables(spark, sf001)
    for df in (ledger_export.ap_invoice_lines(t), ledger_export.ar_invoice_lines(t),
               charge_sheet.shipment_charge_sheet(t), shipment_header.shipment_header(t)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "CartesianProduct" not in plan
        for line in plan.splitlines():
            if "BroadcastNestedLoopJoin" in line:
                assert "RLIKE" in line or "rlike" in line


def test_scope_filters_reach_the_scan(spark, sf001):
    df = ledger_export.ap_invoice_lines(Tables(spark, sf001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(AH_GC), EqualTo(AH_GC,2300000000002)" in plan or "EqualTo(AH_GC,2300000000002)" in plan


def test_payables_export_is_sorted_by_job_number(spark, odd):
    jobs = [r.JobNum for r in ledger_export.ap_invoice_lines(Tables(spark, odd)).collect()]
    nulls = [j for j in jobs if j is None]
    assert jobs[: len(nulls)] == nulls
    rest = jobs[len(nulls):]
    assert rest == sorted(rest)


def test_one_shipment_equals_its_rows_of_all_shipments(spark, odd):
    t = Tables(spark, odd)
    full = charge_sheet.shipment_charge_sheet(t)
    keys = [r[0] for r in full.select("JobShipmentPK").distinct().orderBy("JobShipmentPK").limit(3).collect()]
    part = charge_sheet.shipment_charge_sheet(t, shipments=keys)
    want = full.where(F.col("JobShipmentPK").isin(keys))
    assert sorted(map(repr, part.collect())) == sorted(map(repr, want.collect()))
    assert charge_sheet.shipment_charge_sheet(t, shipments=[]).count() == 0


def test_group_subtotals_add_up_to_grand_total(spark, odd):
    rows = charge_sheet.shipment_charge_sheet(Tables(spark, odd), formatted=False)
    groups = rows.select("JobShipmentPK", "ChargeGroup", "SellSubTotal", "GrandTotalSell").distinct().collect()
    per = {}
    for r in groups:
        total, grand = per.get(r.JobShipmentPK, (Decimal(0), r.GrandTotalSell))
        per[r.JobShipmentPK] = (total + r.SellSubTotal, grand)
    assert all(grand is None or total == grand for total, grand in per.values())


def test_header_has_one_row_per_active_shipment_job(spark, odd):
    t = Tables(spark, odd)
    df = shipment_header.shipment_header(t)
    assert len(df.columns) == 96
    active = t.shipments.where("JS_IsCancelled = false AND (JS_IsCFSRegistered OR JS_IsForwardRegistered OR "
                               "(coalesce(JS_IsBooking, false) AND NOT coalesce(JS_IsShipping, false)))")
    jobs = t.jobs.groupBy("JH_ParentID").count()
    expected = active.join(jobs, active["JS_PK"] == jobs["JH_ParentID"], "left").select(
        F.coalesce("count", F.lit(1)).alias("n")).agg(F.sum("n")).first()[0]
    assert df.count() == expected


def _nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from _nodes(plan.children().apply(i))


def test_charge_sheet_rows_never_gather_by_organisation_or_consol(spark, sf001):
    for consol in ("all", "first"):
        sheet = charge_sheet.shipment_charge_sheet(Tables(spark, sf001), consol=consol)
        joins = [n for n in _nodes(sheet._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Join"]
        wide = [n.condition().toString() for n in joins if "JR_Desc" in n.left().output().mkString(",")]
        assert len(wide) > 4
        assert not [c for c in wide if "JR_OH_" in c or "JK_PK" in c]


def test_headers_and_exports_never_gather_wide_rows_by_organisation_or_consol(spark, sf001):
    t = Tables(spark, sf001)
    reports = [
        (shipment_header.shipment_header(t), "JS_GoodsDescription", ("ConsignorPK", "ConsigneePK", "JK_PK", "_job")),
        (ledger_export.ap_invoice_lines(t), "AL_Desc", ("_reg_org",)),
        (ledger_export.ar_invoice_lines(t), "AL_Desc", ("_reg_org",)),
    ]
    for report, wide_column, keys in reports:
        joins = [n for n in _nodes(report._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Join"]
        wide = [n.condition().toString() for n in joins if wide_column in n.left().output().mkString(",")]
        assert len(wide) > 2
        assert not [c for c in wide if any(key in c for key in keys)]


def test_charge_sheet_reads_amounts_once_and_sums_where_rows_lie(spark, sf001):
    plan = _plan(charge_sheet.shipment_charge_sheet(Tables(spark, sf001)))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "JR_OSCostAmt" in line]
    assert len(scans) == 1
    # Both window levels follow each other without an exchange between them.
    lines = plan.splitlines()
    windows = [i for i, line in enumerate(lines) if "Window [sum(" in line]
    assert len(windows) == 2
    assert not any("Exchange" in line for line in lines[windows[0]:windows[1]])


def test_bucketed_charge_sheet_is_sorted_once_for_totals_and_buckets(spark, sf001):
    bucket = F.pmod(F.xxhash64("JS_PK"), F.lit(8)).cast("int")
    sheet = charge_sheet.shipment_charge_sheet(Tables(spark, sf001), bucket=bucket)
    lines = _plan(sheet.sortWithinPartitions("bucket")).splitlines()
    sorts = [line for line in lines if "Sort [bucket#" in line]
    assert len(sorts) == 1 and "_group#" in sorts[0]


def test_company_export_merges_only_versions_in_scope(spark, sf001):
    plan = _plan(ledger_export.ap_invoice_lines(Tables(spark, sf001)))
    assert "LeftSemi" in plan
