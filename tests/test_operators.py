"""Operators on small hand-built tables, odd rows included."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cargoledger.operators import filters, logistics, lookups, rates
from cargoledger.operators.top1 import top1_per_key
from cargoledger.operators.versions import current_lines, versions_touching
from cargoledger.plans.charge_sheet import shipment_charge_sheet
from cargoledger.sources.tables import Tables
from tables import ref, table

D = Decimal


def test_current_lines_keeps_latest_version(spark):
    t0, t1 = datetime(2023, 1, 1), datetime(2023, 2, 1)
    rows = [
        {"AL_PK": 1, "AL_OSAmount": D("1"), "AL_SystemLastEditTimeUtc": t0},
        {"AL_PK": 1, "AL_OSAmount": D("2"), "AL_SystemLastEditTimeUtc": t1},
        {"AL_PK": 1, "AL_OSAmount": D("2"), "AL_SystemLastEditTimeUtc": t1},
        {"AL_PK": 2, "AL_OSAmount": None, "AL_SystemLastEditTimeUtc": t0},
    ]
    got = current_lines(table(spark, "acc_transaction_lines", rows), with_version_count=True)
    assert sorted((r.AL_PK, r.AL_OSAmount, r.version_count) for r in got.collect()) == [(1, D("2.0000"), 2), (2, None, 1)]


def test_invoice_date_range_upper_bound_is_not_truncated(spark):
    rows = [{"AH_PK": 1, "AH_InvoiceDate": datetime(2023, 1, 31, 23, 59)},
            {"AH_PK": 2, "AH_InvoiceDate": datetime(2023, 2, 1)},
            {"AH_PK": 3, "AH_InvoiceDate": None}]
    h = table(spark, "acc_transaction_header", rows)

    def keep(df):
        return sorted(r.AH_PK for r in df.collect())

    assert keep(filters.invoice_date_range(h, "AH_InvoiceDate", None, datetime(2023, 1, 31))) == [1]
    assert keep(filters.invoice_date_range(h, "AH_InvoiceDate", None, datetime(2023, 1, 31, 12))) == [1, 2]
    assert keep(filters.invoice_date_range(h)) == [1, 2, 3]


def test_select_and_active_shipments(spark):
    rows = [
        {"JS_PK": 1, "JS_IsCancelled": False, "JS_IsCFSRegistered": True},
        {"JS_PK": 2, "JS_IsCancelled": None, "JS_IsCFSRegistered": True},
        {"JS_PK": 3, "JS_IsCancelled": False, "JS_IsBooking": True, "JS_IsShipping": None},
        {"JS_PK": 4, "JS_IsCancelled": False, "JS_IsBooking": True, "JS_IsShipping": True},
    ]
    s = table(spark, "job_shipment", [dict(r, containers=[], parties=[]) for r in rows])

    def keys(df):
        return sorted(r.JS_PK for r in df.collect())

    assert keys(filters.active_shipments(s)) == [1, 3]
    assert keys(filters.select_shipments(s, filters.ALL)) == [1, 2, 3, 4]
    assert keys(filters.select_shipments(s, None)) == []
    assert keys(filters.select_shipments(s, [])) == []
    assert keys(filters.select_shipments(s, [2, 9])) == [2]
    assert keys(filters.select_shipments(s, 3)) == [3]


def test_rate_validity_bounds_and_overlaps(spark):
    rates_rows = [
        {"RE_PK": 1, "RE_RX_NKExCurrency": "USD", "RE_ExRateType": "BUY", "RE_StartDate": datetime(2023, 1, 1),
         "RE_ExpiryDate": datetime(2023, 1, 31), "RE_SellRate": D("4")},
        {"RE_PK": 2, "RE_RX_NKExCurrency": "usd ", "RE_ExRateType": "BUY", "RE_StartDate": datetime(2023, 1, 15),
         "RE_ExpiryDate": datetime(2023, 2, 10), "RE_SellRate": D("5")},
        {"RE_PK": 3, "RE_RX_NKExCurrency": "USD", "RE_ExRateType": "SEL", "RE_StartDate": datetime(2023, 1, 1),
         "RE_ExpiryDate": datetime(2023, 3, 1), "RE_SellRate": D("9")},
        {"RE_PK": 4, "RE_RX_NKExCurrency": "USD", "RE_ExRateType": "BUY", "RE_StartDate": datetime(2023, 3, 1),
         "RE_ExpiryDate": None, "RE_SellRate": D("7")},
        # Ends before it starts, so it never applies.
        {"RE_PK": 5, "RE_RX_NKExCurrency": "USD", "RE_ExRateType": "BUY", "RE_StartDate": datetime(2023, 3, 10),
         "RE_ExpiryDate": datetime(2023, 3, 1), "RE_SellRate": D("8")},
    ]
    r = table(spark, "ref_exchange_rate", rates_rows)
    lines = spark.createDataFrame(
        [(1, "USD", datetime(2023, 1, 10)), (2, "USD", datetime(2023, 1, 20)), (3, "USD", datetime(2023, 1, 31)),
         (4, "USD", datetime(2023, 2, 10, 0, 0, 1)), (5, "USD", datetime(2023, 3, 5)), (6, None, datetime(2023, 1, 10)),
         (7, "USD", None)],
        "id long, cur string, at timestamp_ntz",
    )
    for broadcast in (True, False):
        got = lookups.rate_validity_lookup(lines, r, "cur", "at", ["id"], broadcast_rates=broadcast)
        assert sorted((x.id, x.RE_PK) for x in got.collect()) == [
            (1, 1), (2, 2), (3, 2), (4, None), (5, None), (6, None), (7, None)]


def test_charge_map_prefers_exact_then_longest(spark):
    codes = spark.createDataFrame([(1, "FRT1"), (2, "THC1"), (3, "ECO31"), (4, None), (5, "MSC")], "AC_PK long, AC_Code string")
    cmap = spark.createDataFrame(
        [("FRT", "a"), ("THC1", "b"), ("%1", "c"), ("THC_", "d"), ("ECO3_", "e"), ("ECO%", "f"), ("[L-M]%", "g")],
        "Prefix string, AP_Code string",
    ).withColumn("AR_Code", F.col("AP_Code"))
    ap = {r.AC_PK: r.AP_Code for r in lookups.charge_map_by_pattern(codes, cmap).collect()}
    assert ap == {1: "c", 2: "b", 3: "e", 4: None, 5: "g"}
    ar = {r.AC_PK: r.AR_Code for r in lookups.charge_map_exact(codes, cmap).collect()}
    assert ar == {1: None, 2: "b", 3: None, 4: None, 5: None}


def test_top1_and_job_rate_order(spark):
    jr = spark.createDataFrame(
        [(2, 10, "USD", D("1")), (1, 10, "usd", D("2")), (3, 10, "EUR", None), (4, 11, None, D("5"))],
        "JF_PK long, JF_JH long, JF_RX_NKRateCurrency string, JF_BaseRate decimal(18,9)",
    )
    lines = spark.createDataFrame([(10, "USD"), (10, "EUR"), (11, None)], "job long, cur string")
    got = lookups.job_rate_lookup(lines, jr, "job", "cur")
    assert sorted((r.job, r.cur or "", r.JF_PK) for r in got.collect()) == [(10, "EUR", 3), (10, "USD", 1), (11, "", None)]
    best = top1_per_key(jr, ["JF_JH"], [F.col("JF_PK").desc()])
    assert sorted((r.JF_JH, r.JF_PK) for r in best.collect()) == [(10, 3), (11, 4)]


def test_rate_slots_drop_seventh_currency(spark):
    currencies = ["USD", "EUR", "AUD", "SGD", "GBP", "CNY", "THB"]
    rows = [(i + 1, 7, c, D(i + 1), None) for i, c in enumerate(currencies)] + [(20, 7, "usd ", D("9"), None), (21, 8, None, D("3"), 1)]
    jr = spark.createDataFrame(rows, "JF_PK long, JF_JH long, JF_RX_NKRateCurrency string, JF_BaseRate decimal(18,9), JF_OH_Org long")
    orgs = table(spark, "org_header", [{"OH_PK": 1, "OH_FullName": "Org One", "addresses": [], "cus_codes": []}])
    slots = {r.JH_PK: r for r in rates.job_rate_slots(jr, orgs).collect()}
    s7 = slots[7]
    assert [s7[f"Curr{i}"] for i in range(1, 7)] == ["AUD", "CNY", "EUR", "GBP", "SGD", "THB"]
    assert slots[8].Curr1 is None and slots[8].CurrOrg1 == "Org One" and slots[8].Rate1 == D("3")
    labels = {r.JH_PK: r for r in rates.rate_labels(rates.job_rate_slots(jr, orgs)).collect()}
    assert labels[7].BaseRate1Display == "AUD : JPY 3.00" and labels[8].BaseRate1Display is None


def test_legs_pick_and_main_summary(spark):
    legs = [
        {"LegPK": 11, "LegOrder": 2, "JW_Vessel": "A", "JW_VoyageFlight": "V2", "JW_RL_NKLoadPort": "SGSIN",
         "JW_RL_NKDiscPort": "JPTYO", "JW_ETD": datetime(2023, 1, 5)},
        {"LegPK": 10, "LegOrder": 1, "JW_Vessel": "B", "JW_VoyageFlight": "V1", "JW_RL_NKLoadPort": "jposa",
         "JW_RL_NKDiscPort": "SGSIN", "JW_ETD": datetime(2023, 1, 1)},
        {"LegPK": 12, "LegOrder": None, "JW_Vessel": "0", "JW_RL_NKLoadPort": "USNYC", "JW_RL_NKDiscPort": "USLAX"},
    ]
    consols = table(spark, "job_consol", [{"JK_PK": 1, "legs": legs}, {"JK_PK": 2, "legs": []},
                                          {"JK_PK": 3, "legs": [legs[2]]}])
    first = {r.JK_PK: (r.Vessel, r.Voyage) for r in lookups.first_consol_leg(consols).collect()}
    assert first == {1: ("B", "V1"), 3: ("0", None)}
    main = {r.JK_PK: r for r in logistics.main_transport_summary(consols, "JP").collect()}
    assert main[1].Vessel == "A" and main[1].JW_ETD == datetime(2023, 1, 1) and main[1].LoadPort == "SGSIN"
    assert main[3].Vessel == "0" and 2 not in main
    routing = sorted((r.JK_PK, r.LegPK) for r in lookups.consol_routing_join(consols).collect())
    assert (2, None) in routing and len(routing) == 5


def test_containers_and_parties(spark):
    ships = table(spark, "job_shipment", [
        {"JS_PK": 1, "containers": [
            {"ContainerType": "40HC", "Mode": "FCL", "TEU": D("2")}, {"ContainerType": "20GP", "Mode": "fcl", "TEU": None},
            {"ContainerType": "20gp ", "Mode": "LCL", "TEU": D("1")}, {"ContainerType": None, "Mode": "FCL", "TEU": D("1")}],
         "parties": [{"PartyPK": 5, "Role": "CRD", "OrgPK": 9, "Contact": "b"}, {"PartyPK": 4, "Role": "crd ", "OrgPK": 8, "Contact": "a"},
                     {"PartyPK": 6, "Role": "CED", "OrgPK": None, "Contact": "c"}]},
        {"JS_PK": 2, "containers": [{"ContainerType": "20GP", "Mode": "LCL", "TEU": D("1")}], "parties": []},
        {"JS_PK": 3, "containers": [{"ContainerType": "20GP", "Mode": "FCL", "TEU": None}], "parties": []},
    ])
    tot = {r.JS_PK: (r.ContainerCount, r.TEUSum) for r in logistics.container_totals(ships).collect()}
    assert tot == {1: (3, D("3.000")), 3: (1, None)}
    summ = {r.JS_PK: r.ContainerInfo for r in logistics.container_type_summary(ships).collect()}
    assert summ == {1: "2 x 20GP, 1 x 40HC", 2: "1 x 20GP", 3: "1 x 20GP"}
    orgs = table(spark, "org_header", [{"OH_PK": 8, "OH_Code": "C8", "OH_FullName": "Eight", "addresses": [], "cus_codes": []}])
    parties = {(r.JS_PK, r.Role): (r.PartyPK, r.OH_Code) for r in logistics.shipment_party(ships, orgs).collect()}
    assert parties == {(1, "CRD"): (4, "C8"), (1, "CED"): (6, None)}
    assert {r.JS_PK: r.ContactConsignor for r in logistics.shipment_contacts(ships).collect()} == {1: "a"}


def test_custom_fields(spark):
    cv = table(spark, "custom_add_on_value", [
        {"XV_PK": 1, "XV_ParentID": 1, "XV_Name": "Shipper's Commercial Invoice 2", "XV_Data": "B"},
        {"XV_PK": 2, "XV_ParentID": 1, "XV_Name": "SHIPPER'S COMMERCIAL INVOICE 1", "XV_Data": "A"},
        {"XV_PK": 3, "XV_ParentID": 1, "XV_Name": "Shipper's Commercial Invoice 2", "XV_Data": "B"},
        {"XV_PK": 4, "XV_ParentID": 1, "XV_Name": "Shipper's Commercial Invoice", "XV_Data": "X"},
        {"XV_PK": 5, "XV_ParentID": 2, "XV_Name": "Shipper's Commercial Invoice 1", "XV_Data": None},
        {"XV_PK": 6, "XV_ParentID": 1, "XV_Name": "Burden code", "XV_Data": "z"},
        {"XV_PK": 7, "XV_ParentID": 1, "XV_Name": "Burden Code", "XV_Data": "y"},
        {"XV_PK": 8, "XV_ParentID": 3, "XV_Name": "Remarks ", "XV_Data": None},
    ])
    inv = {r.XV_ParentID: r.TransactionNum for r in logistics.commercial_invoice_list(cv).collect()}
    assert inv == {1: "A, B, B", 2: None}
    cf = {r.XV_ParentID: (r.BurdenCode, r.Remarks) for r in logistics.custom_field(cv).collect()}
    assert cf == {1: ("y", None), 3: (None, None)}


def _sheet_tables(spark, two_consols: bool):
    charges = [
        {"JR_PK": 1, "JR_JH": 100, "JR_AC": 7, "JR_GC": 1, "JR_RX_NKCostCurrency": "JPY", "JR_RX_NKSellCurrency": "JPY",
         "JR_OSCostAmt": D("1000"), "JR_LocalCostAmt": D("1000"), "JR_OSSellAmt": D("1000"), "JR_LocalSellAmt": D("1000")},
        {"JR_PK": 2, "JR_JH": 100, "JR_AC": 7, "JR_GC": 1, "JR_RX_NKCostCurrency": "USD", "JR_RX_NKSellCurrency": "USD",
         "JR_OSCostAmt": D("10"), "JR_LocalCostAmt": D("1500"), "JR_OSSellAmt": D("10"), "JR_LocalSellAmt": D("1500")},
        {"JR_PK": 3, "JR_JH": 100, "JR_AC": 7, "JR_GC": 1, "JR_RX_NKCostCurrency": None, "JR_RX_NKSellCurrency": None,
         "JR_OSCostAmt": D("5"), "JR_LocalCostAmt": D("700"), "JR_OSSellAmt": D("5"), "JR_LocalSellAmt": D("700")},
    ]
    charges.append(dict(charges[0]))
    links = [{"JN_PK": 1, "JN_JS": 50, "JN_JK": 1}] + ([{"JN_PK": 2, "JN_JS": 50, "JN_JK": 2}] if two_consols else [])
    frames = {
        "job_charge": table(spark, "job_charge", charges),
        "job_header": table(spark, "job_header", [{"JH_PK": 100, "JH_ParentID": 50, "JH_JobNum": "J1"}]),
        "job_shipment": table(spark, "job_shipment", [{"JS_PK": 50, "JS_RL_NKOrigin": "JPTYO", "JS_RL_NKDestination": "USNYC",
                                                         "containers": [], "parties": []}]),
        "job_con_ship_link": table(spark, "job_con_ship_link", links),
        "job_consol": table(spark, "job_consol", [{"JK_PK": 1, "legs": []}, {"JK_PK": 2, "legs": []}]),
        "org_header": table(spark, "org_header", [{"OH_PK": 1, "addresses": [], "cus_codes": []}]),
        "ref_code": table(spark, "ref_code", [ref("CHARGE", AC_PK=7, AC_Code="FRT", AC_ChargeGroup="FREIGHT"),
                                              ref("COMPANY", GC_PK=1, GC_RX_NKLocalCurrency="JPY", GC_RN_NKCountryCode="JP")]),
        "acc_transaction_lines": table(spark, "acc_transaction_lines", []),
        "acc_transaction_header": table(spark, "acc_transaction_header", []),
        "ref_exchange_rate": table(spark, "ref_exchange_rate", []),
    }
    return Tables(spark, "unused", overrides=frames)


def test_sheet_totals_one_and_two_consols(spark):
    for two, n, jpy, other, sell in ((False, 3, "1,000.00", "1,500.00", "3,200.00"), (True, 6, "2,000.00", "3,000.00", "6,400.00")):
        rows = shipment_charge_sheet(_sheet_tables(spark, two)).collect()
        assert len(rows) == n
        for r in rows:
            assert (r.TotalOSCostAmount_JPY, r.CostSubTotal, r.TotalLocalCostAmount_JPY) == (jpy, jpy, other)
            assert (r.SellSubTotal, r.GrandTotalSell, r.GrandTotalCost) == (sell, sell, sell)
            assert r.ShipmentDirection == "EXP"
    first = shipment_charge_sheet(_sheet_tables(spark, True), consol="first").collect()
    assert len(first) == 3 and {r.GrandTotalSell for r in first} == {"3,200.00"}


def test_select_shipments_by_a_frame_of_keys(spark):
    s = table(spark, "job_shipment", [{"JS_PK": k, "containers": [], "parties": []} for k in (1, 2, 3)])
    keys = spark.createDataFrame([(2,), (3,), (3,), (9,)], "k long")
    assert sorted(r.JS_PK for r in filters.select_shipments(s, keys).collect()) == [2, 3]


def test_versions_touching_keeps_whole_histories(spark):
    """Line 1 left the document, line 2 came to it, line 3 never was there."""
    rows = [(1, 10, 1), (1, 99, 2), (2, 99, 1), (2, 10, 2), (3, 99, 1), (4, None, 1)]
    versions = spark.createDataFrame(rows, "AL_PK long, AL_AH long, AL_SystemLastEditTimeUtc int")
    documents = spark.createDataFrame([(10,), (10,), (None,)], "AH_PK long")
    kept = versions_touching(versions, documents)
    assert sorted(tuple(r) for r in kept.select(versions.columns).collect()) == sorted(rows[:4])
    assert {(r.AL_PK, r.AL_AH) for r in current_lines(kept).collect()} == {(1, 99), (2, 10)}
