"""Shipment header summary (home currency JPY).

One row per active shipment and job (a shipment with jobs in two companies
gives two rows; one without jobs gives one): references, commercial invoice
numbers and custom fields, up to six job exchange rates with labels, the
shipment's consol (lowest link key) with carrier and main-leg routing for a
country, ports and countries, consignor and consignee, measures converted to
KG and M3, full-load container count, TEU and a container summary, and flags
as Y/N.

Plan shape: side tables are first reduced to one row per key (nested lists per
row without a shuffle; custom fields with one grouped aggregation; rates with
one shuffle by job) and then left-joined to the shipments. Whole shipment rows
move by shipment only: organisations are looked up on keys alone, links carry
their consol's fields and jobs their rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.functions.codes import chargeable_unit
from cargoledger.functions.text import yes_no
from cargoledger.operators.filters import ALL, active_shipments, select_shipments
from cargoledger.operators.logistics import (
    container_columns,
    convert_quantity,
    custom_fields,
    main_transport_columns,
    party_pick,
)
from cargoledger.operators.lookups import AGENT_ROLES, agent_codes, first_links, port_country
from cargoledger.operators.rates import job_rate_slots, with_rate_labels
from cargoledger.sources.tables import Tables

HOME_CURRENCY = "JPY"
DEFAULT_COUNTRY = "JP"

HEADER_COLUMNS = [
    "JobShipmentPK", "ShipmentID", "HouseBill", "INCO", "BookingReference", "ShipmentRef", "Remarks",
    "BurdenCode", "TransactionNum", "BaseRate1Display", "BaseRate2Display", "BaseRate3Display",
    "BaseRate4Display", "BaseRate5Display", "BaseRate6Display", "CurrOrg1", "CurrOrg2", "CurrOrg3", "CurrOrg4",
    "CurrOrg5", "CurrOrg6", "JobConsolPK", "ConsolID", "PrepaidCollect", "CTOAddress", "CFSAddress",
    "ContainerParkAddress", "Carrier", "LoadPort", "DischargePort", "Vessel", "Voyage", "JW_ETD", "JW_ETA",
    "JW_ATD", "JW_ATA", "OrigUNLOCOCode", "DestUNLOCOCode", "OrigUNLOCOName", "DestUNLOCOName",
    "OrigCountryCode", "OrigCountryName", "DestCountryCode", "DestCountryName", "OrigUNLOCOPK", "DestUNLOCOPK",
    "OrigCountryPK", "DestCountryPK", "ShipmentBookedBy", "ShipmentTransportMode", "PackingMode",
    "ShipmentOrigin", "ShipmentDestination", "ServiceLevel", "ShipmentETD", "ShipmentETA",
    "ConsigneeFullName", "Consignee", "ConsigneePK", "Consignor", "ConsignorFullName", "ConsignorPK",
    "ImportBrokerPK", "ActualWeight", "UnitOfWeight", "ActualChargeable", "ActualChargeableUnits",
    "EquivalentWeight", "EquivalentWeightUnits", "ActualVolume", "UnitOfVolume", "EquivalentVolume",
    "EquivalentVolumeUnits", "OuterPacks", "UnitOfOuterPacks", "GoodsDescription", "DocumentedWeight",
    "DocumentedVolume", "DocumentedChargeable", "ManifestedWeight", "ManifestedVolume", "ManifestedChargeable",
    "HouseBillOfLadingType", "HouseBillIssueDate", "ShippedOnBoardType", "ShippedOnBoardDate",
    "NoOriginalBills", "NoCopyBills", "ContainerCount", "TEUSum", "ContainerSummary",
    "ShipmentIsCFSRegistered", "ShipmentIsForwardRegistered", "ShipmentIsBooking", "ConsolIsForwarding",
    "ConsolIsCFS",
]

RENAMED = {
    "JobShipmentPK": "JS_PK", "ShipmentID": "JS_UniqueConsignRef", "HouseBill": "JS_HouseBill",
    "INCO": "JS_INCO", "BookingReference": "JS_BookingReference", "ShipmentRef": "JS_UniqueConsignRef",
    "JobConsolPK": "JK_PK", "ConsolID": "JK_UniqueConsignRef", "PrepaidCollect": "JK_PrepaidCollect",
    "CTOAddress": "JK_OA_DepartureCTOAddress", "CFSAddress": "JK_OA_PackDepotAddress",
    "ContainerParkAddress": "JK_OA_ContainerYardEmptyPickupAddress", "Carrier": "CarrierCode",
    "ShipmentTransportMode": "JS_TransportMode", "PackingMode": "JS_PackingMode",
    "ShipmentOrigin": "JS_RL_NKOrigin", "ShipmentDestination": "JS_RL_NKDestination",
    "ServiceLevel": "JS_RS_NKServiceLevel", "ShipmentETD": "JS_E_DEP", "ShipmentETA": "JS_E_ARV",
    "ImportBrokerPK": "JS_OH_ImportBroker", "ActualWeight": "JS_ActualWeight", "UnitOfWeight": "JS_UnitOfWeight",
    "ActualChargeable": "JS_ActualChargeable", "ActualVolume": "JS_ActualVolume",
    "UnitOfVolume": "JS_UnitOfVolume", "OuterPacks": "JS_OuterPacks", "UnitOfOuterPacks": "JS_F3_NKPackType",
    "GoodsDescription": "JS_GoodsDescription", "DocumentedWeight": "JS_DocumentedWeight",
    "DocumentedVolume": "JS_DocumentedVolume", "DocumentedChargeable": "JS_DocumentedChargeable",
    "ManifestedWeight": "JS_ManifestedWeight", "ManifestedVolume": "JS_ManifestedVolume",
    "ManifestedChargeable": "JS_ManifestedChargeable", "HouseBillOfLadingType": "JS_HouseBillOfLadingType",
    "HouseBillIssueDate": "JS_HouseBillIssueDate", "ShippedOnBoardType": "JS_ShippedOnBoard",
    "ShippedOnBoardDate": "JS_ShippedOnBoardDate", "NoOriginalBills": "JS_NoOriginalBills",
    "NoCopyBills": "JS_NOCopyBills", "ContainerSummary": "ContainerInfo",
}


def consol_header(t: Tables, country: str) -> DataFrame:
    """Per consol: header fields, carrier code and the main-leg routing minimums."""
    c = t.consols.select(
        "JK_PK", "JK_UniqueConsignRef", "JK_PrepaidCollect", "JK_OA_DepartureCTOAddress", "JK_OA_PackDepotAddress",
        "JK_OA_ContainerYardEmptyPickupAddress", "JK_IsForwarding", "JK_IsCFS",
        *[col.alias(name) for name, col in main_transport_columns(country).items()],
    )
    carrier = agent_codes(t.consols, t.orgs, {"CarrierCode": AGENT_ROLES["CarrierCode"]})
    return c.join(carrier, "JK_PK", "left")


def with_parties(shipments: DataFrame, orgs: DataFrame) -> DataFrame:
    """Shipments with key, code and name of their consignor (_crd_org) and consignee (_ced_org).

    Few organisations take part in most shipments, so they are looked up on
    keys alone and whole shipment rows never gather by organisation.
    """
    keys = ["JS_PK", "_crd_org", "_ced_org"]
    found = shipments.select(*keys).distinct()
    for tag, ref in (("Consignor", "_crd_org"), ("Consignee", "_ced_org")):
        o = orgs.select(
            F.col("OH_PK").alias(f"{tag}PK"), F.col("OH_Code").alias(tag), F.col("OH_FullName").alias(f"{tag}FullName")
        )
        found = found.join(o, found[ref] == o[f"{tag}PK"], "left")
    found = found.withColumnsRenamed({k: f"_of{k}" for k in keys})
    same = [shipments[k].eqNullSafe(found[f"_of{k}"]) for k in keys]
    return shipments.join(found, same, "left").drop(*[f"_of{k}" for k in keys])


def shipment_header(
    t: Tables,
    country: str = DEFAULT_COUNTRY,
    shipments=ALL,
    home: str = HOME_CURRENCY,
) -> DataFrame:
    """The shipment header report (96 columns)."""
    s = active_shipments(select_shipments(t.shipments, shipments))
    crd, ced = party_pick("CRD"), party_pick("CED")
    s = s.select(
        "*",
        crd["Contact"].alias("ShipmentBookedBy"),
        crd["OrgPK"].alias("_crd_org"),
        ced["OrgPK"].alias("_ced_org"),
        chargeable_unit("JS_TransportMode", "JS_UnitOfWeight", "JS_UnitOfVolume").alias("ActualChargeableUnits"),
    )
    s = s.select("*", *[c.alias(n) for n, c in container_columns().items()])
    small = t.reference_is_small()
    s = convert_quantity(s, t.unit_factors, "JS_ActualWeight", "JS_UnitOfWeight", "KG", "EquivalentWeight", small)
    s = convert_quantity(s, t.unit_factors, "JS_ActualVolume", "JS_UnitOfVolume", "M3", "EquivalentVolume", small)

    s = with_parties(s, t.orgs)

    s = port_country(s, t.ports, t.countries, broadcast=small)

    custom = custom_fields(t.custom_values).drop("_has_invoice")
    s = s.join(custom, s["JS_PK"] == custom["XV_ParentID"], "left").drop("XV_ParentID")

    first = first_links(t.links).select(F.col("JN_JS").alias("_js"), F.col("JN_JK").alias("_jk"))
    first = first.join(consol_header(t, country), F.col("_jk") == F.col("JK_PK"), "left")
    s = s.join(first, s["JS_PK"] == first["_js"], "left")

    jobs = t.jobs.select(F.col("JH_PK").alias("_job"), F.col("JH_ParentID").alias("_parent")).where("_parent IS NOT NULL")
    rates = with_rate_labels(job_rate_slots(t.job_rates, t.orgs), home)
    jobs = jobs.join(rates, jobs["_job"] == rates["JH_PK"], "left")
    s = s.join(jobs, s["JS_PK"] == jobs["_parent"], "left")

    cols = {
        "EquivalentWeightUnits": F.lit("KG"),
        "EquivalentVolumeUnits": F.lit("M3"),
        "ShipmentIsCFSRegistered": yes_no("JS_IsCFSRegistered"),
        "ShipmentIsForwardRegistered": yes_no("JS_IsForwardRegistered"),
        "ShipmentIsBooking": yes_no("JS_IsBooking"),
        "ConsolIsForwarding": yes_no("JK_IsForwarding"),
        "ConsolIsCFS": yes_no("JK_IsCFS"),
    }
    return s.select(*[(cols.get(c) if c in cols else F.col(RENAMED.get(c, c))).alias(c) for c in HEADER_COLUMNS])


def run_shipment_header(spark: SparkSession, location: str) -> DataFrame:
    """Header summary of every active shipment, main legs for Japan."""
    return shipment_header(Tables(spark, location))
