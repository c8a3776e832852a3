"""Per-shipment charge sheet (home currency JPY).

For every shipment (or a requested set), one row per job charge and consol
link of the charge's shipment: cost and sell amounts, currencies and tax,
creditor and debtor, posted invoice numbers, charge-group and shipment totals,
the parsed charge description, the trade direction seen from the charging
company, the consol with its agents and first vessel, and shipment fields.

A shipment linked to two consols shows each charge twice and its totals count
each charge twice; `consol="first"` attaches one consol per shipment (the
lowest link key) so every charge counts once.

Plan shape: wide rows move by charge, job and shipment only, which never
gather many rows under one key. Few organisations bear most charges and many
shipments have no consol, so those lookups run on keys alone: charges meet
their invoice numbers and organisations by charge key, links carry their
consol's fields (agents, and the first leg from the nested leg list). Totals
are window sums over the rows of a shipment, which already lie together. Code
tables are broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.functions.codes import shipment_direction
from cargoledger.functions.money import format_amount
from cargoledger.functions.text import charge_description_parts, norm
from cargoledger.operators.filters import ALL, optional_key_filter, select_shipments
from cargoledger.operators.lookups import (
    AGENT_ROLES,
    agent_codes,
    attach_invoice_numbers,
    charge_shipment_consols,
    first_leg_columns,
    role_lookup,
    single_consol,
)
from cargoledger.operators.totals import with_totals
from cargoledger.sources.tables import Tables

HOME_CURRENCY = "JPY"

SHEET_COLUMNS = [
    "ChargeDesc", "APTransactionNum", "ARTransactionNum", "ChargeCode", "ChargeGroup", "JobNum",
    "OSCostAmount", "OSCostCurrency", "LocalCostCurrency", "LocalCostAmount", "OSCostTaxAmount",
    "APPostingStatus", "CreditorCode", "CreditorName", "CostTaxCode", "TotalOSCostAmount_JPY",
    "TotalLocalCostAmount_JPY", "CostSubTotal", "CostDesc", "Quantity", "UnitPrice", "OSSellAmount",
    "OSSellCurrency", "LocalSellCurrency", "LocalSellAmount", "OSSellTaxAmount", "ARPostingStatus",
    "DebtorCode", "DebtorName", "SellTaxCode", "TotalOSSellAmount_JPY", "TotalSellLocalAmount_JPY",
    "SellSubTotal", "GrandTotalSell", "GrandTotalCost", "ConsolNo", "ConsolMasterBillNum",
    "ConsolAgentType", "ConsolMode", "ConsolTransportMode", "ReceivingAgentCode", "SendingAgentCode",
    "ShipmentDirection", "Vessel", "Voyage", "ShipmentNo", "HouseBill", "ShipmentOrigin",
    "ShipmentDestination", "ShipmentETD", "ShipmentETA", "ShipmentTransportMode", "ShipmentContainerMode",
    "JobShipmentPK",
]
FORMATTED_AMOUNTS = ["OSCostAmount", "LocalCostAmount", "OSSellAmount", "LocalSellAmount"]
FORMATTED_TOTALS = [
    "TotalOSCostAmount_JPY", "TotalLocalCostAmount_JPY", "CostSubTotal", "TotalOSSellAmount_JPY",
    "TotalSellLocalAmount_JPY", "SellSubTotal", "GrandTotalSell", "GrandTotalCost",
]


def consol_details(t: Tables) -> DataFrame:
    """Per consol: its report fields, agent codes and first vessel and voyage."""
    c = t.consols.select(
        "JK_PK", "JK_UniqueConsignRef", "JK_MasterBillNum", "JK_AgentType", "JK_ConsolMode", "JK_TransportMode",
        *[col.alias(name) for name, col in first_leg_columns().items()],
    )
    roles = {k: v for k, v in AGENT_ROLES.items() if k in ("ReceivingAgentCode", "SendingAgentCode")}
    agents = agent_codes(t.consols, t.orgs, roles)
    return c.join(agents, "JK_PK", "left")


def charge_parties(charges: DataFrame, orgs: DataFrame) -> DataFrame:
    """Charges with the code and name of their creditor and debtor."""
    roles = [
        ("JR_OH_CostAccount", {"OH_Code": "CreditorCode", "OH_FullName": "CreditorName"}),
        ("JR_OH_SellAccount", {"OH_Code": "DebtorCode", "OH_FullName": "DebtorName"}),
    ]
    keys = charges.select(F.col("JR_PK").alias("_jr_parties"), *[fk for fk, _ in roles])
    found = role_lookup(keys, orgs.select("OH_PK", "OH_Code", "OH_FullName"), "OH_PK", roles).drop(*[fk for fk, _ in roles])
    return charges.join(found, charges["JR_PK"] == found["_jr_parties"], "left").drop("_jr_parties")


def charge_rows(t: Tables, shipments=ALL, company=None, consol: str = "all") -> DataFrame:
    """Charge x consol-link rows of the selected shipments, with invoice numbers, organisations, shipment and consol fields."""
    charges = optional_key_filter(t.charges, "JR_GC", company)
    charges = attach_invoice_numbers(charges, t.charges, t.lines_of("AL_PK", "AL_AH"), t.headers)
    charges = charge_parties(charges, t.orgs)
    consols = consol_details(t)
    carry = [c for c in consols.columns if c != "JK_PK"]
    ships = select_shipments(t.shipments, shipments).select(
        "JS_PK", "JS_UniqueConsignRef", "JS_HouseBill", "JS_RL_NKOrigin", "JS_RL_NKDestination", "JS_E_DEP",
        "JS_E_ARV", "JS_TransportMode", "JS_PackingMode",
    )
    if consol == "first":
        one = single_consol(ships, t.links, consols, carry)
        j = t.jobs.select("JH_PK", "JH_ParentID", "JH_JobNum")
        rows = charges.join(j, charges["JR_JH"] == j["JH_PK"], "inner")
        return rows.join(one, rows["JH_ParentID"] == one["JS_PK"], "inner")
    return charge_shipment_consols(charges, t.jobs, ships, t.links, consols, carry)


def shipment_charge_sheet(
    t: Tables,
    shipments=ALL,
    company=None,
    home: str = HOME_CURRENCY,
    consol: str = "all",
    formatted: bool = True,
    bucket: Column | None = None,
) -> DataFrame:
    """The charge sheet (54 columns, the last being the shipment key).

    `bucket`, a value computed from JS_PK, is added as a column of that name.
    Rows then leave sorted by it within each partition, so a write partitioned
    by it does not hold and sort the finished rows once more."""
    rows = charge_rows(t, shipments, company, consol)
    codes = t.small(t.charge_codes.select("AC_PK", "AC_Code", "AC_ChargeGroup"))
    rows = rows.join(codes, rows["JR_AC"] == codes["AC_PK"], "left")
    rows = rows.withColumn("_group", norm("AC_ChargeGroup"))
    if bucket is not None:
        rows = rows.withColumn("bucket", bucket)
    rows = with_totals(rows, home, "JS_PK", "_group", None if bucket is None else "bucket")

    companies = t.small(t.companies.select("GC_PK", "GC_RX_NKLocalCurrency", "GC_RN_NKCountryCode"))
    rows = rows.join(companies, rows["JR_GC"] == companies["GC_PK"], "left")
    rows = role_lookup(
        rows, t.small(t.tax_codes), "AT_PK",
        [("JR_AT_CostGSTRate", {"AT_Code": "CostTaxCode"}), ("JR_AT_SellGSTRate", {"AT_Code": "SellTaxCode"})],
    )

    fmt = format_amount if formatted else (lambda c: F.col(c) if isinstance(c, str) else c)
    parts = charge_description_parts("JR_Desc")
    cols = {
        "ChargeDesc": F.col("JR_Desc"),
        "APTransactionNum": F.col("APTransactionNum"),
        "ARTransactionNum": F.col("ARTransactionNum"),
        "ChargeCode": F.col("AC_Code"),
        "ChargeGroup": F.col("AC_ChargeGroup"),
        "JobNum": F.col("JH_JobNum"),
        "OSCostAmount": fmt("JR_OSCostAmt"),
        "OSCostCurrency": F.col("JR_RX_NKCostCurrency"),
        "LocalCostCurrency": F.col("GC_RX_NKLocalCurrency"),
        "LocalCostAmount": fmt("JR_LocalCostAmt"),
        "OSCostTaxAmount": F.col("JR_OSCostGSTAmt"),
        "APPostingStatus": F.col("JR_APLinePostingStatus"),
        "CostDesc": parts["CostDesc"],
        "Quantity": parts["Quantity"],
        "UnitPrice": parts["UnitPrice"],
        "OSSellAmount": fmt("JR_OSSellAmt"),
        "OSSellCurrency": F.col("JR_RX_NKSellCurrency"),
        "LocalSellCurrency": F.col("GC_RX_NKLocalCurrency"),
        "LocalSellAmount": fmt("JR_LocalSellAmt"),
        "OSSellTaxAmount": F.col("JR_OSSellWHTAmt"),
        "ARPostingStatus": F.col("JR_ARLinePostingStatus"),
        "ConsolNo": F.col("JK_UniqueConsignRef"),
        "ConsolMasterBillNum": F.col("JK_MasterBillNum"),
        "ConsolAgentType": F.col("JK_AgentType"),
        "ConsolMode": F.col("JK_ConsolMode"),
        "ConsolTransportMode": F.col("JK_TransportMode"),
        "ShipmentDirection": shipment_direction("GC_RN_NKCountryCode", "JS_RL_NKOrigin", "JS_RL_NKDestination"),
        "ShipmentNo": F.col("JS_UniqueConsignRef"),
        "HouseBill": F.col("JS_HouseBill"),
        "ShipmentOrigin": F.col("JS_RL_NKOrigin"),
        "ShipmentDestination": F.col("JS_RL_NKDestination"),
        "ShipmentETD": F.col("JS_E_DEP"),
        "ShipmentETA": F.col("JS_E_ARV"),
        "ShipmentTransportMode": F.col("JS_TransportMode"),
        "ShipmentContainerMode": F.col("JS_PackingMode"),
        "JobShipmentPK": F.col("JS_PK"),
    }
    for c in FORMATTED_TOTALS:
        cols[c] = fmt(c)
    names = SHEET_COLUMNS if bucket is None else [*SHEET_COLUMNS, "bucket"]
    return rows.select(*[(cols[c] if c in cols else F.col(c)).alias(c) for c in names])


def run_shipment_charge_sheet(spark: SparkSession, location: str) -> DataFrame:
    """Charge sheet of every shipment, all companies."""
    return shipment_charge_sheet(Tables(spark, location))


def run_charge_sheet_first_consol(spark: SparkSession, location: str) -> DataFrame:
    """Charge sheet of every shipment with one consol per shipment."""
    return shipment_charge_sheet(Tables(spark, location), consol="first")
