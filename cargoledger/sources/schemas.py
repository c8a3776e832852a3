"""Declared schemas of the ledger and operations tables.

Every table is read with one of these schemas; nothing is inferred. Keys are
64-bit integers, money is decimal(19,4), exchange rates decimal(18,9) and
weights, volumes and TEU decimal(12,3). Times carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = LongType()
TEXT = StringType()
TS = TimestampNTZType()
MONEY = DecimalType(19, 4)
RATE = DecimalType(18, 9)
QTY = DecimalType(12, 3)
INT = IntegerType()
FLAG = BooleanType()
FACTOR = DecimalType(19, 12)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CONTAINER = _struct(("ContainerNum", TEXT), ("ContainerType", TEXT), ("Mode", TEXT), ("TEU", QTY))
PARTY = _struct(("PartyPK", KEY), ("Role", TEXT), ("OrgPK", KEY), ("Contact", TEXT))
LEG = _struct(
    ("LegPK", KEY),
    ("LegOrder", INT),
    ("JW_RL_NKLoadPort", TEXT),
    ("JW_RL_NKDiscPort", TEXT),
    ("JW_Vessel", TEXT),
    ("JW_VoyageFlight", TEXT),
    ("JW_ETD", TS),
    ("JW_ETA", TS),
    ("JW_ATD", TS),
    ("JW_ATA", TS),
)
ADDRESS = _struct(("OA_PK", KEY), ("OA_AddressType", TEXT), ("OA_City", TEXT), ("OA_RN_NKCountryCode", TEXT))
CUS_CODE = _struct(("OK_PK", KEY), ("OK_CodeType", TEXT), ("OK_CustomsRegNo", TEXT))

SCHEMAS: dict[str, StructType] = {
    "job_shipment": _struct(
        ("JS_PK", KEY),
        ("JS_UniqueConsignRef", TEXT),
        ("JS_HouseBill", TEXT),
        ("JS_INCO", TEXT),
        ("JS_BookingReference", TEXT),
        ("JS_TransportMode", TEXT),
        ("JS_PackingMode", TEXT),
        ("JS_RL_NKOrigin", TEXT),
        ("JS_RL_NKDestination", TEXT),
        ("JS_RS_NKServiceLevel", TEXT),
        ("JS_UnitOfWeight", TEXT),
        ("JS_UnitOfVolume", TEXT),
        ("JS_F3_NKPackType", TEXT),
        ("JS_GoodsDescription", TEXT),
        ("JS_HouseBillOfLadingType", TEXT),
        ("JS_ShippedOnBoard", TEXT),
        ("JS_E_DEP", TS),
        ("JS_E_ARV", TS),
        ("JS_HouseBillIssueDate", TS),
        ("JS_ShippedOnBoardDate", TS),
        ("JS_ActualWeight", QTY),
        ("JS_ActualVolume", QTY),
        ("JS_ActualChargeable", QTY),
        ("JS_DocumentedWeight", QTY),
        ("JS_DocumentedVolume", QTY),
        ("JS_DocumentedChargeable", QTY),
        ("JS_ManifestedWeight", QTY),
        ("JS_ManifestedVolume", QTY),
        ("JS_ManifestedChargeable", QTY),
        ("JS_OuterPacks", INT),
        ("JS_NoOriginalBills", INT),
        ("JS_NOCopyBills", INT),
        ("JS_IsCancelled", FLAG),
        ("JS_IsCFSRegistered", FLAG),
        ("JS_IsForwardRegistered", FLAG),
        ("JS_IsShipping", FLAG),
        ("JS_IsBooking", FLAG),
        ("JS_OH_ImportBroker", KEY),
        ("containers", ArrayType(CONTAINER, True)),
        ("parties", ArrayType(PARTY, True)),
    ),
    "job_header": _struct(
        ("JH_PK", KEY), ("JH_ParentID", KEY), ("JH_JobNum", TEXT), ("JH_GS_NKRepSales", TEXT)
    ),
    "acc_transaction_header": _struct(
        ("AH_PK", KEY),
        ("AH_JH", KEY),
        ("AH_OH", KEY),
        ("AH_GC", KEY),
        ("AH_TransactionNum", TEXT),
        ("AH_Ledger", TEXT),
        ("AH_TransactionType", TEXT),
        ("AH_InvoiceTerm", TEXT),
        ("AH_InvoiceTermDays", INT),
        ("AH_InvoiceDate", TS),
        ("AH_PostDate", TS),
    ),
    "acc_transaction_lines": _struct(
        ("AL_PK", KEY),
        ("AL_AH", KEY),
        ("AL_AT", KEY),
        ("AL_AC", KEY),
        ("AL_RX_NKTransactionCurrency", TEXT),
        ("AL_Desc", TEXT),
        ("AL_GSTVAT", MONEY),
        ("AL_OSAmount", MONEY),
        ("AL_LineAmount", MONEY),
        ("AL_SystemLastEditTimeUtc", TS),
    ),
    "job_charge": _struct(
        ("JR_PK", KEY),
        ("JR_JH", KEY),
        ("JR_AC", KEY),
        ("JR_GC", KEY),
        ("JR_AT_CostGSTRate", KEY),
        ("JR_AT_SellGSTRate", KEY),
        ("JR_OH_CostAccount", KEY),
        ("JR_OH_SellAccount", KEY),
        ("JR_AL_APLine", KEY),
        ("JR_AL_ARLine", KEY),
        ("JR_Desc", TEXT),
        ("JR_RX_NKCostCurrency", TEXT),
        ("JR_RX_NKSellCurrency", TEXT),
        ("JR_APLinePostingStatus", TEXT),
        ("JR_ARLinePostingStatus", TEXT),
        ("JR_OSCostAmt", MONEY),
        ("JR_LocalCostAmt", MONEY),
        ("JR_OSCostGSTAmt", MONEY),
        ("JR_OSSellAmt", MONEY),
        ("JR_LocalSellAmt", MONEY),
        ("JR_OSSellWHTAmt", MONEY),
    ),
    "job_ex_rate": _struct(
        ("JF_PK", KEY), ("JF_JH", KEY), ("JF_OH_Org", KEY), ("JF_RX_NKRateCurrency", TEXT), ("JF_BaseRate", RATE)
    ),
    "job_consol": _struct(
        ("JK_PK", KEY),
        ("JK_OA_ShippingLineAddress", KEY),
        ("JK_OA_ReceivingForwarderAddress", KEY),
        ("JK_OA_SendingForwarderAddress", KEY),
        ("JK_OA_DepartureCTOAddress", KEY),
        ("JK_OA_PackDepotAddress", KEY),
        ("JK_OA_ContainerYardEmptyPickupAddress", KEY),
        ("JK_UniqueConsignRef", TEXT),
        ("JK_MasterBillNum", TEXT),
        ("JK_AgentType", TEXT),
        ("JK_ConsolMode", TEXT),
        ("JK_TransportMode", TEXT),
        ("JK_PrepaidCollect", TEXT),
        ("JK_IsForwarding", FLAG),
        ("JK_IsCFS", FLAG),
        ("legs", ArrayType(LEG, True)),
    ),
    "job_con_ship_link": _struct(("JN_PK", KEY), ("JN_JS", KEY), ("JN_JK", KEY)),
    "custom_add_on_value": _struct(("XV_PK", KEY), ("XV_ParentID", KEY), ("XV_Name", TEXT), ("XV_Data", TEXT)),
    "org_header": _struct(
        ("OH_PK", KEY),
        ("OH_Code", TEXT),
        ("OH_FullName", TEXT),
        ("OH_IsActive", FLAG),
        ("addresses", ArrayType(ADDRESS, True)),
        ("cus_codes", ArrayType(CUS_CODE, True)),
    ),
    "ref_exchange_rate": _struct(
        ("RE_PK", KEY),
        ("RE_RX_NKExCurrency", TEXT),
        ("RE_ExRateType", TEXT),
        ("RE_StartDate", TS),
        ("RE_ExpiryDate", TS),
        ("RE_SellRate", RATE),
    ),
    "ref_code": _struct(
        ("kind", TEXT),
        ("tax", _struct(("AT_PK", KEY), ("AT_Code", TEXT))),
        ("charge", _struct(("AC_PK", KEY), ("AC_Code", TEXT), ("AC_ChargeGroup", TEXT))),
        ("charge_map", _struct(("Prefix", TEXT), ("AP_Code", TEXT), ("AR_Code", TEXT))),
        ("company", _struct(("GC_PK", KEY), ("GC_RX_NKLocalCurrency", TEXT), ("GC_RN_NKCountryCode", TEXT))),
        ("port", _struct(("RL_PK", KEY), ("RL_Code", TEXT), ("RL_PortName", TEXT), ("RL_RN_NKCountryCode", TEXT))),
        ("country", _struct(("RN_PK", KEY), ("RN_Code", TEXT), ("RN_Desc", TEXT))),
        ("unit", _struct(("Unit", TEXT), ("BaseUnit", TEXT), ("Factor", FACTOR))),
    ),
    "acc_document_intake": _struct(
        ("AI_PK", KEY),
        ("AI_AH", KEY),
        ("AI_ReceivedDate", TS),
        ("AI_Channel", TEXT),
        ("AI_HasOrderRef", FLAG),
        ("AI_QueryCount", INT),
    ),
    "charge_quote_line": _struct(("CQ_PK", KEY), ("CQ_AC", KEY), ("CQ_Text", TEXT)),
}

# Code columns: compared upper-cased and right-trimmed, and normalised that way
# when rows are cleaned. Free text (names, descriptions, numbers) is left alone.
CODE_COLUMNS: dict[str, list[str]] = {
    "job_shipment": [
        "JS_TransportMode",
        "JS_PackingMode",
        "JS_RL_NKOrigin",
        "JS_RL_NKDestination",
        "JS_UnitOfWeight",
        "JS_UnitOfVolume",
        "containers.ContainerType",
        "containers.Mode",
        "parties.Role",
    ],
    "job_header": [],
    "acc_transaction_header": ["AH_Ledger", "AH_TransactionType", "AH_InvoiceTerm"],
    "acc_transaction_lines": ["AL_RX_NKTransactionCurrency"],
    "job_charge": ["JR_RX_NKCostCurrency", "JR_RX_NKSellCurrency"],
    "job_ex_rate": ["JF_RX_NKRateCurrency"],
    "job_consol": ["JK_TransportMode", "legs.JW_RL_NKLoadPort", "legs.JW_RL_NKDiscPort"],
    "job_con_ship_link": [],
    "custom_add_on_value": [],
    "org_header": ["cus_codes.OK_CodeType"],
    "ref_exchange_rate": ["RE_RX_NKExCurrency", "RE_ExRateType"],
    "ref_code": [
        "kind",
        "tax.AT_Code",
        "charge.AC_Code",
        "company.GC_RX_NKLocalCurrency",
        "company.GC_RN_NKCountryCode",
        "port.RL_Code",
        "port.RL_RN_NKCountryCode",
        "country.RN_Code",
        "unit.Unit",
        "unit.BaseUnit",
    ],
}

# Tables that the reports read.
SOURCE_TABLES = list(CODE_COLUMNS)
