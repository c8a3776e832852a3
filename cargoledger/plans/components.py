"""Building blocks of the reports, each runnable on its own over a folder of tables.

Every `run_<name>(spark, location)` reads the tables it needs and returns the
block's result with its documented columns, using the same operators the
reports use. They make each step of a report checkable in isolation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.functions.codes import TAX_CODE_MAPS, chargeable_unit, map_tax_code, shipment_direction
from cargoledger.functions.money import base_rate, convert_to_home, format_amount, todays_rate
from cargoledger.functions.text import after_first_pipe, before_first_pipe, charge_description_parts, norm, payment_terms, yes_no
from cargoledger.operators import filters, logistics, lookups, rates, totals
from cargoledger.operators.top1 import top1_per_key
from cargoledger.sources.tables import Tables

HOME_LEDGER_CURRENCY = "MYR"
HOME_SHEET_CURRENCY = "JPY"
# Default parameters of the stand-alone blocks.
DEFAULT_COMPANY = 2300000000002
DEFAULT_ORGANISATION = 10900000000000
DEFAULT_FROM = datetime(2022, 1, 1)
DEFAULT_TO = datetime(2023, 12, 31)
DEFAULT_COUNTRY = "JP"


# -- filters ------------------------------------------------------------------
def run_invoice_date_range(spark: SparkSession, location: str) -> DataFrame:
    """Documents invoiced from 2022-01-01 to the end of 2023-12-31 (upper bound plus one day, not truncated)."""
    h = Tables(spark, location).headers
    return filters.invoice_date_range(h, "AH_InvoiceDate", DEFAULT_FROM, DEFAULT_TO).select("AH_PK", "AH_InvoiceDate")


def run_optional_key_filter(spark: SparkSession, location: str) -> DataFrame:
    """Documents of organisation 10900000000000, which must exist; every document when no organisation is given."""
    t = Tables(spark, location)
    return filters.optional_key_filter(t.headers, "AH_OH", DEFAULT_ORGANISATION, t.orgs, "OH_PK").select("AH_PK", "AH_OH")


def run_ledger_scope(spark: SparkSession, location: str) -> DataFrame:
    """Receivables invoices of the MYR company, with normalised ledger and type."""
    h = Tables(spark, location).headers
    return filters.ledger_scope(h, DEFAULT_COMPANY, "AR", "INV").select(
        "AH_PK", norm("AH_Ledger").alias("AH_Ledger"), norm("AH_TransactionType").alias("AH_TransactionType")
    )


def run_select_shipments(spark: SparkSession, location: str) -> DataFrame:
    """Every shipment (the ALL selection)."""
    return filters.select_shipments(Tables(spark, location).shipments, filters.ALL).select("JS_PK")


def run_active_shipments(spark: SparkSession, location: str) -> DataFrame:
    """Shipments not cancelled and CFS-registered, forward-registered, or booked but not shipping."""
    return filters.active_shipments(Tables(spark, location).shipments).select("JS_PK")


def run_pattern_filter(spark: SparkSession, location: str) -> DataFrame:
    """LSC registrations whose number contains '|400', case-insensitively."""
    regs = Tables(spark, location).org_registrations
    return filters.pattern_filter(regs, "OK_CustomsRegNo", "|400", "OK_CodeType", "LSC").select(
        "OH_PK", "OK_PK", "OK_CustomsRegNo"
    )


# -- lookups ------------------------------------------------------------------
def run_top1_per_key(spark: SparkSession, location: str) -> DataFrame:
    """Each organisation's registration with the lowest key, of any type."""
    regs = Tables(spark, location).org_registrations
    return top1_per_key(regs, ["OH_PK"], [F.col("OK_PK").asc_nulls_last()]).select(
        "OH_PK", "OK_PK", "OK_CodeType", "OK_CustomsRegNo"
    )


def run_job_invoice_lines(spark: SparkSession, location: str) -> DataFrame:
    """Documents with an existing job expanded into their current lines; documents without lines keep one row."""
    t = Tables(spark, location)
    x = lookups.job_invoice_lines(t.jobs.select("JH_PK"), t.headers.select("AH_PK", "AH_JH"), t.lines_of("AL_PK", "AL_AH"))
    return x.select("AH_PK", "JH_PK", "AL_PK")


def run_dimension_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Tax code, charge code and charge group of every current line."""
    t = Tables(spark, location)
    x = t.lines_of("AL_PK", "AL_AT", "AL_AC")
    tax = t.small(t.tax_codes.select("AT_PK", "AT_Code"))
    codes = t.small(t.charge_codes.select("AC_PK", "AC_Code", "AC_ChargeGroup"))
    x = x.join(tax, x["AL_AT"] == tax["AT_PK"], "left").join(codes, x["AL_AC"] == codes["AC_PK"], "left")
    return x.select("AL_PK", "AT_Code", "AC_Code", "AC_ChargeGroup")


def run_role_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Cost and sell tax codes, creditor and debtor code and name of every charge."""
    t = Tables(spark, location)
    x = lookups.role_lookup(
        t.charges, t.small(t.tax_codes), "AT_PK",
        [("JR_AT_CostGSTRate", {"AT_Code": "CostTaxCode"}), ("JR_AT_SellGSTRate", {"AT_Code": "SellTaxCode"})],
    )
    x = lookups.role_lookup(
        x, t.orgs.select("OH_PK", "OH_Code", "OH_FullName"), "OH_PK",
        [
            ("JR_OH_CostAccount", {"OH_Code": "CreditorCode", "OH_FullName": "CreditorName"}),
            ("JR_OH_SellAccount", {"OH_Code": "DebtorCode", "OH_FullName": "DebtorName"}),
        ],
    )
    return x.select("JR_PK", "CostTaxCode", "SellTaxCode", "CreditorCode", "CreditorName", "DebtorCode", "DebtorName")


def run_address_organisation(spark: SparkSession, location: str) -> DataFrame:
    """Receiving agent, sending agent and carrier codes of every consol."""
    t = Tables(spark, location)
    return lookups.address_organisation(t.consols, t.orgs)


def run_port_country(spark: SparkSession, location: str) -> DataFrame:
    """Origin and destination ports of every shipment resolved to port and country rows."""
    t = Tables(spark, location)
    s = t.shipments.select("JS_PK", "JS_RL_NKOrigin", "JS_RL_NKDestination")
    pc = lookups.port_country(s, t.ports, t.countries, broadcast=t.reference_is_small())
    cols = ["JS_PK"]
    for side in ("Orig", "Dest"):
        cols += [f"{side}UNLOCOCode", f"{side}UNLOCOName", f"{side}UNLOCOPK", f"{side}CountryCode", f"{side}CountryName", f"{side}CountryPK"]
    return pc.select(*cols)


def run_charge_invoice_numbers(spark: SparkSession, location: str) -> DataFrame:
    """Invoice numbers of the ledger lines each charge's AP and AR sides were posted to."""
    t = Tables(spark, location)
    return lookups.charge_invoice_numbers(t.charges, t.lines_of("AL_PK", "AL_AH"), t.headers)


def run_charge_shipment_consols(spark: SparkSession, location: str) -> DataFrame:
    """Every charge with each consol link of its job's shipment."""
    t = Tables(spark, location)
    x = lookups.charge_shipment_consols(t.charges.select("JR_PK", "JR_JH"), t.jobs, t.shipments.select("JS_PK"), t.links, t.consols)
    return x.select("JR_PK", "JS_PK", "JN_PK", "JK_PK")


def run_shipment_jobs(spark: SparkSession, location: str) -> DataFrame:
    """Every shipment with all of its jobs."""
    t = Tables(spark, location)
    return lookups.shipment_jobs(t.shipments.select("JS_PK"), t.jobs.select("JH_PK", "JH_ParentID")).select("JS_PK", "JH_PK")


def run_consol_routing_join(spark: SparkSession, location: str) -> DataFrame:
    """Every consol with each routing leg; consols without legs keep one row."""
    return lookups.consol_routing_join(Tables(spark, location).consols)


def lines_with_documents(t: Tables) -> DataFrame:
    """Current lines with their document's job, post date, ledger and type (left join)."""
    h = t.headers.select("AH_PK", "AH_JH", "AH_PostDate", "AH_Ledger", "AH_TransactionType", "AH_GC")
    x = t.lines
    return x.join(h, x["AL_AH"] == h["AH_PK"], "left")


def run_job_rate_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Each current line's lowest-key job rate in the line currency."""
    t = Tables(spark, location)
    x = lookups.job_rate_lookup(lines_with_documents(t), t.job_rates, "AH_JH", "AL_RX_NKTransactionCurrency")
    return x.select("AL_PK", "JF_PK", "JF_BaseRate")


def run_registration_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Each organisation's lowest-key LSC registration matching the AP and the AR pattern."""
    regs = Tables(spark, location).org_registrations
    parts = [
        lookups.registration_lookup(regs, p).select("OH_PK", F.lit(p).alias("profile"), "OK_PK", "OK_CustomsRegNo")
        for p in ("AP", "AR")
    ]
    return parts[0].unionByName(parts[1])


def run_rate_validity_lookup(spark: SparkSession, location: str) -> DataFrame:
    """The reference BUY rate valid at each current line's post date."""
    t = Tables(spark, location)
    x = lookups.rate_validity_lookup(
        lines_with_documents(t), t.reference_rates, "AL_RX_NKTransactionCurrency", "AH_PostDate", ["AL_PK"],
        broadcast_rates=t.reference_is_small(),
    )
    return x.select("AL_PK", "RE_PK", "RE_SellRate")


def run_charge_map_by_pattern(spark: SparkSession, location: str) -> DataFrame:
    """AP account code of every charge code through stored LIKE patterns."""
    t = Tables(spark, location)
    codes = t.charge_codes
    return lookups.charge_map_by_pattern(codes, t.charge_map).select("AC_PK", "Prefix", "AP_Code")


def run_charge_map_exact(spark: SparkSession, location: str) -> DataFrame:
    """AR account code of every charge code by exact prefix match."""
    t = Tables(spark, location)
    codes = t.charge_codes
    return lookups.charge_map_exact(codes, t.charge_map).select("AC_PK", "Prefix", "AR_Code")


def run_single_consol(spark: SparkSession, location: str) -> DataFrame:
    """Each shipment's lowest-key consol link and its consol."""
    t = Tables(spark, location)
    return lookups.single_consol(t.shipments.select("JS_PK"), t.links, t.consols).select("JS_PK", "JN_PK", "JK_PK")


def run_first_consol_leg(spark: SparkSession, location: str) -> DataFrame:
    """Vessel and voyage of each consol's first routing leg."""
    return lookups.first_consol_leg(Tables(spark, location).consols)


# -- shipments and consols ------------------------------------------------------
def run_convert_weights(spark: SparkSession, location: str) -> DataFrame:
    """Each shipment's actual weight in kilograms."""
    t = Tables(spark, location)
    s = t.shipments.select("JS_PK", "JS_ActualWeight", "JS_UnitOfWeight")
    return logistics.convert_quantity(s, t.unit_factors, "JS_ActualWeight", "JS_UnitOfWeight", "KG", "EquivalentWeight", t.reference_is_small()).select("JS_PK", "EquivalentWeight")


def run_convert_volumes(spark: SparkSession, location: str) -> DataFrame:
    """Each shipment's actual volume in cubic metres."""
    t = Tables(spark, location)
    s = t.shipments.select("JS_PK", "JS_ActualVolume", "JS_UnitOfVolume")
    return logistics.convert_quantity(s, t.unit_factors, "JS_ActualVolume", "JS_UnitOfVolume", "M3", "EquivalentVolume", t.reference_is_small()).select("JS_PK", "EquivalentVolume")


def run_container_totals(spark: SparkSession, location: str) -> DataFrame:
    """Full-load container count and TEU of each shipment."""
    return logistics.container_totals(Tables(spark, location).shipments)


def run_container_type_summary(spark: SparkSession, location: str) -> DataFrame:
    """Container counts by type of each shipment, as text."""
    return logistics.container_type_summary(Tables(spark, location).shipments)


def run_shipment_party(spark: SparkSession, location: str) -> DataFrame:
    """Each shipment's consignor and consignee party with organisation code and name."""
    t = Tables(spark, location)
    return logistics.shipment_party(t.shipments, t.orgs)


def run_shipment_contacts(spark: SparkSession, location: str) -> DataFrame:
    """Contact on each shipment's chosen consignor party."""
    return logistics.shipment_contacts(Tables(spark, location).shipments)


def run_main_consol_legs(spark: SparkSession, location: str) -> DataFrame:
    """Each consol's main legs for Japan."""
    return logistics.main_consol_legs(Tables(spark, location).consols, DEFAULT_COUNTRY)


def run_main_transport_summary(spark: SparkSession, location: str) -> DataFrame:
    """Separate minimum of each routing field over each consol's main legs for Japan."""
    return logistics.main_transport_summary(Tables(spark, location).consols, DEFAULT_COUNTRY)


def run_custom_field(spark: SparkSession, location: str) -> DataFrame:
    """Burden Code and Remarks custom fields of each parent."""
    return logistics.custom_field(Tables(spark, location).custom_values)


def run_commercial_invoice_list(spark: SparkSession, location: str) -> DataFrame:
    """Commercial invoice numbers of each parent, joined by ', '."""
    return logistics.commercial_invoice_list(Tables(spark, location).custom_values)


def run_chargeable_units(spark: SparkSession, location: str) -> DataFrame:
    """Chargeable unit of each shipment from mode and units."""
    s = Tables(spark, location).shipments
    return s.select("JS_PK", chargeable_unit("JS_TransportMode", "JS_UnitOfWeight", "JS_UnitOfVolume").alias("ActualChargeableUnits"))


def run_yes_no_flags(spark: SparkSession, location: str) -> DataFrame:
    """Shipment and single-consol flags of each shipment as Y or N."""
    t = Tables(spark, location)
    one = lookups.single_consol(t.shipments.select("JS_PK"), t.links, t.consols)
    c = t.consols.select(F.col("JK_PK").alias("_jk"), "JK_IsForwarding", "JK_IsCFS")
    s = t.shipments.select("JS_PK", "JS_IsCFSRegistered", "JS_IsForwardRegistered", "JS_IsBooking")
    x = s.join(one, "JS_PK", "left").join(c, F.col("JK_PK") == F.col("_jk"), "left")
    return x.select(
        "JS_PK",
        yes_no("JS_IsCFSRegistered").alias("ShipmentIsCFSRegistered"),
        yes_no("JS_IsForwardRegistered").alias("ShipmentIsForwardRegistered"),
        yes_no("JS_IsBooking").alias("ShipmentIsBooking"),
        yes_no("JK_IsForwarding").alias("ConsolIsForwarding"),
        yes_no("JK_IsCFS").alias("ConsolIsCFS"),
    )


def run_report_projection(spark: SparkSession, location: str) -> DataFrame:
    """The shipment part of the header layout: renamed, repeated and constant columns."""
    from cargoledger.operators.projection import report_projection

    layout = [
        ("JobShipmentPK", "JS_PK"),
        ("ShipmentID", "JS_UniqueConsignRef"),
        ("ShipmentRef", "JS_UniqueConsignRef"),
        ("HouseBill", "JS_HouseBill"),
        ("ActualWeight", "JS_ActualWeight"),
        ("UnitOfWeight", "JS_UnitOfWeight"),
        ("EquivalentWeightUnits", F.lit("KG")),
        ("ActualVolume", "JS_ActualVolume"),
        ("UnitOfVolume", "JS_UnitOfVolume"),
        ("EquivalentVolumeUnits", F.lit("M3")),
    ]
    return report_projection(Tables(spark, location).shipments, layout)


# -- rates ----------------------------------------------------------------------
def run_dedupe_job_rates(spark: SparkSession, location: str) -> DataFrame:
    """One exchange rate per job and currency: the highest-key one."""
    return rates.dedupe_job_rates(Tables(spark, location).job_rates)


def run_rank_job_currencies(spark: SparkSession, location: str) -> DataFrame:
    """Slot numbers of each job's deduplicated currencies in alphabetical order."""
    d = rates.dedupe_job_rates(Tables(spark, location).job_rates)
    return rates.rank_job_currencies(d).select("JF_JH", "currency", F.col("slot").cast("int").alias("slot"))


def run_job_rate_slots(spark: SparkSession, location: str) -> DataFrame:
    """Each job's rates pivoted into six slots of rate, currency and organisation name."""
    t = Tables(spark, location)
    return rates.job_rate_slots(t.job_rates, t.orgs)


def run_rate_labels(spark: SparkSession, location: str) -> DataFrame:
    """Each job's six rate labels such as 'USD : JPY 151.24'."""
    t = Tables(spark, location)
    return rates.rate_labels(rates.job_rate_slots(t.job_rates, t.orgs), HOME_SHEET_CURRENCY)


# -- line amounts -----------------------------------------------------------------
def line_amounts(t: Tables) -> DataFrame:
    """Current lines with document fields, job rate and reference rate attached."""
    x = lookups.job_rate_lookup(lines_with_documents(t), t.job_rates, "AH_JH", "AL_RX_NKTransactionCurrency")
    return lookups.rate_validity_lookup(
        x, t.reference_rates, "AL_RX_NKTransactionCurrency", "AH_PostDate", ["AL_PK"],
        broadcast_rates=t.reference_is_small(),
    )


def run_convert_line_amounts(spark: SparkSession, location: str) -> DataFrame:
    """Each current line's line amount in MYR at its job rate."""
    t = Tables(spark, location)
    x = lookups.job_rate_lookup(lines_with_documents(t), t.job_rates, "AH_JH", "AL_RX_NKTransactionCurrency")
    return x.select(
        "AL_PK",
        convert_to_home("AL_LineAmount", "AL_RX_NKTransactionCurrency", "JF_BaseRate", HOME_LEDGER_CURRENCY).alias("LocalAmount"),
    )


def run_effective_rates(spark: SparkSession, location: str) -> DataFrame:
    """Base rate (job rate) and today's rate (reference rate at posting) of each current line."""
    x = line_amounts(Tables(spark, location))
    cur = "AL_RX_NKTransactionCurrency"
    return x.select(
        "AL_PK",
        base_rate(cur, "JF_BaseRate", HOME_LEDGER_CURRENCY).alias("BaseRate"),
        todays_rate(cur, "RE_SellRate", HOME_LEDGER_CURRENCY).alias("TodaysRate"),
    )


def run_unsigned_amounts(spark: SparkSession, location: str) -> DataFrame:
    """Unsigned line total and MYR amount of each payables line; tax keeps its sign."""
    t = Tables(spark, location)
    x = lookups.job_rate_lookup(lines_with_documents(t), t.job_rates, "AH_JH", "AL_RX_NKTransactionCurrency")
    x = x.where(norm("AH_Ledger") == "AP")
    local = convert_to_home("AL_LineAmount", "AL_RX_NKTransactionCurrency", "JF_BaseRate", HOME_LEDGER_CURRENCY)
    return x.select(
        "AL_PK", F.abs("AL_OSAmount").alias("LineTotal"), F.abs(local).alias("LocalAmount"), F.col("AL_GSTVAT").alias("LocalTaxAmount")
    )


# -- codes ------------------------------------------------------------------------
def run_map_tax_codes(spark: SparkSession, location: str) -> DataFrame:
    """Tax codes recoded for the AP and AR ledgers."""
    t = Tables(spark, location)
    tax = t.ref_code.where(norm("kind") == "TAX").select("tax.*")
    parts = [
        tax.select("AT_PK", F.lit(ledger).alias("ledger"), map_tax_code("AT_Code", mapping).alias("MappedTaxCode"))
        for ledger, mapping in TAX_CODE_MAPS.items()
    ]
    return parts[0].unionByName(parts[1])


def run_flag_unmapped_charges(spark: SparkSession, location: str) -> DataFrame:
    """AP and AR account codes of every charge code, with ERROR where unmapped."""
    t = Tables(spark, location)
    ap = lookups.charge_map_by_pattern(t.charge_codes, t.charge_map).drop("Prefix")
    both = lookups.charge_map_exact(ap, t.charge_map)
    return both.select(
        "AC_PK",
        F.coalesce("AP_Code", F.lit("ERROR")).alias("APMappedCode"),
        F.col("AR_Code").alias("ARMappedCode"),
        F.when(F.col("AR_Code").isNull(), F.lit("ERROR")).alias("ARError"),
    )


def run_payment_terms(spark: SparkSession, location: str) -> DataFrame:
    """Payment terms of each document as CASH, '<days> DAYS' or nothing."""
    h = Tables(spark, location).headers
    return h.select("AH_PK", payment_terms("AH_InvoiceTerm", "AH_InvoiceTermDays").alias("InvoiceTerms"))


def run_split_registration(spark: SparkSession, location: str) -> DataFrame:
    """Each registration number cut at its first pipe, both ways."""
    regs = Tables(spark, location).org_registrations
    return regs.select(
        "OK_PK", after_first_pipe("OK_CustomsRegNo").alias("AfterPipe"), before_first_pipe("OK_CustomsRegNo").alias("BeforePipe")
    )


def run_parse_charge_descriptions(spark: SparkSession, location: str) -> DataFrame:
    """Name, quantity and unit-price parts of each charge description."""
    c = Tables(spark, location).charges
    parts = charge_description_parts("JR_Desc")
    return c.select("JR_PK", *[v.alias(k) for k, v in parts.items()])


def run_shipment_direction(spark: SparkSession, location: str) -> DataFrame:
    """Trade direction of each charge's shipment from its company's country."""
    t = Tables(spark, location)
    j = t.jobs.select("JH_PK", "JH_ParentID")
    s = t.shipments.select("JS_PK", "JS_RL_NKOrigin", "JS_RL_NKDestination")
    x = t.charges.select("JR_PK", "JR_JH", "JR_GC").join(j, F.col("JR_JH") == F.col("JH_PK"), "inner")
    x = x.join(s, F.col("JH_ParentID") == F.col("JS_PK"), "inner")
    comp = t.small(t.companies.select("GC_PK", "GC_RN_NKCountryCode"))
    x = x.join(comp, F.col("JR_GC") == F.col("GC_PK"), "left")
    return x.select(
        "JR_PK", "JS_PK", shipment_direction("GC_RN_NKCountryCode", "JS_RL_NKOrigin", "JS_RL_NKDestination").alias("ShipmentDirection")
    )


def run_format_amounts(spark: SparkSession, location: str) -> DataFrame:
    """Charge amounts as report text."""
    c = Tables(spark, location).charges
    return c.select(
        "JR_PK",
        format_amount("JR_OSCostAmt").alias("OSCostAmount"),
        format_amount("JR_LocalCostAmt").alias("LocalCostAmount"),
        format_amount("JR_OSSellAmt").alias("OSSellAmount"),
        format_amount("JR_LocalSellAmt").alias("LocalSellAmount"),
    )


# -- totals -------------------------------------------------------------------------
def sheet_rows(t: Tables) -> DataFrame:
    """Charge x consol-link rows with the charge group key, for the totals."""
    x = lookups.charge_shipment_consols(t.charges, t.jobs, t.shipments.select("JS_PK"), t.links, t.consols)
    codes = t.small(t.charge_codes.select("AC_PK", "AC_ChargeGroup"))
    x = x.join(codes, x["JR_AC"] == codes["AC_PK"], "left")
    return x.withColumn("ChargeGroup", norm("AC_ChargeGroup"))


def run_currency_split_totals(spark: SparkSession, location: str) -> DataFrame:
    """Home-currency OS and other-currency local totals per shipment and charge group."""
    g = totals.group_totals(sheet_rows(Tables(spark, location)), HOME_SHEET_CURRENCY, "JS_PK", "ChargeGroup")
    return g.select(
        "JS_PK", "ChargeGroup", "TotalOSCostAmount_JPY", "TotalLocalCostAmount_JPY", "TotalOSSellAmount_JPY", "TotalSellLocalAmount_JPY"
    )


def run_charge_group_subtotals(spark: SparkSession, location: str) -> DataFrame:
    """Cost and sell subtotals per shipment and charge group."""
    g = totals.group_totals(sheet_rows(Tables(spark, location)), HOME_SHEET_CURRENCY, "JS_PK", "ChargeGroup")
    return g.select("JS_PK", "ChargeGroup", "CostSubTotal", "SellSubTotal")


def run_shipment_grand_totals(spark: SparkSession, location: str) -> DataFrame:
    """Local sell and cost totals per shipment over its charge-sheet rows."""
    g = totals.group_totals(sheet_rows(Tables(spark, location)), HOME_SHEET_CURRENCY, "JS_PK", "ChargeGroup")
    return totals.grand_totals(g, "JS_PK")
