"""Shipment and consol side tables reduced to one row per key.

Containers, parties and routing legs are nested lists inside their shipment or
consol row, so every reduction here is a per-row expression over the list
(filter, transform, array_min, aggregate): no shuffle, no grouping. Custom
fields live in their own table and are reduced with one grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoledger.functions.text import norm

QTY_TYPE = "decimal(12,3)"
QTY_SUM_TYPE = "decimal(22,3)"
# Custom-field name prefix of the shipper's commercial invoice numbers.
COMMERCIAL_INVOICE_PREFIX = "Shipper's Commercial Invoice "


def _norm_x(c: Column) -> Column:
    return F.upper(F.rtrim(c))


# -- unit conversion ----------------------------------------------------------
def unit_factor_table(unit_factors: DataFrame, base_unit: str) -> DataFrame:
    """Unit -> factor to `base_unit`, one row per normalised unit."""
    from cargoledger.operators.top1 import top1_per_key

    f = unit_factors.where((norm("BaseUnit") == base_unit) & F.col("Unit").isNotNull()).select(
        norm("Unit").alias("_unit"), "Factor"
    )
    return top1_per_key(f, ["_unit"], [F.col("Factor").asc_nulls_last()])


def convert_quantity(
    df: DataFrame, factors: DataFrame, value: str, unit: str, base_unit: str, out: str, broadcast: bool = False
) -> DataFrame:
    """Adds `out`: value x factor of its unit to `base_unit`, rounded half away
    from zero to three places; NULL for a NULL value or unit, or an unknown
    unit. With `broadcast`, the (size-checked) factor table is broadcast."""
    f = unit_factor_table(factors, base_unit).withColumnRenamed("_unit", f"_unit_{out}").withColumnRenamed("Factor", f"_factor_{out}")
    if broadcast:
        f = F.broadcast(f)
    joined = df.join(f, norm(df[unit]) == f[f"_unit_{out}"], "left")
    return joined.withColumn(out, F.round(F.col(value) * F.col(f"_factor_{out}"), 3).cast(QTY_TYPE)).drop(
        f"_unit_{out}", f"_factor_{out}"
    )


# -- containers -----------------------------------------------------------------
def full_load_containers(containers: str | Column = "containers") -> Column:
    c = F.col(containers) if isinstance(containers, str) else containers
    return F.filter(c, lambda x: _norm_x(x["Mode"]) == "FCL")


def container_columns() -> dict[str, Column]:
    """Per shipment row: ContainerCount and TEUSum of its full-load (FCL)
    containers (NULL TEU skipped; NULL when every TEU is NULL), and
    ContainerInfo, 'n x TYPE' per distinct normalised container type of any
    mode joined by ', ' in ascending binary order of type (NULL without typed
    containers)."""
    fcl = full_load_containers()
    teu = F.aggregate(
        fcl,
        F.lit(None).cast(QTY_SUM_TYPE),
        lambda acc, x: F.when(x["TEU"].isNull(), acc).otherwise(
            (F.coalesce(acc, F.lit(0)) + x["TEU"]).cast(QTY_SUM_TYPE)
        ),
    )
    types = F.transform(
        F.filter("containers", lambda x: x["ContainerType"].isNotNull()), lambda x: _norm_x(x["ContainerType"])
    )
    parts = F.transform(
        F.array_sort(F.array_distinct(types)),
        lambda t: F.concat(F.size(F.filter(types, lambda y: y == t)).cast("string"), F.lit(" x "), t),
    )
    return {
        "ContainerCount": F.when(F.size(fcl) > 0, F.size(fcl).cast("bigint")),
        "TEUSum": teu,
        "ContainerInfo": F.when(F.size(types) > 0, F.array_join(parts, ", ")),
    }


def container_totals(shipments: DataFrame) -> DataFrame:
    """Per shipment with at least one full-load (FCL) container: ContainerCount and TEUSum."""
    c = container_columns()
    return shipments.where(F.size(full_load_containers()) > 0).select(
        "JS_PK", c["ContainerCount"].alias("ContainerCount"), c["TEUSum"].alias("TEUSum")
    )


def container_type_summary(shipments: DataFrame) -> DataFrame:
    """Per shipment with typed containers: 'n x TYPE' per distinct normalised
    type, joined by ', ' in ascending binary order of type."""
    info = container_columns()["ContainerInfo"]
    return shipments.where(info.isNotNull()).select("JS_PK", info.alias("ContainerInfo"))


# -- parties ----------------------------------------------------------------------
def party_pick(role: str) -> Column:
    """The shipment's party of `role` with the lowest PartyPK (NULL when none)."""
    keyed = F.transform(
        F.filter("parties", lambda p: _norm_x(p["Role"]) == role),
        lambda p: F.struct(
            p["PartyPK"].isNull().alias("k_null"), p["PartyPK"].alias("PartyPK"), p["OrgPK"].alias("OrgPK"),
            p["Contact"].alias("Contact"),
        ),
    )
    return F.array_min(keyed)


def shipment_party(shipments: DataFrame, orgs: DataFrame, roles: Sequence[str] = ("CRD", "CED")) -> DataFrame:
    """Per (shipment, role) with a party of that role: the lowest-key party,
    its OrgPK, and that organisation's OH_Code and FullName."""
    picks = [
        shipments.select("JS_PK", F.lit(r).alias("Role"), party_pick(r).alias("_p")).where(F.col("_p").isNotNull())
        for r in roles
    ]
    p = picks[0]
    for other in picks[1:]:
        p = p.unionByName(other)
    p = p.select("JS_PK", "Role", "_p.PartyPK", "_p.OrgPK")
    o = orgs.select(F.col("OH_PK").alias("_oh"), "OH_Code", F.col("OH_FullName").alias("FullName"))
    return p.join(o, p["OrgPK"] == o["_oh"], "left").drop("_oh")


def shipment_contacts(shipments: DataFrame) -> DataFrame:
    """Per shipment with a consignor (CRD) party: the contact on its lowest-key one."""
    p = party_pick("CRD")
    return shipments.where(p.isNotNull()).select("JS_PK", p["Contact"].alias("ContactConsignor"))


# -- consol legs ------------------------------------------------------------------
def main_legs(country: str) -> Column:
    """A consol's legs loading or discharging in `country`, or all its legs if none does."""
    c = country.upper()

    def matches(leg):
        return F.coalesce(
            (F.left(_norm_x(leg["JW_RL_NKLoadPort"]), F.lit(2)) == c)
            | (F.left(_norm_x(leg["JW_RL_NKDiscPort"]), F.lit(2)) == c),
            F.lit(False),
        )

    matched = F.filter("legs", matches)
    return F.when(F.size(matched) > 0, matched).otherwise(F.col("legs"))


def main_consol_legs(consols: DataFrame, country: str = "JP") -> DataFrame:
    """One row per main leg of each consol: JK_PK, LegPK."""
    return consols.select("JK_PK", F.explode(main_legs(country)).alias("l")).select("JK_PK", "l.LegPK")


MAIN_TRANSPORT_FIELDS = {
    "LoadPort": "JW_RL_NKLoadPort",
    "DischargePort": "JW_RL_NKDiscPort",
    "Vessel": "JW_Vessel",
    "Voyage": "JW_VoyageFlight",
    "JW_ETD": "JW_ETD",
    "JW_ETA": "JW_ETA",
    "JW_ATD": "JW_ATD",
    "JW_ATA": "JW_ATA",
}


def main_transport_columns(country: str = "JP") -> dict[str, Column]:
    """Per consol row: the minimum of each routing field over its main legs,
    each taken separately (NULLs skipped), so fields may come from different
    legs; NULL without legs."""
    legs = main_legs(country)

    def field(name: str):
        return lambda leg: leg[name]

    return {name: F.array_min(F.transform(legs, field(f))) for name, f in MAIN_TRANSPORT_FIELDS.items()}


def main_transport_summary(consols: DataFrame, country: str = "JP") -> DataFrame:
    """Per consol with main legs: the separate minimum of each routing field."""
    cols = main_transport_columns(country)
    return consols.where(F.size(main_legs(country)) > 0).select("JK_PK", *[c.alias(n) for n, c in cols.items()])


# -- custom fields ------------------------------------------------------------------
def custom_fields(custom_values: DataFrame, names: dict[str, str] | None = None, with_invoices: bool = True) -> DataFrame:
    """Per parent: for each requested field name (output column -> name,
    compared upper-cased and right-trimmed) the least non-NULL value in binary
    order, and TransactionNum, the commercial invoice numbers joined by ', '
    in (name, value) order. One grouped aggregation over the parent key."""
    names = names if names is not None else {"BurdenCode": "Burden Code", "Remarks": "Remarks"}
    aggs = [F.min(F.when(norm("XV_Name") == n.upper(), F.col("XV_Data"))).alias(c) for c, n in names.items()]
    if with_invoices:
        is_invoice = F.startswith(F.lower("XV_Name"), F.lit(COMMERCIAL_INVOICE_PREFIX.lower()))
        aggs.append(
            F.expr(
                "listagg(CASE WHEN lower(XV_Name) LIKE '"
                + COMMERCIAL_INVOICE_PREFIX.lower().replace("'", "''")
                + "%' THEN XV_Data END, ', ') WITHIN GROUP (ORDER BY XV_Name, XV_Data)"
            ).alias("TransactionNum")
        )
        aggs.append(F.max(is_invoice.cast("int")).alias("_has_invoice"))
    return custom_values.groupBy("XV_ParentID").agg(*aggs)


def custom_field(custom_values: DataFrame) -> DataFrame:
    """Per parent with a Burden Code or Remarks field: BurdenCode and Remarks."""
    wanted = norm("XV_Name").isin("BURDEN CODE", "REMARKS")
    return custom_fields(custom_values.where(wanted), with_invoices=False).select("XV_ParentID", "BurdenCode", "Remarks")


def commercial_invoice_list(custom_values: DataFrame) -> DataFrame:
    """Per parent with a commercial-invoice field: the non-NULL invoice numbers
    joined by ', ' ordered by field name then value (NULL when all are NULL)."""
    is_invoice = F.startswith(F.lower("XV_Name"), F.lit(COMMERCIAL_INVOICE_PREFIX.lower()))
    return custom_fields(custom_values.where(is_invoice), names={}).select("XV_ParentID", "TransactionNum")
