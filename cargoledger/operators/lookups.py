"""Lookups and joins the reports are composed of.

Many-to-one lookups are plain left joins on keys. Correlated "first matching
row" lookups become a top-1 per key followed by an equi-join. The two
non-equi lookups (reference rate by validity period, charge map by LIKE
pattern) run against fixed-size reference tables, broadcast behind a size
check, with an equi-join fallback for the period lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoledger.functions.text import contains_ci, like_pattern_regex, norm
from cargoledger.operators.top1 import top1_per_key

# Registration patterns of the two ledger exports: code type and 'contains' needle.
REGISTRATION_PROFILES = {"AP": ("LSC", "|400"), "AR": ("LSC", "300")}


def with_lines(
    docs: DataFrame,
    lines: DataFrame,
    doc_key: str = "AH_PK",
    line_doc: str = "AL_AH",
    on_matched=None,
) -> DataFrame:
    """Each document with its lines; a document without lines keeps one row
    with NULL line columns (a left join of documents to lines).

    Line counts per document are heavily skewed, and a left outer join cannot
    split a skewed right side. So documents with lines come from an inner join
    (which adaptive execution can split on either side), and documents without
    lines from an anti-join against the distinct document keys of the lines
    (one row per key, combined map-side). `on_matched`, if given, is applied
    to the documents with lines before the union, while they are still
    partitioned by document."""
    matched = docs.join(lines, docs[doc_key] == lines[line_doc], "inner")
    if on_matched is not None:
        matched = on_matched(matched)
    keys = lines.select(F.col(line_doc).alias("_doc")).where(F.col("_doc").isNotNull()).distinct()
    unmatched = docs.join(keys, docs[doc_key] == keys["_doc"], "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def job_invoice_lines(jobs: DataFrame, headers: DataFrame, lines: DataFrame, on_matched=None) -> DataFrame:
    """Documents whose job exists, each expanded into its current lines; a
    document without lines keeps one row with NULL line columns."""
    docs = headers.join(jobs, headers["AH_JH"] == jobs["JH_PK"], "inner")
    return with_lines(docs, lines, on_matched=on_matched)


def shipment_jobs(shipments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each shipment with all its jobs; a shipment without jobs keeps one row."""
    return shipments.join(jobs, shipments["JS_PK"] == jobs["JH_ParentID"], "left")


def registration_lookup(registrations: DataFrame, profile: str) -> DataFrame:
    """Per organisation, its lowest-key registration of the profile's code type
    whose number contains the profile's needle (case-insensitive)."""
    code_type, needle = REGISTRATION_PROFILES[profile]
    cand = registrations.where((norm("OK_CodeType") == code_type) & contains_ci("OK_CustomsRegNo", needle))
    return top1_per_key(cand, ["OH_PK"], [F.col("OK_PK").asc()])


def first_job_rate(job_rates: DataFrame) -> DataFrame:
    """Per (job, normalised currency), the rate row with the lowest key,
    whatever its rate or organisation. NULL currencies never match a line."""
    r = job_rates.where(F.col("JF_RX_NKRateCurrency").isNotNull()).withColumn(
        "_rate_currency", norm("JF_RX_NKRateCurrency")
    )
    return top1_per_key(r, ["JF_JH", "_rate_currency"], [F.col("JF_PK").asc()]).select(
        "JF_JH", "_rate_currency", "JF_PK", "JF_BaseRate"
    )


def job_rate_lookup(df: DataFrame, job_rates: DataFrame, job_col: str, currency_col: str) -> DataFrame:
    """Attach JF_PK and JF_BaseRate: the job's lowest-key rate in the row's currency."""
    r = first_job_rate(job_rates)
    cond = (df[job_col] == r["JF_JH"]) & (norm(df[currency_col]) == r["_rate_currency"])
    return df.join(r, cond, "left").drop("JF_JH", "_rate_currency")


def _month_starts(start: Column, end: Column) -> Column:
    return F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))


def rate_validity_lookup(
    df: DataFrame,
    rates: DataFrame,
    currency_col: str,
    at_col: str,
    keys: Sequence[str],
    rate_type: str = "BUY",
    broadcast_rates: bool = True,
) -> DataFrame:
    """Attach RE_PK and RE_SellRate of the reference rate of `rate_type` for
    the row's currency whose closed period [start, expiry] contains `at_col`.

    A NULL bound or time never matches, nor does a period that ends before it starts. Overlapping periods resolve to the
    latest start, then the earliest expiry, then the lowest rate (NULLs last),
    then the lowest key. `keys` must identify the rows of `df`.

    The rate table is a fixed-size reference table: broadcast, it is joined on
    currency with the period as a join condition, keeping df's partitioning so
    the top-1 per key needs no shuffle. Without broadcast, periods are exploded
    into months and joined on (currency, month), which spreads the few
    currencies over many partitions.
    """
    r = rates.where(
        (norm("RE_ExRateType") == rate_type)
        & F.col("RE_StartDate").isNotNull()
        & (F.col("RE_StartDate") <= F.col("RE_ExpiryDate"))
    ).select(
        norm("RE_RX_NKExCurrency").alias("_re_currency"),
        "RE_StartDate",
        "RE_ExpiryDate",
        "RE_PK",
        "RE_SellRate",
    )
    left = df.withColumn("_line_currency", norm(df[currency_col]))
    at = F.col(at_col)
    within = (at >= F.col("RE_StartDate")) & (at <= F.col("RE_ExpiryDate"))
    if broadcast_rates:
        joined = left.join(
            F.broadcast(r), (F.col("_line_currency") == F.col("_re_currency")) & within, "left"
        )
    else:
        r = r.withColumn("_month", F.explode(_month_starts(F.col("RE_StartDate"), F.col("RE_ExpiryDate"))))
        left = left.withColumn("_month", F.trunc(at, "month"))
        joined = left.join(
            r,
            (F.col("_line_currency") == F.col("_re_currency")) & (left["_month"] == r["_month"]) & within,
            "left",
        ).drop(r["_month"]).drop("_month")
    order = [
        F.col("RE_StartDate").desc_nulls_last(),
        F.col("RE_ExpiryDate").asc_nulls_last(),
        F.col("RE_SellRate").asc_nulls_last(),
        F.col("RE_PK").asc_nulls_last(),
    ]
    best = top1_per_key(joined, list(keys), order)
    return best.drop("_line_currency", "_re_currency", "RE_StartDate", "RE_ExpiryDate")


def charge_map_by_pattern(charge_codes: DataFrame, charge_map: DataFrame, max_patterns: int = 200_000) -> DataFrame:
    """Per charge-code row, the map row whose Prefix, read as a case-insensitive
    LIKE pattern ('%', '_', '[a-b]'), matches the whole code. An exact match
    wins, then the longest Prefix, then Prefix, then AP_Code (NULLs last).

    Map rows without wildcards can only match their own code, so they join on
    the normalised code (an equi-join at any size). Only wildcard patterns are
    matched row by row, with each code and never with ledger lines: they are
    broadcast if there are at most `max_patterns`, else Spark deals them out.
    Returns the charge columns plus Prefix and AP_Code (NULL when nothing matched).
    """
    from cargoledger.sources.tables import is_bounded

    m = charge_map.where(F.col("Prefix").isNotNull()).select("Prefix", "AP_Code")
    wild = F.rtrim("Prefix").rlike(r"[%_\[]")
    literal = m.where(~wild).withColumn("_key", norm("Prefix"))
    patterns = m.where(wild).withColumn("_regex", like_pattern_regex(F.rtrim("Prefix")))
    if is_bounded(patterns, max_patterns):
        patterns = F.broadcast(patterns)
    row = charge_codes.columns
    codes = charge_codes.withColumn("_code", norm("AC_Code"))
    exact = codes.join(literal, codes["_code"] == literal["_key"], "inner").select(*row, "Prefix", "AP_Code")
    fuzzy = codes.join(patterns, F.rlike(F.rtrim(F.col("AC_Code")), F.col("_regex")), "inner").select(
        *row, "Prefix", "AP_Code"
    )
    none = charge_codes.select(*row, F.lit(None).cast("string").alias("Prefix"), F.lit(None).cast("string").alias("AP_Code"))
    cand = exact.unionByName(fuzzy).unionByName(none)
    order = [
        F.col("Prefix").isNull().asc(),
        F.coalesce(norm("Prefix") == norm("AC_Code"), F.lit(False)).desc(),
        F.length("Prefix").desc_nulls_last(),
        F.col("Prefix").asc_nulls_last(),
        F.col("AP_Code").asc_nulls_last(),
    ]
    return top1_per_key(cand, row, order).select(*row, "Prefix", "AP_Code")


def charge_map_exact(charge_codes: DataFrame, charge_map: DataFrame) -> DataFrame:
    """Per charge-code row, the map row whose Prefix equals the code
    (normalised, no wildcards), lowest AR_Code first, NULLs last. Returns the
    charge columns plus Prefix and AR_Code (NULL when nothing matched)."""
    m = charge_map.where(F.col("Prefix").isNotNull()).select(
        "Prefix", "AR_Code", norm("Prefix").alias("_prefix")
    )
    m = top1_per_key(m, ["_prefix"], [F.col("AR_Code").asc_nulls_last(), F.col("Prefix").asc()])
    codes = charge_codes.withColumn("_code", norm("AC_Code"))
    return codes.join(m, codes["_code"] == m["_prefix"], "left").drop("_code", "_prefix")


def first_links(links: DataFrame) -> DataFrame:
    """Per shipment, its link with the lowest key (JN_JS, JN_PK, JN_JK)."""
    return top1_per_key(links.where(F.col("JN_JS").isNotNull()), ["JN_JS"], [F.col("JN_PK").asc()]).select(
        "JN_JS", "JN_PK", "JN_JK"
    )


def single_consol(shipments: DataFrame, links: DataFrame, consols: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each shipment row with JN_PK, its lowest-key link, and JK_PK, that link's
    consol (NULL when the shipment has no link or the consol does not exist),
    with the consol's columns in `carry`."""
    first = first_links(links)
    known = consols.select(F.col("JK_PK").alias("_jk"), *carry)
    first = first.join(known, first["JN_JK"] == known["_jk"], "left").select(
        "JN_JS", "JN_PK", F.col("_jk").alias("JK_PK"), *carry
    )
    return shipments.join(first, shipments["JS_PK"] == first["JN_JS"], "left").drop("JN_JS")


def charge_shipment_consols(
    charges: DataFrame, jobs: DataFrame, shipments: DataFrame, links: DataFrame, consols: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Charges whose job's parent shipment exists, one row per link of that
    shipment (NULL link and consol when it has none). Adds JH_*, the columns of
    `shipments` (JS_PK at least), JN_PK, JK_PK (NULL when the linked consol
    does not exist) and the consol's columns in `carry`."""
    j = jobs.select("JH_PK", "JH_ParentID", "JH_JobNum")
    s = shipments
    c = charges.join(j, charges["JR_JH"] == j["JH_PK"], "inner")
    c = c.join(s, c["JH_ParentID"] == s["JS_PK"], "inner")
    known = consols.select(F.col("JK_PK").alias("_jk"), *carry)
    ln = links.join(known, links["JN_JK"] == known["_jk"], "left").select(
        F.col("JN_JS"), "JN_PK", F.col("_jk").alias("JK_PK"), *carry
    )
    return c.join(ln, c["JS_PK"] == ln["JN_JS"], "left").drop("JN_JS")


AGENT_ROLES = {
    "ReceivingAgentCode": "JK_OA_ReceivingForwarderAddress",
    "SendingAgentCode": "JK_OA_SendingForwarderAddress",
    "CarrierCode": "JK_OA_ShippingLineAddress",
}


def address_owners(orgs: DataFrame) -> DataFrame:
    """(OA_PK, OH_Code): each address with its organisation's code, read from
    the organisation's own address list (no join)."""
    return orgs.select("OH_Code", F.explode("addresses").alias("a")).select(F.col("a.OA_PK").alias("OA_PK"), "OH_Code")


def address_organisation(consols: DataFrame, orgs: DataFrame, roles: dict[str, str] = AGENT_ROLES) -> DataFrame:
    """Per consol, the OH_Code of the organisation owning each referenced
    address: ReceivingAgentCode, SendingAgentCode, CarrierCode (NULL when the
    reference is NULL or unknown; an address belongs to one organisation).

    The references are unpivoted into (consol, role, address) rows, joined to
    the address owners once, and grouped back per consol."""
    return consols.select("JK_PK").join(agent_codes(consols, orgs, roles), "JK_PK", "left").select("JK_PK", *roles)


def agent_codes(consols: DataFrame, orgs: DataFrame, roles: dict[str, str] = AGENT_ROLES) -> DataFrame:
    """Per consol with at least one known referenced address: the owner's
    OH_Code per role. One join of the unpivoted references to the owners,
    then one grouping per consol."""
    refs = consols.select(
        "JK_PK",
        F.explode(F.array(*[F.struct(F.lit(name).alias("role"), F.col(col).alias("OA_PK")) for name, col in roles.items()])).alias("r"),
    ).select("JK_PK", "r.role", "r.OA_PK").where(F.col("OA_PK").isNotNull())
    hits = refs.join(address_owners(orgs), "OA_PK", "inner")
    return hits.groupBy("JK_PK").agg(*[F.min(F.when(F.col("role") == name, F.col("OH_Code"))).alias(name) for name in roles])


def port_country(
    df: DataFrame,
    ports: DataFrame,
    countries: DataFrame,
    origin: str = "JS_RL_NKOrigin",
    destination: str = "JS_RL_NKDestination",
    broadcast: bool = False,
) -> DataFrame:
    """Adds the origin and destination ports resolved to port and country
    rows (code, name and key of each). An unknown or NULL port leaves its six
    columns NULL; a port whose country is missing keeps its port columns."""
    pc = ports.join(
        countries, norm(ports["RL_RN_NKCountryCode"]) == norm(countries["RN_Code"]), "left"
    ).select(
        norm("RL_Code").alias("_port"), "RL_Code", "RL_PortName", "RL_PK", "RN_Code", "RN_Desc", "RN_PK"
    )
    pc = top1_per_key(pc, ["_port"], [F.col("RL_PK").asc(), F.col("RN_PK").asc_nulls_last()])
    if broadcast:
        pc = F.broadcast(pc)
    out = df
    for side, ref in (("Orig", origin), ("Dest", destination)):
        p = pc.select(
            F.col("_port").alias(f"_{side}_port"),
            F.col("RL_Code").alias(f"{side}UNLOCOCode"),
            F.col("RL_PortName").alias(f"{side}UNLOCOName"),
            F.col("RL_PK").alias(f"{side}UNLOCOPK"),
            F.col("RN_Code").alias(f"{side}CountryCode"),
            F.col("RN_Desc").alias(f"{side}CountryName"),
            F.col("RN_PK").alias(f"{side}CountryPK"),
        )
        out = out.join(p, norm(out[ref]) == p[f"_{side}_port"], "left").drop(f"_{side}_port")
    return out


def invoice_numbers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """(AL_PK, AH_TransactionNum) of current lines whose document exists."""
    return lines.select("AL_PK", "AL_AH").join(
        headers.select("AH_PK", "AH_TransactionNum"), F.col("AL_AH") == F.col("AH_PK"), "inner"
    ).select("AL_PK", "AH_TransactionNum")


def posted_invoice_numbers(
    charges: DataFrame, lines: DataFrame, headers: DataFrame, ap_line: str = "JR_AL_APLine", ar_line: str = "JR_AL_ARLine"
) -> DataFrame:
    """Per charge with at least one posted side whose line and document exist:
    JR_PK, APTransactionNum, ARTransactionNum.

    The two posted line ids of each charge are unpivoted (unposted, NULL ids
    dropped, so they cannot pile up in one partition), joined to the invoice
    numbers once and grouped back per charge."""
    sides = charges.select(
        "JR_PK",
        F.explode(F.array(
            F.struct(F.lit("AP").alias("side"), F.col(ap_line).alias("line")),
            F.struct(F.lit("AR").alias("side"), F.col(ar_line).alias("line")),
        )).alias("s"),
    ).select("JR_PK", "s.side", "s.line").where(F.col("line").isNotNull())
    numbers = invoice_numbers(lines, headers)
    hits = sides.join(numbers, sides["line"] == numbers["AL_PK"], "inner")
    return hits.groupBy("JR_PK").agg(
        F.max(F.when(F.col("side") == "AP", F.col("AH_TransactionNum"))).alias("APTransactionNum"),
        F.max(F.when(F.col("side") == "AR", F.col("AH_TransactionNum"))).alias("ARTransactionNum"),
    )


def attach_invoice_numbers(df: DataFrame, charges: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Adds APTransactionNum and ARTransactionNum to rows keyed by JR_PK: the
    invoice numbers of the current lines a charge's AP and AR sides were
    posted to (NULL when unposted, or line or document unknown)."""
    n = posted_invoice_numbers(charges, lines, headers).withColumnRenamed("JR_PK", "_jr_numbers")
    return df.join(n, df["JR_PK"] == n["_jr_numbers"], "left").drop("_jr_numbers")


def charge_invoice_numbers(charges: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per charge, the invoice numbers its AP and AR sides were posted to."""
    c = charges.select("JR_PK", "JR_AL_APLine", "JR_AL_ARLine")
    return attach_invoice_numbers(c.select("JR_PK"), c, lines, headers).select("JR_PK", "APTransactionNum", "ARTransactionNum")


def consol_routing_join(consols: DataFrame) -> DataFrame:
    """Every consol with each of its legs; a consol without legs keeps one row
    with NULL leg fields."""
    return consols.select("JK_PK", F.explode_outer("legs").alias("l")).select(
        "JK_PK", F.col("l.LegPK").alias("LegPK"), F.col("l.LegOrder").alias("LegOrder"), F.col("l.JW_Vessel").alias("JW_Vessel")
    )


def first_leg_columns() -> dict[str, Column]:
    """Vessel and Voyage of a consol row's first leg: lowest LegOrder (NULL
    last), then lowest LegPK; NULL without legs. Read from the nested leg list
    of the row, so it needs no shuffle."""
    keyed = F.transform(
        "legs",
        lambda l: F.struct(
            l["LegOrder"].isNull().alias("o_null"),
            l["LegOrder"].alias("o"),
            l["LegPK"].isNull().alias("k_null"),
            l["LegPK"].alias("k"),
            l["JW_Vessel"].alias("Vessel"),
            l["JW_VoyageFlight"].alias("Voyage"),
        ),
    )
    first = F.array_min(keyed)
    return {"Vessel": first["Vessel"], "Voyage": first["Voyage"]}


def first_consol_leg(consols: DataFrame) -> DataFrame:
    """Per consol with legs: Vessel and Voyage of its first leg."""
    cols = first_leg_columns()
    return consols.where(F.size("legs") > 0).select("JK_PK", *[c.alias(n) for n, c in cols.items()])


def role_lookup(df: DataFrame, dim: DataFrame, key: str, roles: Sequence[tuple[str, dict[str, str]]]) -> DataFrame:
    """One dimension joined once per role: each role is (foreign-key column,
    {dimension column: output name})."""
    for i, (fk, columns) in enumerate(roles):
        d = dim.select(F.col(key).alias(f"_role{i}"), *[F.col(c).alias(n) for c, n in columns.items()])
        df = df.join(d, df[fk] == d[f"_role{i}"], "left").drop(f"_role{i}")
    return df
