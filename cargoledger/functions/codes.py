"""Code mappings and classifications used by the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargoledger.functions.text import col, norm

# Tax-code recoding of the payables export: source code -> exported code.
AP_TAX_CODES = {
    "SVC": "PS-8",
    "SVCLOW": "PS-6",
    "SVCEXT": "",
    "SVCNOTAPP": "",
    "SVCREV": "SV-8",
    "SVCREVLOW": "SV-6",
    "SVCREVEXT": "",
    "FREESVC": "SV-0",
}

# Tax-code recoding of the receivables export: source code -> exported code.
AR_TAX_CODES = {
    "SVC": "SV-8",
    "SVCLOW": "SV-6",
    "SVCEXT": "ESV-6_1",
    "SVCNOTAPP": "SV-0",
    "SVCREV": "SV-8",
    "SVCREVLOW": "SV-6",
    "SVCREVEXT": "ESV-6_1",
    "FREESVC": "SV-0",
}

TAX_CODE_MAPS = {"AP": AP_TAX_CODES, "AR": AR_TAX_CODES}

# Weight and volume units that make a shipment "imperial" for its chargeable unit.
IMPERIAL_WEIGHT_UNITS = ["LB", "OZ", "LT", "OT"]
IMPERIAL_VOLUME_UNITS = ["CF", "CY", "CI"]
# Transport modes whose chargeable unit is a volume (sea, sea-air, rail).
VOLUME_MODES = ["SEA", "FSA", "RAI"]


def map_tax_code(code: str | Column, mapping: dict[str, str]) -> Column:
    """Recode a tax code by a fixed mapping; other codes come out normalised."""
    c = norm(code)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def chargeable_unit(mode: str | Column, weight_unit: str | Column, volume_unit: str | Column) -> Column:
    """Chargeable unit from transport mode and the imperial-ness of the units."""
    imperial = F.coalesce(
        norm(weight_unit).isin(IMPERIAL_WEIGHT_UNITS) & norm(volume_unit).isin(IMPERIAL_VOLUME_UNITS),
        F.lit(False),
    )
    by_volume = F.coalesce(norm(mode).isin(VOLUME_MODES), F.lit(False))
    return (
        F.when(by_volume & imperial, F.lit("CF"))
        .when(by_volume, F.lit("M3"))
        .when(imperial, F.lit("LB"))
        .otherwise(F.lit("KG"))
    )


def shipment_direction(country: str | Column, origin: str | Column, destination: str | Column) -> Column:
    """DOM, EXP, IMP or CROSS from the company country and the ports' countries."""
    c = norm(country)
    o = F.left(norm(origin), F.lit(2))
    d = F.left(norm(destination), F.lit(2))
    is_o = F.coalesce(c == o, F.lit(False))
    is_d = F.coalesce(c == d, F.lit(False))
    return (
        F.when(is_o & is_d, F.lit("DOM"))
        .when(is_o, F.lit("EXP"))
        .when(is_d, F.lit("IMP"))
        .otherwise(F.lit("CROSS"))
    )


def any_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def flag(c: str | Column) -> Column:
    """A nullable flag read as a plain boolean: NULL counts as false."""
    return F.coalesce(col(c), F.lit(False))
