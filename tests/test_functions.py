"""Column expressions on small hand-made rows, odd ones included."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cargoledger.functions.codes import AP_TAX_CODES, AR_TAX_CODES, chargeable_unit, map_tax_code, shipment_direction
from cargoledger.functions.money import base_rate, convert_to_home, format_amount, todays_rate
from cargoledger.functions.text import (
    after_first_pipe,
    before_first_pipe,
    charge_description_parts,
    like_pattern_regex,
    norm,
    payment_terms,
    yes_no,
)


def rows(spark, data, schema):
    return spark.createDataFrame(data, schema)


def test_charge_description_parts(spark):
    cases = [
        ("FREIGHT - 2 CBM @ USD 50/CBM", "FREIGHT ", "2 CBM", "USD 50"),
        ("HANDLING", "HANDLING", None, None),
        ("D/O FEE - 1 @ 50/BL", "D/O FEE ", "1", None),
        ("X-RAY - 3 @ 10/PC", "X", "RAY - 3", "10"),
        ("FEE -@/KG", "FEE ", None, None),
        ("FEE - @ /KG", "FEE ", "", ""),
        ("FEE @ 5/KG", "FEE @ 5/KG", None, "5"),
        (None, None, None, None),
    ]
    df = rows(spark, [(c[0],) for c in cases], "d string")
    parts = charge_description_parts("d")
    got = df.select("d", *[v.alias(k) for k, v in parts.items()]).collect()
    assert {(r.d, r.CostDesc, r.Quantity, r.UnitPrice) for r in got} == set(cases)


def test_convert_to_home_and_rates(spark):
    cases = [
        ("MYR", Decimal("-100"), Decimal("4"), Decimal("-100.0000"), Decimal("1")),
        ("USD", Decimal("-100"), Decimal("4"), Decimal("-25.0000"), Decimal("4")),
        ("USD", Decimal("100"), Decimal("3"), Decimal("33.3333"), Decimal("3")),
        ("USD", Decimal("100"), Decimal("0"), Decimal("100.0000"), Decimal("0")),
        ("USD", Decimal("100"), None, Decimal("100.0000"), Decimal("1")),
        ("usd ", Decimal("2"), Decimal("3"), Decimal("0.6667"), Decimal("3")),
        ("myr ", Decimal("7"), Decimal("3"), Decimal("7.0000"), Decimal("1")),
        (None, None, None, None, Decimal("1")),
    ]
    df = rows(spark, [c[:3] for c in cases], "cur string, amt decimal(19,4), rate decimal(18,9)")
    got = df.select(
        "cur", "amt", "rate",
        convert_to_home("amt", "cur", "rate", "MYR").alias("local"),
        base_rate("cur", "rate", "MYR").alias("base"),
    ).collect()
    want = {(c[0], c[1], c[2]): (c[3], c[4]) for c in cases}
    for r in got:
        assert (r.local, r.base) == want[(r.cur, r.amt, r.rate)]


def test_half_away_from_zero_division(spark):
    df = rows(spark, [(Decimal("0.0001"), Decimal("2")), (Decimal("-0.0001"), Decimal("2"))], "a decimal(19,4), r decimal(18,9)")
    got = [r[0] for r in df.select(convert_to_home("a", F.lit("USD"), "r", "MYR")).collect()]
    assert got == [Decimal("0.0001"), Decimal("-0.0001")]


def test_todays_rate(spark):
    df = rows(spark, [("MYR", None), ("USD", None), ("USD", Decimal("4.5"))], "cur string, re decimal(18,9)")
    got = [r[0] for r in df.select(todays_rate("cur", "re", "MYR")).collect()]
    assert got == [Decimal("1.000000000"), None, Decimal("4.500000000")]


@pytest.mark.parametrize(
    "value, after, before",
    [("300-A|400-B", "400-B", "300-A"), ("300-A", "300-A", "300-A"), ("X|400-300", "400-300", "X"),
     ("X|Y|400", "Y|400", "X"), (None, None, None), ("|", "", ""), ("a|b  ", "b  ", "a")],
)
def test_registration_cut(spark, value, after, before):
    df = rows(spark, [(value,)], "s string")
    r = df.select(after_first_pipe("s").alias("a"), before_first_pipe("s").alias("b")).first()
    assert (r.a, r.b) == (after, before)


def test_format_amount(spark):
    df = rows(
        spark,
        [(Decimal("2.345"),), (Decimal("-1234.565"),), (None,), (Decimal("-0.004"),), (Decimal("1234567.5"),), (Decimal("-0.5"),)],
        "x decimal(19,4)",
    )
    got = [r[0] for r in df.select(format_amount("x")).collect()]
    assert got == ["2.35", "-1,234.57", None, "0.00", "1,234,567.50", "-0.50"]


def test_direction(spark):
    cases = [("JP", "JPTYO", "JPOSA", "DOM"), ("JP", "JPTYO", "USNYC", "EXP"), ("JP", "USNYC", "JPTYO", "IMP"),
             ("JP", "USNYC", "SGSIN", "CROSS"), (None, None, None, "CROSS"), ("jp ", "jpabc", None, "EXP")]
    df = rows(spark, [c[:3] for c in cases], "c string, o string, d string")
    got = df.select(shipment_direction("c", "o", "d")).collect()
    assert [r[0] for r in got] == [c[3] for c in cases]


def test_chargeable_unit(spark):
    cases = [("SEA", "LB", "CF", "CF"), ("SEA", "LB", "M3", "M3"), ("AIR", "LB", "CF", "LB"), ("AIR", "KG", "CF", "KG"),
             (None, "LB", "CF", "LB"), ("sea ", "lb", "cf", "CF"), ("RAI", None, None, "M3"), ("FSA", "OZ", "CI", "CF")]
    df = rows(spark, [c[:3] for c in cases], "m string, w string, v string")
    got = df.select(chargeable_unit("m", "w", "v")).collect()
    assert [r[0] for r in got] == [c[3] for c in cases]


def test_payment_terms_and_flags(spark):
    df = rows(spark, [("COD", 30, True), ("INV", 30, False), ("inv ", None, None), ("MTH", 30, True), (None, 5, False)],
              "t string, d int, f boolean")
    got = df.select(payment_terms("t", "d"), yes_no("f")).collect()
    assert [tuple(r) for r in got] == [("CASH", "Y"), ("30 DAYS", "N"), (" DAYS", "N"), (None, "Y"), (None, "N")]


def test_tax_code_maps(spark):
    codes = list(AP_TAX_CODES) + ["svc", "GST6 ", None]
    df = rows(spark, [(c,) for c in codes], "c string")
    ap = [r[0] for r in df.select(map_tax_code("c", AP_TAX_CODES)).collect()]
    ar = [r[0] for r in df.select(map_tax_code("c", AR_TAX_CODES)).collect()]
    assert ap == list(AP_TAX_CODES.values()) + ["PS-8", "GST6", None]
    assert ar == list(AR_TAX_CODES.values()) + ["SV-8", "GST6", None]


@pytest.mark.parametrize(
    "pattern, code, hit",
    [("ECO%", "ECO7", True), ("ECO3_", "ECO31", True), ("ECO3_", "ECO3", False), ("[L-M]%", "MSC", True),
     ("[L-M]%", "NSC", False), ("%1", "THC1", True), ("THC", "thc", True), ("THC", "THC1", False),
     ("A.B", "AXB", False), ("A.B", "A.B", True), ("50%+", "50X+", True)],
)
def test_like_pattern(spark, pattern, code, hit):
    df = rows(spark, [(pattern, code)], "p string, c string")
    assert df.select(F.rlike("c", like_pattern_regex("p"))).first()[0] is hit


def test_like_pattern_brackets(spark):
    cases = [
        ("FRT[_]", "FRT_", True),
        ("FRT[_]", "FRTX", False),
        ("FRT[%]", "FRT%", True),
        ("FRT[%]", "FRTAB", False),
        ("FRT[A", "FRT[A", True),
        ("FRT[A", "FRTA", False),
        ("[A-C]_", "BX", True),
        ("[A-C]_", "DX", False),
    ]
    df = rows(spark, cases, "p string, c string, hit boolean")
    wrong = df.where(F.rlike("c", like_pattern_regex("p")) != F.col("hit"))
    assert wrong.collect() == []


def test_norm(spark):
    df = rows(spark, [(" ab ",), ("Ab",), (None,)], "s string")
    assert [r[0] for r in df.select(norm("s")).collect()] == [" AB", "AB", None]
