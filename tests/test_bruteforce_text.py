"""Text functions against straightforward Python versions on random strings."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from cargoledger.functions.text import charge_description_parts, like_pattern_regex


def parse(desc):
    if desc is None:
        return (None, None, None)
    dash, at, slash = desc.find("-") + 1, desc.find("@") + 1, desc.find("/") + 1
    name = desc[: dash - 1] if dash > 0 else desc
    qty = desc[dash: at - 1].strip(" ") if dash > 0 and at - dash > 1 else None
    price = desc[at: slash - 1].strip(" ") if at > 0 and slash - at > 1 else None
    return (name, qty, price)


def like(code, pattern):
    out, i = "", 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "%":
            out += ".*"
        elif ch == "_":
            out += "."
        elif ch == "[" and "]" in pattern[i:]:
            j = pattern.index("]", i)
            out += "[" + pattern[i + 1: j] + "]"
            i = j
        else:
            out += re.escape(ch)
        i += 1
    return re.fullmatch(out, code.rstrip(" "), re.IGNORECASE | re.DOTALL) is not None


def test_description_parts_match_python(spark):
    rnd = random.Random(5)
    alphabet = "ab -@/1 "
    descs = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(3000)] + [None]
    df = spark.createDataFrame([(d,) for d in descs], "d string")
    parts = charge_description_parts("d")
    got = df.select("d", *[v.alias(k) for k, v in parts.items()]).collect()
    for r in got:
        assert (r.CostDesc, r.Quantity, r.UnitPrice) == parse(r.d), r.d


def test_like_patterns_match_python(spark):
    rnd = random.Random(9)
    codes = ["".join(rnd.choice("ABc1._ ") for _ in range(rnd.randint(1, 5))) for _ in range(300)]
    pieces = ["A", "b", "C", "1", ".", "%", "_", "[A-B]", "+", "("]
    patterns = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 4))) for _ in range(60)]
    pairs = [(c, p) for c in codes[:60] for p in patterns]
    df = spark.createDataFrame(pairs, "c string, p string")
    got = df.select("c", "p", F.rlike(F.rtrim("c"), like_pattern_regex("p")).alias("hit")).collect()
    for r in got:
        assert r.hit == like(r.c, r.p), (r.c, r.p)
