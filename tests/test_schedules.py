"""Earliest arrivals against a plain search over all chains of legs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from cargoledger.plans.schedules import earliest_port_arrivals
from cargoledger.sources.tables import Tables
from tables import table

READY = datetime(2024, 1, 1)


def test_arrivals_match_a_plain_search(spark):
    r = random.Random(8)

    def hour(first, last):
        return READY + timedelta(hours=r.randint(first, last))

    legs = []
    for i in range(120):
        start = hour(-20, 200)
        legs.append((r.choice("ABCDEFGH"), r.choice("ABCDEFGH"), start, start + timedelta(hours=r.randint(-3, 40))))
    legs += [("A", None, READY, READY), ("A", "Z", READY, None), ("Y", "Z", READY, READY)]
    rows = [
        {"JK_PK": i, "legs": [{"LegPK": i, "JW_RL_NKLoadPort": a, "JW_RL_NKDiscPort": b and b.lower() + " ", "JW_ETD": d, "JW_ETA": e} for a, b, d, e in legs[i::7]]}
        for i in range(7)
    ]
    t = Tables(spark, "unused", overrides={"job_consol": table(spark, "job_consol", [*rows, {"JK_PK": 9, "legs": []}])})
    good = [leg for leg in legs if None not in leg and leg[2] <= leg[3]]
    expected = {}
    for origin in {leg[0] for leg in good}:
        within = {origin: READY}  # earliest arrival with at most n legs
        for n in range(1, 30):
            found = dict(within)
            for a, b, d, e in good:
                if a in within and d >= within[a] and (b not in found or e < found[b]):
                    found[b] = e
            for port in found:
                if port != origin and found[port] != within.get(port):
                    expected[origin, port] = (found[port], n)
            within = found
    got = {(x.origin, x.destination): (x.arrival, x.leg_count) for x in earliest_port_arrivals(t, READY).collect()}
    assert got == expected and max(n for _, n in got.values()) > 2
