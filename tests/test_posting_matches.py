"""Proposed matches against a plain walk down the ranking of all pairs."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

from cargoledger.operators.versions import EDIT_TIME
from cargoledger.plans.posting_matches import suggest_posting_matches
from cargoledger.sources.tables import Tables
from tables import table


def walk(charges: list[dict], lines: list[dict]) -> set:
    """Charges and lines have key, job, code, currency and amount; both are of the cost side."""
    pairs = [
        (not (c["code"] is not None and c["code"] == l["code"]), abs(abs(c["amount"]) - abs(l["amount"])), c["key"], l["key"])
        for c in charges for l in lines
        if c["job"] == l["job"] and None not in (c["job"], c["currency"], l["currency"], l["amount"]) and c["currency"] == l["currency"]
    ]
    used, out = set(), set()
    for other_code, apart, c, l in sorted(pairs):
        if not {("c", c), ("l", l)} & used:
            used |= {("c", c), ("l", l)}
            out.add((c, "COST", l, not other_code, apart))
    return out


def test_matches_are_those_of_the_ranking(spark):
    r = random.Random(5)

    def made_up(n, first):
        return [
            {"key": first + i, "job": r.choice([1, 1, 2, None]), "code": r.choice([7, 8, None]), "currency": r.choice(["USD", "EUR", None]),
             "amount": Decimal(r.choice([-1, 1]) * r.choice([10, 10, 12, 14, r.randint(1, 40)]))}
            for i in range(n)
        ]

    charges, lines = made_up(60, 100), made_up(60, 500)
    lines[0]["amount"] = None
    job_charge = [
        {"JR_PK": c["key"], "JR_JH": c["job"], "JR_AC": c["code"], "JR_RX_NKCostCurrency": c["currency"], "JR_OSCostAmt": c["amount"]} for c in charges
    ]
    claimed = {"JR_PK": 1, "JR_JH": 1, "JR_AL_ARLine": 999}
    documents = {job: i + 1 for i, job in enumerate([1, 2, None])}
    frames = {
        "job_charge": [*job_charge, job_charge[0], claimed],
        "acc_transaction_header": [{"AH_PK": d, "AH_JH": job, "AH_Ledger": "ap "} for job, d in documents.items()],
        "acc_transaction_lines": [
            {"AL_PK": l["key"], "AL_AH": documents[l["job"]], "AL_AC": l["code"], "AL_OSAmount": l["amount"],
             "AL_RX_NKTransactionCurrency": l["currency"] and l["currency"].lower(), EDIT_TIME: datetime(2024, 1, 1)}
            for l in [*lines, {**lines[1], "key": 999}]
        ],
    }
    t = Tables(spark, "unused", overrides={name: table(spark, name, rows) for name, rows in frames.items()})
    got = [(m.JR_PK, m.side, m.AL_PK, m.same_charge_code, m.difference) for m in suggest_posting_matches(t).collect()]
    assert len(got) == len(set(got)) and set(got) == walk(charges, lines)
