"""Changes between two times compose, and accruals open and close at the right month ends."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from cargoledger.operators.versions import EDIT_TIME
from cargoledger.plans.ledger_history import ledger_line_changes, month_end_accruals
from cargoledger.sources.tables import Tables
from tables import table


def test_changes_compose(spark, odd):
    t = Tables(spark, odd)
    a, b, c = datetime(2022, 1, 1), datetime(2023, 6, 1), datetime(2024, 7, 1)

    def state(changes, before):
        rows = (r.asDict() for r in changes.drop("change").collect())
        return before | {r["AL_PK"]: tuple(v for k, v in r.items() if k != EDIT_TIME and not k.startswith("old_")) for r in rows}

    start = state(ledger_line_changes(t, datetime(1900, 1, 1), a), {})
    in_two = state(ledger_line_changes(t, b, c), state(ledger_line_changes(t, a, b), start))
    assert in_two == state(ledger_line_changes(t, a, c), start) and len(in_two) > len(start) > 0
    assert ledger_line_changes(t, b, b).count() == 0
    with pytest.raises(ValueError):
        ledger_line_changes(t, c, a)


def test_a_change_taken_back_is_none(spark):
    line = {"AL_PK": 1, "AL_AH": 2, "AL_Desc": "a"}
    edits = [({}, 1), ({"AL_Desc": "a "}, 3), ({}, 5), ({"AL_Desc": None}, 7), ({"AL_PK": 4}, 4)]
    rows = [{**line, **changed, EDIT_TIME: datetime(2024, 1, day)} for changed, day in edits]
    t = Tables(spark, "unused", overrides={"acc_transaction_lines": table(spark, "acc_transaction_lines", [*rows, rows[2]])})

    def changes(since, until):
        found = ledger_line_changes(t, datetime(2024, 1, since), datetime(2024, 1, until)).collect()
        return {(r.AL_PK, r.change, r.AL_Desc, r.old_AL_AH) for r in found}

    assert changes(1, 3) == {(1, "CHANGED", "a ", 2)}
    assert changes(1, 6) == {(4, "NEW", "a", None)}
    assert changes(4, 7) == {(1, "CHANGED", None, 2)}


def test_accruals_open_and_close_by_date(spark):
    left, posted = datetime(2021, 1, 31, 23), [datetime(2021, 3, 31, 1), None, datetime(2020, 5, 1)]
    charge = {"JR_JH": 1, "JR_GC": 9}
    charges = [
        {**charge, "JR_PK": 1, "JR_LocalCostAmt": Decimal("5"), "JR_AL_APLine": 1},  # open for two month ends
        {**charge, "JR_PK": 2, "JR_LocalCostAmt": Decimal("7"), "JR_AL_APLine": 3},  # posted before departure
        {**charge, "JR_PK": 3, "JR_LocalSellAmt": Decimal("-2"), "JR_AL_ARLine": 2, "JR_GC": None},  # never posted
        {**charge, "JR_PK": 4, "JR_LocalSellAmt": Decimal("0"), "JR_LocalCostAmt": None},
        {**charge, "JR_PK": 5, "JR_LocalSellAmt": Decimal("1"), "JR_JH": 2},  # not departed
    ]
    frames = {
        "job_charge": [*charges, charges[0]],
        "job_header": [{"JH_PK": 1, "JH_ParentID": 1}, {"JH_PK": 2, "JH_ParentID": 2}],
        "job_shipment": [{"JS_PK": 1, "JS_E_DEP": left, "containers": [], "parties": []}, {"JS_PK": 2, "containers": [], "parties": []}],
        "acc_transaction_lines": [{"AL_PK": i + 1, "AL_AH": i + 1, EDIT_TIME: left} for i in range(3)],
        "acc_transaction_header": [{"AH_PK": i + 1, "AH_PostDate": p} for i, p in enumerate(posted)],
    }
    t = Tables(spark, "unused", overrides={name: table(spark, name, rows) for name, rows in frames.items()})
    got = {(r.JR_GC, r.side, r.month_end): (r.open_count, r.open_amount) for r in month_end_accruals(t, "2021-01", "2021-04").collect()}
    ends = [date(2021, 1, 31), date(2021, 2, 28), date(2021, 3, 31), date(2021, 4, 30)]
    assert got == {(9, "COST", d): (1, Decimal("5")) for d in ends[:2]} | {(None, "SELL", d): (1, Decimal("-2")) for d in ends}
    late = month_end_accruals(t, "2021-03", "2021-03").collect()
    assert [(r.JR_GC, r.month_end, r.open_count) for r in late] == [(None, ends[2], 1)]
