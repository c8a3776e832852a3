"""Estimates and learned scores checked against brute force, exact counts
and held-out accuracy."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from cargoledger.functions.text import norm
from cargoledger.plans import estimates
from cargoledger.sources.tables import Tables


def test_exact_lower_median_matches_sorting(spark):
    rnd = random.Random(7)
    rows = [("hot", Decimal(rnd.randint(0, 500))) for _ in range(30000)]
    rows += [("small", Decimal(v)) for v in (5, 1, 3, 3)] + [("one", Decimal(2))]
    rows += [("ties", Decimal(1)) for _ in range(7)] + [("ties", Decimal(9)) for _ in range(6)]
    rows += [("flat fee", Decimal(50)) for _ in range(5000)] + [("flat fee", Decimal(51))]
    rows += [("signs", Decimal(rnd.randint(-10**6, 10**6)) / 10_000) for _ in range(999)]
    df = spark.createDataFrame(rows, "g string, v decimal(19,4)")
    got = {r.g: (r.n, r.median) for r in estimates.exact_lower_median(df, ["g"], "v").collect()}
    by = defaultdict(list)
    for g, v in rows:
        by[g].append(v)
    for g, vs in by.items():
        vs.sort()
        assert got[g] == (len(vs), vs[math.ceil(len(vs) / 2) - 1])


def test_consol_groups_match_union_find(spark, odd):
    t = Tables(spark, odd)
    got = {r.JN_JS: (r.group_id, r.group_size) for r in estimates.consol_shipment_groups(t).collect()}
    links = [(r.JN_JS, r.JN_JK) for r in t.links.collect() if r.JN_JS is not None]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, k in links:
        find(("s", s))
        if k is not None:
            a, b = find(("s", s)), find(("k", k))
            if a != b:
                parent[a] = b
    comps = defaultdict(list)
    for s, _ in links:
        comps[find(("s", s))].append(s)
    want = {}
    for members in comps.values():
        ms = set(members)
        for s in ms:
            want[s] = (min(ms), len(ms))
    assert got == want


def test_approx_debtors_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    got = estimates.approx_debtors_monthly(t)
    h = t.headers.where((F.upper(F.rtrim("AH_Ledger")) == "AR") & F.col("AH_OH").isNotNull())
    exact = h.groupBy("AH_GC", F.trunc(F.to_date("AH_InvoiceDate"), "month").alias("month")).agg(
        F.countDistinct("AH_OH").alias("n")
    )
    cond = got["AH_GC"].eqNullSafe(exact["AH_GC"]) & got["month"].eqNullSafe(exact["month"])
    rows = got.join(exact, cond, "full_outer").collect()
    assert rows and all(
        r.approx_debtors is not None and r.n is not None and abs(r.approx_debtors - r.n) <= 0.05 * r.n for r in rows
    )


def test_quantile_ranks_within_tolerance(spark, sf001):
    t = Tables(spark, sf001)
    got = {r.AL_AC: r for r in estimates.charge_amount_quantiles(t).collect()}
    values = defaultdict(list)
    for r in t.lines.where("AL_AC IS NOT NULL AND AL_OSAmount IS NOT NULL").select("AL_AC", F.abs("AL_OSAmount")).collect():
        values[r[0]].append(r[1])
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[k].line_count == n
        for q, v in ((0.5, got[k].p50), (0.95, got[k].p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_outliers_match_brute_force(spark, odd):
    t = Tables(spark, odd)
    got = {r.AL_PK: (r.median, r.amount) for r in estimates.line_amount_outliers(t).collect()}
    groups = defaultdict(list)
    lines = t.lines.where("AL_AC IS NOT NULL AND AL_RX_NKTransactionCurrency IS NOT NULL AND AL_OSAmount IS NOT NULL")
    for r in lines.select("AL_PK", "AL_AC", F.upper(F.rtrim("AL_RX_NKTransactionCurrency")), F.abs("AL_OSAmount")).collect():
        groups[(r[1], r[2])].append((r[0], r[3]))
    want = {}
    for members in groups.values():
        vs = sorted(v for _, v in members)
        med = vs[math.ceil(len(vs) / 2) - 1]
        if len(vs) >= 5 and med > 0:
            for pk, v in members:
                if v > 10 * med:
                    want[pk] = (med, v)
    assert got == want


def test_charge_group_classifier_held_out_accuracy(spark):
    # Made-up charge codes and line descriptions for this test: each group has
    # its own vocabulary, mixed with words every group uses.
    rnd = random.Random(3)
    vocab = {
        "FREIGHT": ["ocean", "vessel", "bunker", "freight"],
        "CUSTOMS": ["declaration", "broker", "duty", "inspection"],
        "WAREHOUSE": ["storage", "pallet", "racking", "handling"],
    }
    shared = ["cartons", "goods", "misc", "parts", "fee"]
    groups = sorted(vocab)
    codes, lines = [], []
    for pk in range(1, 121):
        g = groups[pk % 3]
        codes.append((pk, f"C{pk}", g))
        for _ in range(6):
            words = rnd.sample(vocab[g], 1) + rnd.sample(shared, 3) + rnd.sample(vocab[groups[(pk + 1) % 3]], 1) * (rnd.random() < 0.2)
            lines.append((pk, " ".join(words)))
    codes_df = spark.createDataFrame(codes, "AC_PK long, AC_Code string, AC_ChargeGroup string")
    lines_df = spark.createDataFrame(lines, "AL_AC long, AL_Desc string")
    held = codes_df.where(F.col("AC_PK") % 5 == 0)
    train = codes_df.where(F.col("AC_PK") % 5 != 0)
    probs, stats = estimates.train_charge_groups(lines_df, train)
    pred = {r.AC_PK: r.group for r in estimates.predict_charge_groups(lines_df, held.drop("AC_ChargeGroup"), probs, stats).collect()}
    truth = {r.AC_PK: r.AC_ChargeGroup for r in held.collect()}
    accuracy = sum(pred.get(k) == g for k, g in truth.items()) / len(truth)
    assert accuracy >= 0.9


def test_charge_group_classifier_covers_ungrouped_codes(spark, sf001):
    t = Tables(spark, sf001)
    got = estimates.charge_group_classifier(t).collect()
    ungrouped = t.charge_codes.where("AC_ChargeGroup IS NULL").count()
    assert len(got) == ungrouped
    assert all(r.predicted_group is not None for r in got if r.line_count > 0)


def test_late_posting_risk_scores_open_documents(spark, sf001):
    t = Tables(spark, sf001)
    got = estimates.late_posting_risk(t).collect()
    assert got and all(0.0 <= r.late_probability <= 1.0 and 0.0 <= r.measured_accuracy <= 1.0 for r in got)
    assert sorted(r.AH_PK for r in got) == sorted(r.AH_PK for r in t.headers.where("AH_PostDate IS NULL").select("AH_PK").collect())


def test_consol_groups_on_a_long_chain(spark):
    # Made-up links for this test: shipments 1..40 chained through consols
    # (k links shipments k and k+1), plus a separate pair and a lone shipment.
    rows = [(2 * k, k, 1000 + k) for k in range(1, 40)] + [(2 * k + 1, k + 1, 1000 + k) for k in range(1, 40)]
    rows += [(500, 70, 2000), (501, 71, 2000), (502, 80, None)]
    from cargoledger.sources.schemas import SCHEMAS

    links = spark.createDataFrame(rows, SCHEMAS["job_con_ship_link"])
    t = Tables(spark, "unused", overrides={"job_con_ship_link": links})
    got = {r.JN_JS: (r.group_id, r.group_size) for r in estimates.consol_shipment_groups(t).collect()}
    want = {k: (1, 40) for k in range(1, 41)} | {70: (70, 2), 71: (70, 2), 80: (80, 1)}
    assert got == want


def test_quotes_tell_charge_groups_of_held_out_codes(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.1"))
    codes = t.charge_codes.select("AC_PK", "AC_Code", "AC_ChargeGroup").where("AC_ChargeGroup IS NOT NULL").cache()
    texts, right, total = estimates.charge_descriptions(t), 0, codes.count()
    for fold in range(2):
        probs, groups = estimates.train_charge_groups(texts, codes.where(F.col("AC_PK") % 2 != fold))
        found = estimates.predict_charge_groups(texts, codes.where(F.col("AC_PK") % 2 == fold), probs, groups)
        right += found.join(codes, "AC_PK").where(norm("AC_ChargeGroup") == F.col("group")).count()
    largest = codes.groupBy(norm("AC_ChargeGroup")).count().agg(F.max("count")).first()[0]
    assert right / total > 1.2 * largest / total, (right, largest, total)


def test_late_posting_model_beats_the_majority(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.1"))
    measured = estimates.late_posting_risk(t).select("measured_accuracy").first()[0]
    posted = estimates.document_features(t).where("label IS NOT NULL").withColumn("part", F.ntile(5).over(Window.orderBy("AH_InvoiceDate")))
    late = posted.where("part = 5").agg(F.avg("label")).first()[0]
    # A fifth fewer errors than by always giving the commoner answer.
    assert 1 - measured < 0.8 * min(late, 1 - late), (measured, late)
