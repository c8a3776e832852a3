"""Resampling towards a target collection, against a plain version of the same sums."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from cargoledger.llm import importance_resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None, longest: int) -> list[int]:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return [crc32(" ".join(words[i : i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def made_up_texts(n: int) -> list[str | None]:
    r = random.Random(4)
    texts = [" ".join(r.choices(["Alpha", "beta,", "GAMMA-3", "é", "Éa", "x1"], k=r.randint(1, 40))) for _ in range(n)]
    return [*texts, texts[0], None, "", " .!", "word " * 30_000]


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_ranks_match_plain_sums(spark, longest):
    texts, target = made_up_texts(60), ["beta x1 beta", None, "É É"]
    docs = spark.createDataFrame([(i, t, "x", 7.5) for i, t in enumerate(texts)], "doc_id bigint, text string, weight string, rank double")
    got = importance_resampling.resample(
        docs.repartition(3), spark.createDataFrame([(t,) for t in target], "text string"), percent=25, least_words=5, longest=longest, buckets=50
    )
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    own, wanted = (Counter(b for t in ts for b in features(t, longest)) for ts in (texts, target))
    s, t = sum(own.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 50) / ((own[b] + 1) * (t + 50)))) for b in range(50)]
    expected = {}
    for i, text in enumerate(texts):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        found = features(text, longest)
        weight = sum(gain[b] for b in found)
        expected[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    long = sorted((i for i, x in enumerate(texts) if len(features(x, 1)) >= 5), key=lambda i: (-expected[i][2], i))
    rank = {i: n + 1 for n, i in enumerate(long[: 25 * len(long) // 100])}
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == {i: (*e, rank.get(i)) for i, e in expected.items()}


def test_ranks_over_many_ranges_with_ties(spark, monkeypatch):
    monkeypatch.setattr(importance_resampling, "RANKED_TOGETHER", 10)
    rows = [(i, i * 7 % 40 // 4) for i in range(200)]
    got = importance_resampling.rank_highest(spark.createDataFrame(rows, "doc_id bigint, score bigint"), 75).collect()
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert {r.doc_id: r["rank"] for r in got} == {d: i + 1 if i < 75 else None for i, (d, _) in enumerate(order)}


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    some = spark.createDataFrame([(None, "a b c"), (None, None)], "doc_id bigint, text string")
    assert importance_resampling.resample(none, none).count() == 0
    assert {r["rank"] for r in importance_resampling.resample(some, none, percent=100, least_words=1).collect()} == {1, None}
