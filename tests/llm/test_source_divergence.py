"""Distances between sources and their marking terms, against plain sums in Python integers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cargoledger.llm import source_divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, item string, value int"


def share(n: int, total: int, terms: int) -> int:
    return 1 + 10**9 * (n + 1) // (total + terms)


def plain(rows, least_docs: int, most: int) -> set:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang, seen in docs.items():
        kept = [w for w, n in seen.items() if n >= least_docs]
        sources = {s: c for (of, s), c in counts.items() if of == lang}
        total = {s: sum(c[w] for w in kept) for s, c in sources.items()}
        shares = {s: [share(c[w], total[s], len(kept)) for w in kept] for s, c in sources.items()}
        whole = [share(sum(c[w] for c in sources.values()), sum(total.values()), len(kept)) for w in kept]
        for a, c in sources.items():
            pairs = [(-sum((p - q) ** 2 // q for p, q in zip(shares[a], shares[b])), b.encode()) for b in sources if b != a]
            marks = [(-((p - q) ** 2 // q), w.encode()) for p, q, w in zip(shares[a], whole, kept) if c[w] and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:most])):
                out |= {(lang, a, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("leaves, held", [(4096, 2_000_000), (8, 20)])
def test_result_matches_plain_sums(spark, monkeypatch, leaves, held):
    monkeypatch.setattr(source_divergence, "LEAVES", leaves)
    monkeypatch.setattr(source_divergence, "HELD_ROWS", held)
    r = random.Random(2)
    words = ["".join(r.choices("abÉ日", k=3)) for _ in range(60)]
    rows = [(" ".join(r.choices(words[: 20 + 10 * (i % 4)], k=25)), "xy"[i % 2], f"s{i % 5}") for i in range(80)]
    rows += [rows[0], (None, "x", "s1"), ("", "x", "silent"), ("abc abc", None, None), ("abc", "", "s1"), ("Abc-ABC", "", ""), ("one", "z", "a"), (None, "z", "b")]
    docs = spark.createDataFrame([(*row, "old", 1) for row in rows], SCHEMA).repartition(3)
    got = source_divergence.source_divergence(docs, least_docs=3, most_terms=6)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = list(map(tuple, got.collect()))
    assert len(found) == len(set(found)) and set(found) == plain(rows, 3, 6)


def test_equal_subtrees_are_shared():
    counts = np.array([[0, 0, 1, 2, 0, 0, 1, 2], [0, 0, 1, 2, 0, 0, 0, 0]])
    roots, levels, leaves = source_divergence.shared_trees(counts)
    assert [len(left) for left, _ in levels] == [2, 2, 2] and leaves.tolist() == [0, 1, 2] and roots[0] != roots[1]


def test_shares_stay_exact_for_huge_counts():
    n, total = 9 * 10**14, 10**15 - 17
    assert source_divergence._shares(np.array([n]), np.array([total]), 11).tolist() == [share(n, total, 11)]


def test_empty_table(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
