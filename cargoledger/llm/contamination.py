"""Benchmark items in training texts: BM25 search with block-max WAND.

The benchmark items form an inverted index whose postings lie in blocks with
their highest score. Every passage of every document is a query. A score is the
share of an item's own BM25 score that the passage reaches, so one threshold
fits all items. WAND skips items that cannot reach it; every item above the
threshold is then checked for the overlap of its question and of its answer.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .textblocks import TextBlock, Words, text_blocks

# Words end at white space and ASCII punctuation.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# Postings per block of the index.
BLOCK = 64

# An item's most common words, up to this share of its score, do not make a passage worth a search.
LEFT_OUT = 0.3

MATCH = "item_id bigint, score double, question_overlap double, answer_overlap double, first_word bigint"


@dataclass
class ItemIndex:
    """Postings of one shard of items; `terms` is sorted.

    Each term has its items, its scores there, the highest score of every
    block and of all. They are lists, in which `bisect` is faster than NumPy.
    """

    items: list[int]
    words: list[np.ndarray]
    terms: np.ndarray
    postings: dict[int, tuple[list[int], list[float], list[float], float]]
    longest: int
    telling: tuple[np.ndarray, np.ndarray, np.ndarray]
    """Per term (bounds into the other two) the items it tells apart and its score there; see `_hopeful`."""


@dataclass
class ItemStatistics:
    """What BM25 needs to know of all items, whichever shard they lie in."""

    items: int
    mean_words: float
    longest: int
    spread: dict[int, int]
    """Per term the number of items that have it."""


def _statistics(items: list[np.ndarray]) -> ItemStatistics:
    sizes = [len(w) for w in items]
    return ItemStatistics(len(items), float(np.mean(sizes)), max(sizes), Counter(t for w in items for t in set(w.tolist())))


def build_index(rows: list[tuple[int, str]], known: ItemStatistics | None = None, k: float = 1.2, b: float = 0.75) -> ItemIndex:
    """Index (item_id, text) rows by their words' share of the item's own BM25 score; items without words never match.

    `known` describes the whole benchmark if `rows` are a part of it.
    """
    block = next(text_blocks([pa.RecordBatch.from_arrays([pa.array([t or "" for _, t in rows], pa.string())], ["text"])], block_bytes=1 << 40))
    words = Words(block, _GAPS)
    items = [words.hash[a:z] for a, z in zip(words.first[:-1], words.first[1:])]
    known = known or _statistics(items)
    mean, spread = max(1.0, known.mean_words), known.spread
    postings: dict[int, list[tuple[int, float]]] = {}
    for i, own in enumerate(items):
        weights = {
            t: np.log(1 + (known.items - spread[t] + 0.5) / (spread[t] + 0.5)) * n * (k + 1) / (n + k * (1 - b + b * len(own) / mean))
            for t, n in Counter(own.tolist()).items()
        }
        total = sum(weights.values())
        for t, w in weights.items():
            postings.setdefault(t, []).append((i, w / total))
    packed = {}
    for t, found in postings.items():
        ids, scores = [i for i, _ in found], [float(s) for _, s in found]
        highest = [max(scores[a : a + BLOCK]) for a in range(0, len(scores), BLOCK)]
        packed[t] = ids, scores, highest, max(highest)
    terms = np.array(sorted(packed), np.uint64)
    telling = [[] for _ in terms]
    for i, own in enumerate(items):
        scores = sorted((packed[t][1][bisect_left(packed[t][0], i)], t) for t in set(own.tolist()))
        left_out = 0.0
        for score, t in scores:
            left_out += score
            if left_out > LEFT_OUT:
                telling[int(np.searchsorted(terms, np.uint64(t)))].append((i, score))
    flat = [x for own in telling for x in own]
    bounds = np.cumsum([0, *map(len, telling)])
    return ItemIndex(
        [i for i, _ in rows], items, terms, packed, known.longest,
        (bounds, np.array([i for i, _ in flat], np.int64), np.array([x for _, x in flat])),
    )


def search(index: ItemIndex, query: Iterable[int], threshold: float) -> Iterator[tuple[int, float]]:
    """All items that share at least `threshold` of their score with the query's distinct terms, by block-max WAND."""
    lists = [[0, *index.postings[t]] for t in set(query)]
    while lists:
        lists.sort(key=lambda p: p[1][p[0]])
        bound, pivot = 0.0, None
        for n, p in enumerate(lists):
            bound += p[4]
            if bound >= threshold - 1e-9:
                pivot = p[1][p[0]]
                break
        if pivot is None:
            return
        while n + 1 < len(lists) and lists[n + 1][1][lists[n + 1][0]] == pivot:
            n += 1
        ahead = lists[: n + 1]
        at = [bisect_left(p[1], pivot, p[0]) for p in ahead]
        if sum(p[3][i // BLOCK] for p, i in zip(ahead, at) if i < len(p[1])) < threshold - 1e-9:
            # No item up to the end of the nearest block can reach the threshold.
            ends = [p[1][min(len(p[1]), (i // BLOCK + 1) * BLOCK) - 1] + 1 for p, i in zip(ahead, at) if i < len(p[1])]
            following = [lists[n + 1][1][lists[n + 1][0]]] if n + 1 < len(lists) else []
            target = max(pivot + 1, min(ends + following))
        else:
            score = sum(p[2][i] for p, i in zip(ahead, at) if i < len(p[1]) and p[1][i] == pivot)
            if score >= threshold - 1e-9:
                yield pivot, score
            target = pivot + 1
        for p in ahead:
            p[0] = bisect_left(p[1], target, p[0])
        lists = [p for p in lists if p[0] < len(p[1])]


def _pairs(words: np.ndarray) -> np.ndarray:
    return words[:-1] * np.uint64(3) + words[1:]


def _parts(item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An item's question, its first two thirds, and its answer."""
    return item[: 2 * len(item) // 3], item[2 * len(item) // 3 :]


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of a part's word pairs that stand in the passage too; of its words if it has only one."""
    if len(part) < 2:
        return float(np.isin(part, passage).all())
    return float(np.isin(_pairs(part), _pairs(passage)).mean())


def _indexed(index: ItemIndex, words: Words) -> np.ndarray:
    """Each word's place among the index's terms, -1 for a word that no item has."""
    at = np.minimum(np.searchsorted(index.terms, words.hash), len(index.terms) - 1)
    return np.where(index.terms[at] == words.hash, at, -1)


def _hopeful(index: ItemIndex, words: Words, term: np.ndarray, first_passage: np.ndarray, threshold: float) -> np.ndarray:
    """Passages that can reach the threshold for some item; `term` is what `_indexed` gives.

    A passage without an item's common words lacks at most LEFT_OUT of its
    score, so its other words must give the rest. Words count each time they
    occur, which keeps this an upper bound.
    """
    place = np.flatnonzero(term >= 0)
    bounds, items, scores = index.telling
    n = bounds[term[place] + 1] - bounds[term[place]]
    posting = np.repeat(bounds[term[place]] - np.cumsum(n) + n, n) + np.arange(n.sum())
    place = np.repeat(place, n)
    doc = np.searchsorted(words.first, place, "right") - 1
    chunk = (place - words.first[doc]) // index.longest
    passage = first_passage[doc] + chunk
    earlier = chunk > 0
    key = np.concatenate([passage, passage[earlier] - 1]) * len(index.items) + np.concatenate([items[posting], items[posting][earlier]])
    score = np.concatenate([scores[posting], scores[posting][earlier]])
    if not len(key):
        return key
    order = np.argsort(key, kind="stable")
    start = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) > 0]))
    reached = np.add.reduceat(score[order], start) >= threshold - LEFT_OUT - 1e-6
    return np.unique(key[order][start[reached]] // len(index.items))


def _matches(block: TextBlock, index: ItemIndex, threshold: float, overlap: float) -> Iterator[tuple]:
    """(row, item, score, overlaps, first word of the passage), the best passage per row and item."""
    words = Words(block, _GAPS)
    # Passages of twice the longest item start every such length, so each possible copy lies whole in one of them.
    first_passage = np.concatenate([[0], np.cumsum(-(-words.counts // index.longest))])
    term = _indexed(index, words)
    best: dict[tuple[int, int], tuple] = {}
    for i in _hopeful(index, words, term, first_passage, threshold).tolist():
        row = int(np.searchsorted(first_passage, i, "right")) - 1
        a = int(words.first[row] + (i - first_passage[row]) * index.longest)
        z = min(a + 2 * index.longest, int(words.first[row + 1]))
        passage = words.hash[a:z]
        for item, score in search(index, passage[term[a:z] >= 0].tolist(), threshold):
            own = index.words[item]
            q, r = (_overlap(part, passage) for part in _parts(own))
            if q >= overlap and r >= overlap and score > best.get((row, item), (0, 0, 0.0))[2]:
                best[row, item] = (row, index.items[item], score, q, r, int(a - words.first[row]))
    yield from best.values()


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's number of words and its distinct terms."""
    for block in text_blocks(batches):
        words = Words(block, _GAPS)
        terms = [np.unique(words.hash[a:z].view(np.int64)) for a, z in zip(words.first[:-1], words.first[1:])]
        yield pa.RecordBatch.from_arrays(
            [block.column("shard"), pa.array(words.counts, pa.int64()), pa.array(terms, pa.list_(pa.int64()))], ["shard", "words", "terms"]
        )


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.5, shard_items: int = 20_000) -> DataFrame:
    """Rows of `docs` (text and any other columns, which stay) with each benchmark item they contain.

    `benchmark` has item_id and text. An item matches if a passage reaches
    `threshold` of the item's own score and holds at least `overlap` of the word
    pairs of its question (the first two thirds) and of its answer (the rest).
    Items are indexed `shard_items` at a time, which bounds what a task holds;
    every document meets every shard, and scores rest on the words of all items,
    so the number of shards changes no match. Null and empty texts match nothing, and
    repeated rows match each for itself.
    """
    if threshold <= LEFT_OUT:
        raise ValueError(f"threshold must be above {LEFT_OUT}")
    kept = [c for c in docs.columns if c != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"), MATCH])
    context = docs.sparkSession.sparkContext

    def matcher(shared):
        def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches):
                found = list(_matches(block, shared.value, threshold, overlap))
                rows = pa.array([f[0] for f in found], pa.int64())
                values = [pa.array([f[i] for f in found], t) for i, t in ((1, pa.int64()), (2, pa.float64()), (3, pa.float64()), (4, pa.float64()), (5, pa.int64()))]
                yield pa.RecordBatch.from_arrays([*(block.column(c).take(rows) for c in kept), *values], [*kept, *(x.split()[0] for x in MATCH.split(", "))])

        return match

    items = benchmark.where("item_id IS NOT NULL AND text RLIKE '[^ -/:-@\\\\[-`{-~\\\\s]'").select(F.col("item_id").cast("bigint"), "text")
    items = items.distinct()
    shards = -(-items.count() // shard_items)
    if not shards:
        return docs.select(*kept, "text").mapInArrow(lambda batches: iter(()), schema)
    items = items.withColumn("shard", F.pmod(F.xxhash64("item_id"), F.lit(shards)))
    terms = items.select("shard", "text").mapInArrow(_item_terms, "shard bigint, words bigint, terms array<bigint>")
    count, mean, longest = terms.agg(F.count("*"), F.avg("words"), F.max("words")).first()
    term = terms.select("shard", F.explode("terms").alias("term"))
    spread = term.groupBy("term").agg(F.count("*").alias("items"))
    found = None
    for shard in range(shards):
        rows = items.where(F.col("shard") == shard).orderBy("item_id", "text").select("item_id", "text").collect()
        if rows:
            # Only the terms of this shard's items come to the driver.
            own = spread.join(term.where(F.col("shard") == shard), "term", "left_semi").collect()
            known = ItemStatistics(count, mean, longest, {r["term"] % 2**64: r["items"] for r in own})
            part = docs.select(*kept, "text").mapInArrow(matcher(context.broadcast(build_index([tuple(r) for r in rows], known))), schema)
            found = part if found is None else found.union(part)
    return found


def run_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with the scores of its best passage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
