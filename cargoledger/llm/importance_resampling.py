"""Choosing training documents that resemble a target collection.

Word n-grams are hashed into buckets. A bucket's gain is the log ratio of its
share in the target to its share in the documents, so the gains of a document
add up to the log of how much likelier the target is to have written it.
Adding Gumbel noise and taking the highest sums draws documents without
replacement, each in proportion to its importance weight. The noise comes from
the document id, so a draw can be repeated.

All features are found by array kernels: words become dictionary indices,
shifted indices form n-grams, and a checksum is computed once per distinct one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .arrow_words import WordBlock, word_blocks

# Words are runs of digits, letters a-z and characters beyond ASCII.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GAIN_STEPS = 1000
# Documents ranked together by one task.
RANKED_TOGETHER = 200_000


def feature_buckets(block: WordBlock, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every run of 1 to `longest` consecutive words, repeats included."""
    terms = [t.encode() for t in block.terms.to_pylist()]
    rows, found = [], []
    start, gram, sums = np.arange(len(block.row)), block.word, [crc32(t) for t in terms]
    for length in range(1, longest + 1):
        if length > 1:
            last = start + length - 1
            whole = last < len(block.row)
            whole[whole] = block.row[last[whole]] == block.row[start[whole]]
            pairs = gram[whole] * len(terms) + block.word[last[whole]]
            distinct, gram = np.unique(pairs, return_inverse=True)
            sums = [crc32(b" " + terms[p % len(terms)], sums[p // len(terms)]) for p in distinct.tolist()]
            start = start[whole]
        rows.append(block.row[start])
        found.append((np.array(sums, np.int64) % buckets)[gram])
    return np.concatenate(rows), np.concatenate(found)


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for block in word_blocks(batches, GAPS):
            total += np.bincount(feature_buckets(block, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    counts = found.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the target's to the source's share per bucket, each count raised by one, in steps of 1/1000."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    ratios = [(t + 1) * (s_all + n) / ((s + 1) * (t_all + n)) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(GAIN_STEPS * math.log(r)) for r in ratios], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight (sum of the gains of all features) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in word_blocks(batches, GAPS):
            n = block.rows.num_rows
            row, bucket = feature_buckets(block, longest, len(shared.value))
            # Sums of whole numbers stay exact in doubles up to 2**53.
            weight = np.bincount(row, shared.value[bucket], n).astype(np.int64)
            counts = [np.bincount(r, minlength=n) for r in (block.row, row)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *map(pa.array, counts), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"]
            )

    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return columns.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def add_noise(weighted: DataFrame, seed: int) -> DataFrame:
    """Add score: the weight plus Gumbel noise that seed and doc_id fix (a null id counts as empty text)."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = -F.log(-F.log((drawn + 0.5) / F.lit(2.0**32)))
    return weighted.withColumn("score", F.col("weight") + F.floor(GAIN_STEPS * noise))


def rank_highest(scored: DataFrame, wanted: int) -> DataFrame:
    """Add rank: 1 to `wanted` by descending score, then ascending doc_id; null for the others.

    Quantiles cut the scores into ranges that tasks rank side by side; exact
    counts of the higher ranges make the ranks global. `scored` should be stored.
    """
    n = scored.count()
    if not n or wanted < 1:
        return scored.withColumn("rank", F.lit(None).cast("bigint"))
    parts = n // RANKED_TOGETHER + 2
    cuts = sorted(set(scored.approxQuantile("score", [i / parts for i in range(1, parts)], 0.1 / parts)))
    ranges = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_score", outputCol="_range")
    ranged = ranges.transform(scored.withColumn("_score", F.col("score").cast("double"))).drop("_score")
    sizes = {r["_range"]: r["count"] for r in ranged.groupBy("_range").count().collect()}
    higher, before = [], 0
    for r in sorted(sizes, reverse=True):
        higher.append((r, before))
        before += sizes[r]
    offsets = scored.sparkSession.createDataFrame([h for h in higher if h[1] < wanted], "_range double, _before bigint")
    order = Window.partitionBy("_range").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    top = ranged.join(F.broadcast(offsets), "_range").withColumn("rank", F.row_number().over(order) + F.col("_before"))
    rest = ranged.join(F.broadcast(offsets), "_range", "left_anti").withColumn("rank", F.lit(None).cast("bigint"))
    ranked = top.select(*scored.columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    return ranked.unionByName(rest.select(*scored.columns, "rank"))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words, those like `target` likelier.

    `docs` needs doc_id and text, `target` needs text; other columns are
    ignored. Returns every row's doc_id, n_features, weight, score and rank
    (order of the draw, null if not drawn). Null and empty texts weigh 0 and are
    never drawn; repeated rows count and rank each for itself. An empty target
    leaves only the documents' own rarity to weigh by.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = add_noise(importance_weights(docs, gains, longest), seed).checkpoint()
    eligible = scored.where(F.col("n_words") >= least_words)
    ranked = rank_highest(eligible, eligible.count() * percent // 100)
    short = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(short).select("doc_id", "n_features", "weight", "score", "rank")


def run_target_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those that resemble the benchmark texts likelier."""
    docs, target = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target)
