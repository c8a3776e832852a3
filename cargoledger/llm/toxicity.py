"""Toxic passages by maximum-scoring segment search.

Labelled texts give every word a log-odds of standing in a toxic text. The rate
behind it has a Dirichlet prior centred on the rate of the word's beginning,
and that one on a shorter beginning, so an unseen inflection scores like its
stem. A linear scan (Ruzzo and Tompa) finds all maximal segments of a text
whose scores add up highest. Extreme-value statistics (Karlin and Altschul)
turn a segment's sum and the text's length into its surprise, the negative log
of how many such segments chance would give; the surprises of the significant
segments add up, and a logistic curve fitted on labelled texts that the counts
have not seen turns the sum into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .holdout import held_out, spread
from .textblocks import TextBlock, Words, mix, text_blocks

# Words of a toxicity model end at white space and ASCII punctuation.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# Beginnings of so many bytes back a word's own counts, shortest first; the last stands for the whole word.
BEGINNINGS = (4, 5, 6, 8, 1 << 30)


@dataclass
class ToxicityModel:
    """Counts per word and beginning, and the calibration of segment sums."""

    rate: float = 0.1
    units: np.ndarray = None
    texts: np.ndarray = None
    toxic: np.ndarray = None
    prior: float = 5.0
    drift: float = 0.5
    scale: float = 1.0
    curve: tuple[float, float] = (-4.0, 1.0)


def _unit_hashes(words: Words, which: np.ndarray, level: int) -> np.ndarray:
    end = np.minimum(words.end[which], words.start[which] + BEGINNINGS[level])
    return mix(words.rolling.ranges(words.start[which], end) + np.uint64(level))


def word_scores(words: Words, model: ToxicityModel) -> np.ndarray:
    """Each word's log-odds less one standard error and the drift that makes sums of plain words fall.

    A word that only repeats the one before it says nothing new and gets the drift alone.
    """
    _, which, back = np.unique(words.hash, return_index=True, return_inverse=True)
    rate = np.full(len(which), model.rate)
    toxic, plain = np.zeros(len(which)), np.zeros(len(which))
    for level in range(len(BEGINNINGS)):
        unit = _unit_hashes(words, which, level)
        at = np.minimum(np.searchsorted(model.units, unit), len(model.units) - 1)
        known = model.units[at] == unit
        toxic = np.where(known, model.toxic[at], toxic)
        plain = np.where(known, model.texts[at] - model.toxic[at], plain)
        rate = np.where(known, (toxic + model.prior * rate) / (toxic + plain + model.prior), rate)
    odds = np.clip(np.log(rate / (1 - rate)), -8, 8) - np.log(model.rate / (1 - model.rate))
    scores = (odds - np.sqrt(1 / (toxic + 1) + 1 / (plain + 1)) - model.drift)[back]
    again = np.zeros(len(scores), bool)
    again[1:] = words.hash[1:] == words.hash[:-1]
    again[words.first[:-1][words.counts > 0]] = False
    return np.where(again, -model.drift, scores)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, sum), in linear time.

    Every segment found so far remembers the last one before it that starts at a
    lower sum, so a search never passes the same segments twice.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)]).tolist()
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last lower one
    for i in np.flatnonzero(scores > 0).tolist():
        start, left, right, lower = i, sums[i], sums[i + 1], len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= left:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= right:
                break
            start, _, left, _, before = found[lower]
            del found[lower:]
            lower = before
        found.append((start, i + 1, left, right, lower))
    return [(start, end, right - left) for start, end, left, right, _ in found]


def _surprises(block: TextBlock, model: ToxicityModel) -> Iterator[list[tuple[int, int, float]]]:
    """Per row its significant segments: first byte, byte after the last, surprise above 0."""
    words = Words(block, _GAPS)
    scores = word_scores(words, model) if len(words.hash) else np.zeros(0)
    hot = np.add.reduceat(np.append(scores > 0, False), words.first[:-1]) * (words.counts > 0)
    for i, positive in enumerate(hot.tolist()):
        a, b = words.first[i], words.first[i + 1]
        segments = maximal_segments(scores[a:b]) if positive else []
        found = [(s, e, model.scale * total - np.log(b - a)) for s, e, total in segments]
        offset = block.bounds[i]
        yield [(int(words.start[a + s] - offset), int(words.end[a + e - 1] - offset), float(x)) for s, e, x in found if x > 0]


def _chances(evidence: np.ndarray, model: ToxicityModel) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.curve[0] + model.curve[1] * np.log1p(evidence), -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """text, toxic and calibrate of about `sample` labelled documents, each distinct text once.

    Ids and checksums choose them, so no other text leaves its place. The
    choice has at most a little over `sample` rows and is sent to all tasks.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    ids = docs.where("text IS NOT NULL").select("doc_id", F.md5("text").alias("same")).join(known, "doc_id")
    share = min(1.0, sample / max(1, ids.count()))
    chosen = ids.where(spread() < share).groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")).checkpoint()
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.md5("text") == F.col("same"))
    return texts.select("text", "toxic", (F.pmod(F.xxhash64("same"), F.lit(5)) == 0).alias("calibrate"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 60_000, least_texts: int = 2) -> ToxicityModel:
    """Learn from about `sample` texts of `docs` (doc_id, text) that `labels` (doc_id, toxic 0 or 1) covers.

    A fifth of them only calibrates. Words and beginnings in fewer than
    `least_texts` texts are left to their shorter beginnings, so the sample
    bounds the model's size. Rows with a null id, text or label are not used;
    with no toxic or no clean text left, the model scores every text alike.
    """
    chosen = labelled_sample(docs, labels, sample)
    sizes = {r["toxic"]: r["count"] for r in chosen.where("NOT calibrate").groupBy("toxic").count().collect()}
    model = ToxicityModel(units=np.zeros(1, np.uint64), texts=np.zeros(1), toxic=np.zeros(1))
    if len(sizes) < 2:
        return model
    model.rate = sizes[1] / sum(sizes.values())

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = Words(block, _GAPS)
            label = np.asarray(block.column("toxic"))
            _, which = np.unique(mix(words.hash + words.doc.astype(np.uint64)), return_index=True)
            doc = words.doc[which]
            for level in range(len(BEGINNINGS)):
                unit = _unit_hashes(words, which, level)
                _, once = np.unique(mix(unit + doc.astype(np.uint64)), return_index=True)
                distinct, own = np.unique(unit[once], return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(distinct.view(np.int64)),
                        pa.array(np.bincount(own, minlength=len(distinct)), pa.int64()),
                        pa.array(np.bincount(own, label[doc[once]], len(distinct)).astype(np.int64)),
                    ],
                    ["unit", "texts", "toxic"],
                )

    known = (
        chosen.where("NOT calibrate")
        .select("text", "toxic")
        .mapInArrow(counts, "unit bigint, texts bigint, toxic bigint")
        .groupBy("unit")
        .agg(F.sum("texts").cast("int").alias("texts"), F.sum("toxic").cast("int").alias("toxic"))
        .where(F.col("texts") >= least_texts)
        .toArrow()
    )
    if known.num_rows:
        units = known["unit"].to_numpy().view(np.uint64)
        order = np.argsort(units)
        model.units, model.texts, model.toxic = units[order], known["texts"].to_numpy()[order], known["toxic"].to_numpy()[order]
    held = chosen.where("calibrate").select("text", "toxic")
    model.scale = _segment_scale(held.where("toxic = 0"), model)
    _fit_curve(held, model)
    return model


def _segment_scale(clean: DataFrame, model: ToxicityModel) -> float:
    """The rate at which chance sums of clean texts thin out: the root of E[exp(rate * score)] = 1."""
    steps = np.linspace(-12, 12, 481)
    shared = clean.sparkSession.sparkContext.broadcast(model)

    def histogram(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(steps), np.int64)
        for block in text_blocks(batches):
            words = Words(block, _GAPS)
            if len(words.hash):
                total += np.bincount(np.searchsorted(steps[1:-1], word_scores(words, shared.value)), minlength=len(steps))
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["n"])

    n = np.sum([np.zeros(len(steps)), *(r["n"] for r in clean.mapInArrow(histogram, "n array<bigint>").collect())], axis=0)
    if n.sum() == 0 or n @ steps >= 0:
        return 1.0
    low, high = 0.0, 2.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if n @ np.exp(middle * steps) < n.sum() else (low, middle)
    return max(low, 0.05)


def _fit_curve(held: DataFrame, model: ToxicityModel, penalty: float = 0.01) -> None:
    """Logistic curve from evidence to the chance of the label, by penalised Newton steps."""
    rows = segment_evidence(held, model).select("toxic", "evidence").toPandas()
    if rows["toxic"].nunique() < 2:
        return
    x = np.column_stack([np.ones(len(rows)), np.log1p(rows["evidence"])])
    y, w = rows["toxic"].to_numpy(), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - penalty * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(2), slope)
    model.curve = (float(w[0]), float(w[1]))


def segment_evidence(docs: DataFrame, model: ToxicityModel, keep_text: bool = False) -> DataFrame:
    """Add score (chance of being toxic), evidence (summed surprise) and passages; text goes unless `keep_text`.

    Passages lists the significant segments as byte ranges with their surprise.
    A null or empty text has none, evidence 0 and the lowest score. Other columns
    stay, but for those with the names of the added ones; repeated rows give
    repeated results.
    """
    gone = {"score", "evidence", "passages", *([] if keep_text else ["text"])}
    kept = [c for c in docs.columns if c not in gone]
    added = "score double, evidence double, passages array<struct<start:bigint,end:bigint,surprise:double>>"
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("surprise", pa.float64())]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = list(_surprises(block, shared.value))
            evidence = np.array([sum(x for _, _, x in f) for f in found], float)
            passages = [[{"start": s, "end": e, "surprise": x} for s, e, x in f] for f in found]
            yield pa.RecordBatch.from_arrays(
                [*map(block.column, kept), pa.array(_chances(evidence, shared.value)), pa.array(evidence), pa.array(passages, kind)],
                [*kept, "score", "evidence", "passages"],
            )

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept), added])
    return docs.mapInArrow(search, schema)


def run_toxic_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs.where(~held_out(4)), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = segment_evidence(docs.withColumn("held_out", held_out(4)), model)
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence", "passages"
    )
