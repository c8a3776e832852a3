"""Language identification by nearest centroid.

A text is a unit vector of TF-IDF weights of hashed byte n-grams. Every
language has several centroids, found by spherical k-means, because one
language is written in several styles. A text gets the language of the centroid
with the highest cosine, and `accepted` is false where it lies farther from it
than nearly all training texts of that language do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .holdout import held_out, spread
from .textblocks import TextBlock, text_blocks

DIMENSIONS = 4096
GRAM_SIZES = (2, 3, 4)
NO_LANGUAGE = "und"

# Digits and ASCII punctuation count as one blank: they say nothing about a language.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def _lowered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the lower-cased text and whether it has a letter."""
    for b in batches:
        text = b.column(b.schema.get_field_index("text")).cast(pa.large_string())
        letters = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False)
        yield b.append_column("lowered", pc.utf8_lower(text)).append_column("has_letter", letters)


def gram_counts(block: TextBlock) -> np.ndarray:
    """Rows of n-gram counts, hashed to DIMENSIONS columns; whole texts."""
    data = _LETTERS[block.data].astype(np.uint32)
    n, rows = len(data), len(block)
    doc = np.repeat(np.arange(rows, dtype=np.int64) * DIMENSIONS, np.diff(block.bounds))
    ends = np.repeat(block.bounds[1:], np.diff(block.bounds))
    out = np.zeros(rows * DIMENSIONS, np.float32)
    position = np.arange(n)
    code = np.zeros(n, np.uint32)
    for k in range(max(GRAM_SIZES)):
        code[: n - k] += data[k:] * _FACTORS[k]
        if k + 1 in GRAM_SIZES:
            whole = position + k < ends
            cell = (code * np.uint32(0x2C1B3C6D) + np.uint32(k)) >> np.uint32(20)
            out += np.bincount(doc[whole] + cell[whole], minlength=len(out))
    return out.reshape(rows, DIMENSIONS)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * idf)


def _cluster(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from the row farthest from those chosen before."""
    centres = x[:1]
    while len(centres) < min(k, len(x)):
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        own = (x @ centres.T).argmax(axis=1)
        centres = _unit(np.vstack([x[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centres)]))
    return centres


def fit_languages(
    labelled: DataFrame, centroids: int = 4, sample_per_language: int = 1500, reject_share: float = 0.005
) -> pd.DataFrame:
    """Centroids of each language from about `sample_per_language` of its texts.

    `labelled` has doc_id, text and lang; rows without a language or without a
    letter are not used. One row per centroid: lang, centre (already weighted by
    the n-grams' rarity), radius (the lowest accepted cosine). Empty if there is nothing to learn from.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return pd.DataFrame({"lang": [], "centre": [], "radius": [], "idf": []})
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, sample_per_language / n))])
    sample = labelled.where(spread() < share[F.col("lang")]).select("lang", "text")

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(_lowered(batches), "lowered"):
            keep = np.asarray(block.column("has_letter").to_numpy(zero_copy_only=False), bool)
            found = gram_counts(block)[keep].astype("<u2")
            yield pa.RecordBatch.from_arrays(
                [block.column("lang").filter(pa.array(keep)), pa.array([x.tobytes() for x in found], pa.binary())],
                ["lang", "counts"],
            )

    vectors = sample.mapInArrow(counts, "lang string, counts binary").checkpoint()

    def presence(groups: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(DIMENSIONS), 0
        for b in groups:
            for x in b.column(0).to_pylist():
                seen += np.frombuffer(x, "<u2") > 0
                rows += 1
        yield pa.RecordBatch.from_arrays([pa.array([seen.tolist()]), pa.array([rows], pa.int64())], ["seen", "rows"])

    parts = vectors.select("counts").mapInArrow(presence, "seen array<double>, rows bigint").collect()
    seen, rows = np.sum([r["seen"] for r in parts], axis=0), sum(r["rows"] for r in parts)
    idf = np.log((1 + rows) / (1 + seen)) + 0.1

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        x = _weigh(np.vstack([np.frombuffer(c, "<u2") for c in group["counts"]]).astype(np.float32), idf)
        found = _cluster(x, centroids)
        radius = float(np.quantile((x @ found.T).max(axis=1), reject_share))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": [c.tolist() for c in found], "radius": radius})

    model = vectors.groupBy("lang").applyInPandas(centres, "lang string, centre array<double>, radius double").toPandas()
    model["idf"] = [idf] * len(model)
    return model.sort_values("lang", kind="stable", ignore_index=True)


def predict_languages(docs: DataFrame, model: pd.DataFrame, sharpness: float = 25.0) -> DataFrame:
    """Add lang_pred, score and accepted to doc_id and the columns after it but text.

    A null text, one without a letter, or a model without languages gives `und`,
    score 0 and accepted false. Score is the share of the chosen language in a
    soft maximum over the languages' best cosines. Equal cosines go to the
    language that comes first in the alphabet.
    """
    names = sorted(set(model["lang"]))
    centres = np.vstack([np.zeros((0, DIMENSIONS)), *model["centre"]]).astype(np.float32)
    owner = [np.flatnonzero(model["lang"] == name) for name in names]
    radius = np.array([model["radius"][o[0]] for o in owner])
    idf = np.asarray(model["idf"][0] if names else np.ones(DIMENSIONS), np.float32)
    kept = [c for c in docs.columns if c != "text"]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(_lowered(batches), "lowered", 1 << 20):
            known = np.asarray(block.column("has_letter").to_numpy(zero_copy_only=False), bool) & bool(names)
            best, score, near = np.zeros(len(block), int), np.zeros(len(block)), np.zeros(len(block), bool)
            if known.any():
                cosine = _weigh(gram_counts(block), idf) @ centres.T
                by_language = np.stack([cosine[:, o].max(axis=1) for o in owner], axis=1)
                best = by_language.argmax(axis=1)
                top = by_language.max(axis=1)
                score = 1 / np.exp(sharpness * (by_language - top[:, None])).sum(axis=1)
                near = top >= radius[best]
            labels = np.where(known, np.array([*names, NO_LANGUAGE], object)[best], NO_LANGUAGE)
            yield pa.RecordBatch.from_arrays(
                [*map(block.column, kept), pa.array(labels, pa.string()), pa.array(np.where(known, score, 0.0), pa.float64()), pa.array(near & known)],
                [*kept, "lang_pred", "score", "accepted"],
            )

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return docs.mapInArrow(predict, schema)


def run_document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", held_out(4))
    model = fit_languages(docs.where("NOT held_out").select("doc_id", "text", "lang"))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model)
