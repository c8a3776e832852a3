"""A training corpus from raw documents, stage by stage.

Toxic documents go, one document of each group of near copies stays, passages
that occurred before are cut out, documents that hold benchmark items go, and
the rest is packed into sequences. Every stage is written as Parquet and read
again by the next one, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.llm.contamination import benchmark_matches
from cargoledger.llm.holdout import held_out
from cargoledger.llm.near_duplicates import near_duplicate_groups
from cargoledger.llm.packing import pack, piece_digests, read_ranks
from cargoledger.llm.repeated_passages import remove_repeats
from cargoledger.llm.toxicity import fit_toxicity, segment_evidence
from cargoledger.sources.storage import work_dir
from cargoledger.sources.tables import is_bounded

TOXIC_FROM = 0.3
# Keys of dropped rows that are sent to all tasks at most; they take about 50 MB.
FEW_KEYS = 2_000_000


def _without(docs: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not in `gone`. A few keys go to the texts; only for more do texts move to meet them."""
    gone = gone.checkpoint()
    return docs.join(F.broadcast(gone) if is_bounded(gone, FEW_KEYS) else gone, key, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose chance of being toxic is below TOXIC_FROM, with a row_key that tells all rows apart."""
    model = fit_toxicity(docs.where(~held_out(4)), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = segment_evidence(docs, model, keep_text=True).where(F.col("score") < TOXIC_FROM)
    return scored.select(*docs.columns, F.monotonically_increasing_id().alias("row_key"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near copies, that with the smallest id, and all others.

    Rows are told apart by row_key, which goes: ids may be missing or repeated.
    """
    groups = near_duplicate_groups(docs.select(F.col("row_key").alias("doc_id"), "text"))
    rows = docs.select("row_key", "doc_id").join(groups.select(F.col("doc_id").alias("row_key"), "component_id"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))["row_key"]
    kept = rows.groupBy("component_id").agg(first.alias("kept"), F.count("*").alias("size")).where("size > 1")
    copies = rows.join(kept, "component_id").where("row_key <> kept").select("row_key")
    return _without(docs, copies, "row_key").select(*(c for c in docs.columns if c != "row_key"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 100-byte strings that occurred before; those with nothing else go."""
    kept = remove_repeats(docs).where("n_removed = 0 OR kept_text RLIKE '\\\\S'")
    changed = F.col("n_removed") > 0
    texts = kept.withColumn("text", F.col("kept_text")).withColumn(
        "n_chars", F.when(changed, F.char_length("kept_text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    )
    return texts.select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Those with one are known by id and
    checksum, so missing or shared ids neither save them nor take others along."""
    key = F.xxhash64("doc_id", "text")
    found = benchmark_matches(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs.withColumn("_key", key), found.select(F.col("doc_id").alias("_key")).distinct(), "_key").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 2,048 tokens."""
    return piece_digests(pack(docs, read_ranks()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("benchmark_items", drop_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
