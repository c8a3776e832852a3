"""Document fingerprints that also tell where texts differ: a Merkle tree in text form.

The leaves are a text's small paragraphs: sentences, lines, and parts of at most
32 characters of longer ones. A section is a run of leaves that ends where a
leaf's hash says so, so an edit changes its own section only. The root hashes
the sections: equal roots mean equal texts. A fingerprint is
`root:sections:leaves`, with short hashes joined by dots below the root.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LAST_ID = (1 << 63) - 1

LEAF = r"(?s)[^.!?\n]{1,32}[.!?\n]*\s?|[.!?\n]+\s?"
# Leaf hashes of 32 digits up to one that ends in 0 or 1: about eight leaves a section.
SECTION = r"(?:[0-9a-f]{31}[2-9a-f])*+[0-9a-f]{31}[01]|(?:[0-9a-f]{31}[2-9a-f])++"


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text has that of the empty one."""
    leaves = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LEAF), F.lit(0)), F.md5)
    sections = F.transform(F.regexp_extract_all(F.array_join(leaves, ""), F.lit(SECTION), F.lit(0)), F.md5)
    short = [F.array_join(F.transform(part, lambda h: F.substring(h, 1, 8)), ".") for part in (sections, leaves)]
    return F.concat_ws(":", F.sha2(F.array_join(sections, ""), 256), *short)


def leaf_hashes(print_: Column) -> Column:
    """The distinct leaves of a fingerprint."""
    return F.array_distinct(F.split(F.substring_index(print_, ":", -1), r"\."))


def likeness(a: Column, b: Column) -> Column:
    """Share of leaves that two fingerprints have in common, from 0 to 1 for equal texts."""
    own, other = leaf_hashes(a), leaf_hashes(b)
    return F.when(a == b, 1.0).otherwise(2.0 * F.size(F.array_intersect(own, other)) / (F.size(own) + F.size(other)))


def edited_leaves(a: Column, b: Column) -> Column:
    """Places (from 0) of the leaves of `a` that `b` lacks."""
    own = F.split(F.substring_index(a, ":", -1), r"\.")
    place = F.transform(own, lambda h, i: F.when(~F.array_contains(leaf_hashes(b), h), i))
    return F.filter(place, lambda i: i.isNotNull())


def _ranges(docs: DataFrame) -> DataFrame:
    """doc_id, text (never null) and part: documents of neighbouring ids share a part, those without an id are dealt out."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("double").alias("_id"))
    cuts = sorted(set(docs.approxQuantile("_id", [i / parts for i in range(1, parts)], 0.2 / parts)))
    ranged = Bucketizer(splits=[-math.inf, *(cuts or [0.0]), math.inf], inputCol="_id", outputCol="_part", handleInvalid="keep").transform(docs)
    unnamed = -1 - F.pmod(F.xxhash64("text"), F.lit(parts))
    return ranged.select("doc_id", "text", F.when(F.col("doc_id").isNull(), unnamed).otherwise(F.col("_part").cast("bigint")).alias("part"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text and next_text, that of the next larger id; the largest id is followed by the smallest.

    Texts move once, to their range of ids. Each range also gets a copy of the
    next one's first document. Of repeated ids the first text in order stands
    for the next document; without an id there is none.
    """
    ranged = _ranges(docs)
    first = F.min_by("text", F.struct("doc_id", "text")).alias("text")
    heads = ranged.where("doc_id IS NOT NULL").groupBy("part").agg(first, F.min("doc_id").alias("head"), F.max("doc_id").alias("last"))
    # One row per range: few enough to be put in order by a single task.
    order = Window.orderBy("part")
    guests = heads.select(
        F.coalesce(F.lag("part").over(order), F.max("part").over(Window.partitionBy())).alias("part"), "text", F.lag("part").over(order).isNull().alias("round"), "head"
    )
    guests = guests.select(F.when(~F.col("round"), F.col("head")).alias("doc_id"), "text", "part", F.lit(True).alias("guest"))
    rows = ranged.withColumn("guest", F.lit(False)).unionByName(guests).withColumn("place", F.coalesce("doc_id", F.lit(LAST_ID)).cast("decimal(20,0)") + F.col("doc_id").isNull().cast("int"))
    later = Window.partitionBy("part").orderBy(F.col("place").desc()).rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("next_text", F.min_by("text", F.struct("place", "text")).over(later)).where("NOT guest").select(
        "doc_id", "text", F.when(F.col("doc_id").isNotNull(), F.col("next_text")).alias("next_text")
    )


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of `docs` (doc_id, text) and the same text with its second half replaced.

    The last floor(n / 2) characters give way to the first as many of the next
    document. near_edited and near_next are the likeness of a text's fingerprint
    to the edited text's and to the next document's. Null texts are empty; rows
    without an id have an empty next text. An empty table gives an empty result.
    """
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    following = F.coalesce("next_text", F.lit(""))
    both = with_next_text(docs).select(
        "doc_id", n.cast("bigint").alias("n_chars"), F.concat(F.left("text", n - half), F.left(following, half)).alias("edited"),
        fingerprint(F.col("text")).alias("fingerprint"), fingerprint(following).alias("next_fingerprint"),
    )
    both = both.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def run_document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, of their edited texts, and how alike they are."""
    return compare_with_next(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
