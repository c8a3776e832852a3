"""How far the sources of each language differ in the words they use, and by which words.

Every source's term counts become smoothed shares in parts per billion. Two
sources are compared by the chi-square distance of their shares over all terms
of the language; the terms that a source uses more than the language does are
its marks.

Most counts are small and most terms are missing from most sources, so whole
ranges of terms look alike in many sources. The counts of a block of terms form
one segment tree per source. Equal subtrees share one node, whichever source
they stand in, and two trees are walked down together, each pair of nodes once
with the number of places where it occurs. Only distinct pairs of counts are
priced in the end. All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoledger.sources import storage

from .arrow_words import WordBlock, word_blocks

# Terms are runs of letters a-z and characters beyond ASCII.
GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
BILLION = 1_000_000_000
# Leaves of a segment tree: the terms whose counts are compared together.
LEAVES = 4096
# Counted rows that a task holds before it passes them on.
HELD_ROWS = 2_000_000

COUNTED = "lang string, term string, source string, n bigint, docs bigint"


def _count_block(block: WordBlock) -> pa.Table:
    """Occurrences and documents of every (lang, source, term) of a block."""
    terms = max(1, len(block.terms))
    seen, times = np.unique(block.row * terms + block.word, return_counts=True)
    lang, source = (pc.dictionary_encode(block.column(c)) for c in ("lang", "source"))
    of_row = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    groups, own = np.unique(of_row[seen // terms] * terms + seen % terms, return_inverse=True)
    group, term = groups // terms, groups % terms
    return pa.table(
        {
            "lang": lang.dictionary.take(pa.array(group // max(1, len(source.dictionary)))),
            "term": block.terms.take(pa.array(term)),
            "source": source.dictionary.take(pa.array(group % max(1, len(source.dictionary)))),
            "n": np.bincount(own, times, len(groups)).astype(np.int64),
            "docs": np.bincount(own, minlength=len(groups)),
        }
    )


def _merge(tables: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(tables).group_by(["lang", "term", "source"]).aggregate([("n", "sum"), ("docs", "sum")])
    return merged.select(["lang", "term", "source", "n_sum", "docs_sum"]).rename_columns(["lang", "term", "source", "n", "docs"])


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, term, source, n and docs: partial counts, combined within each task as far as memory allows."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, fresh = [], 0
        for block in word_blocks(batches, GAPS):
            held.append(_count_block(block))
            fresh += held[-1].num_rows
            if fresh > HELD_ROWS:
                held = [_merge(held)]
                fresh = 0
                if held[0].num_rows > HELD_ROWS:
                    yield from held.pop().to_batches(max_chunksize=100_000)
        if held:
            yield from _merge(held).to_batches(max_chunksize=100_000)

    return docs.select("lang", "source", "text").mapInArrow(count, COUNTED)


def kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """lang, term, total and counts (source and n of each source that has it) of terms in enough documents."""
    # One exchange by lang and term serves both groupings.
    per_source = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    per_term = per_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    return per_term.where(F.col("docs") >= least_docs).select("lang", "term", "total", "counts")


def share(n: str | Column, total: str | Column, terms: str | Column) -> Column:
    """1 + floor(10**9 * (n + 1) / (total + terms)), exact for any count."""
    n, total, terms = (F.col(c) if isinstance(c, str) else c for c in (n, total, terms))
    scaled = (n + 1).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)")
    return 1 + F.call_function("div", scaled, (total + terms).cast("decimal(20,0)"))


def _shares(n: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """The same for arrays: long division by three digits at a time stays within 64 bits."""
    whole, rest = np.divmod(n + 1, total + terms)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + terms)
        whole = whole * 1000 + digits
    return 1 + whole


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Segment trees over the rows of `counts` (a power of two wide) with equal subtrees shared.

    Returns the root of each row, the children (left, right) of the nodes of
    each level from the top, and the count of each leaf node.
    """
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes, levels = nodes.reshape(counts.shape), []
    known = len(leaves)
    while nodes.shape[1] > 1:
        pairs, inner = np.unique(nodes[:, ::2] * known + nodes[:, 1::2], return_inverse=True)
        levels.append((pairs // known, pairs % known))
        nodes, known = inner.reshape(len(nodes), -1), len(pairs)
    return nodes[:, 0], levels[::-1], leaves


def compare_trees(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """Distances [a, b] between all rows over their columns; columns of -1 only fill the width."""
    roots, levels, leaves = shared_trees(counts)
    n = len(counts)
    out = np.zeros((n, n), np.int64)
    for a in range(n - 1):
        other = np.arange(a + 1, n)
        mine, theirs, times = np.full(len(other), roots[a]), roots[other], np.ones(len(other), np.int64)
        for left, right in levels:
            size = max(int(left.max()), int(right.max())) + 1
            both = np.concatenate([(other * size + side[mine]) * size + side[theirs] for side in (left, right)])
            distinct, own = np.unique(both, return_inverse=True)
            times = np.bincount(own, np.concatenate([times, times]), len(distinct)).astype(np.int64)
            other, mine, theirs = distinct // size // size, distinct // size % size, distinct % size
        real = leaves[mine] >= 0
        other, mine, theirs, times = other[real], leaves[mine[real]], leaves[theirs[real]], times[real]
        p, q = _shares(mine, totals[a], terms), _shares(theirs, totals[other], terms)
        square = (p - q) ** 2
        np.add.at(out[a], other, times * (square // q))
        np.add.at(out[:, a], other, times * (square // p))
    return out


def pair_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item and value: the distance of every two sources of a language that has kept terms.

    `groups` has one row per lang and source with total and terms. The result
    has a row for every two of them, so they are few enough to be sent to all tasks.
    """
    known: dict[str, tuple[list[str], np.ndarray, int]] = {}
    for lang, rows in groups.select("lang", "source", "total", "terms").toPandas().groupby("lang"):
        known[lang] = (rows["source"].tolist(), rows["total"].to_numpy(np.int64), int(rows["terms"].iloc[0]))
    shared = kept.sparkSession.sparkContext.broadcast(known)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, LEAVES):
                block = batch.slice(start, LEAVES)
                langs = block.column("lang")
                for lang in pc.unique(langs).to_pylist():
                    sources, totals, terms = shared.value[lang]
                    lists = block.filter(pc.equal(langs, lang)).column("counts")
                    counts = np.full((len(sources), 1 << max(0, len(lists) - 1).bit_length()), -1, np.int64)
                    counts[:, : len(lists)] = 0
                    cells = pc.list_flatten(lists)
                    row = pc.index_in(cells.field("source"), pa.array(sources)).to_numpy()
                    counts[row, pc.list_parent_indices(lists).to_numpy()] = cells.field("n").to_numpy()
                    sums[lang] = sums.get(lang, 0) + compare_trees(counts, totals, terms)
        for lang, values in sums.items():
            sources, n = pa.array(shared.value[lang][0]), len(values)
            for a in range(n):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n), pa.array([sources[a].as_py()] * n), sources, pa.array(values[a])], ["lang", "source", "item", "value"]
                )

    # Terms of similar total stand together, so that more subtrees are equal.
    found = kept.select("lang", "counts").mapInArrow(compare, "lang string, source string, item string, value bigint")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def marking_terms(kept: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """lang, source, item, value and rank: the terms that a source uses more than its language, strongest first."""
    terms = kept.select("lang", F.col("term").alias("item"), "total", F.explode("counts").alias("c"))
    terms = terms.select("lang", "item", F.col("total").alias("lang_n"), F.col("c.source").alias("source"), F.col("c.n").alias("n"))
    priced = terms.join(F.broadcast(groups), ["lang", "source"]).select(
        "lang", "source", "item", share("n", "total", "terms").alias("p"), share("lang_n", "lang_total", "terms").alias("q")
    )
    valued = priced.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), F.col("item"))
    return valued.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def source_divergence(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """Compare the sources of each language by their words.

    `docs` needs text, lang and source; nulls count as empty texts, other
    columns are ignored, and repeated rows count each for itself. Terms in at
    least `least_docs` documents of a language are compared. Returns lang,
    source, part, item, value and rank: in part 'pair' item is every other
    source of the language and value the distance to it, in part 'term' item is
    one of the `most_terms` terms that mark the source. Ranks go by descending
    value, then item. A source without terms is compared like any other; a
    language without kept terms has distances of 0. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    folder = storage.work_dir(spark, "term_counts")
    kept_terms(docs, least_docs).sortWithinPartitions("lang", "total").write.parquet(folder)
    kept = spark.read.parquet(folder)
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_total"))
    totals = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0).checkpoint()
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(pair_distances(kept, groups), ["lang", "source", "item"], "left").na.fill(0, ["value"])
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), F.col("item"))
    parts = {"pair": pairs.withColumn("rank", F.row_number().over(order)), "term": marking_terms(kept, groups, most_terms)}
    pair, term = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items())
    return pair.unionByName(term)


def run_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the sources of all documents, per language."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
