"""Near-duplicate documents: an exact Jaccard join over a token-group matrix.

A document is its set of word shingles. Two similar sets share a tenth of their
shingles among their rarest three tenths (prefix filter), so only those enter
the matrix. Documents that share most rare shingles with the same earlier
document form a group of bounded size; a matrix entry says that a shingle
occurs in a group. How many of a document's rare shingles occur in a group, and
then its overlap with the union of the members' sets, bound its overlap with
every member, and only members of qualifying groups are compared.

Groups are first compared within themselves and with the group of their leading
document, which joins most near copies into components. Then groups that share
rare shingles meet, once per shingle however many members have it, and only
documents of another component are compared with the other group's members. So
a large family of near copies does not meet itself pair by pair, and still no
link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import checkpoint_dir
from .textblocks import TextBlock, Words, mix, shingles, text_blocks

# Shingle counts are kept in so many cells, whatever the corpus' size; they only order shingles by rarity.
CELL_BITS = 20
_CELL = np.uint64(64 - CELL_BITS)
_SLICE = 1 << 14

# Shingles per group: bounds what one comparison holds in memory. A larger set is a group of its own.
GROUP_SHINGLES = 1 << 15


def _sets(block: TextBlock, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingles, sorted."""
    found, first = shingles(Words(block), size)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        yield np.unique(found[a:b])


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many document shingles fall into each of 2**CELL_BITS cells, over all documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.int64)
        for block in text_blocks(batches):
            found, _ = shingles(Words(block), size)
            cells += np.bincount((found >> _CELL).astype(np.int64), minlength=len(cells))
        parts = cells.astype("<u4").reshape(-1, _SLICE)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts))), pa.array([p.tobytes() for p in parts])], ["part", "n"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for part, n in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(n, "<u4").astype(np.int64)
        rows = [(k, v.astype("<i8").tobytes()) for k, v in total.items()]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int64()), pa.array([v for _, v in rows], pa.binary())], ["part", "n"])

    kind = "part bigint, n binary"
    parts = docs.select("text").mapInArrow(count, kind).repartition("part").mapInArrow(add, kind).collect()
    cells = np.zeros((1 << CELL_BITS) // _SLICE * _SLICE, np.int64)
    for r in parts:
        cells[r["part"] * _SLICE : (r["part"] + 1) * _SLICE] = np.frombuffer(r["n"], "<i8")
    return cells


def _set_id(own: np.ndarray) -> int | None:
    """Equal for equal sets, None for the empty one."""
    return int(mix(mix(own).sum(keepdims=True)).view(np.int64)[0]) if len(own) else None


def _set_sizes(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles and node, which names the document's set (null if empty)."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = [(len(own), _set_id(own)) for own in _sets(block, size)]
            columns = [pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *columns], ["doc_id", "n_shingles", "node"])

    return docs.mapInArrow(describe, "doc_id bigint, n_shingles bigint, node bigint")


def _rare_shingles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """node, n_shingles and the rarest shingles of every set, once per block of texts."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, size))

    def rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = {}
            for own in _sets(block, size):
                node = _set_id(own)
                if node is not None and node not in found:
                    keep = len(own) - -(-percent * len(own) // 100) + max(1, len(own) // 10)
                    by_count = np.argsort(counts.value[(own >> _CELL).astype(np.int64)], kind="stable")
                    found[node] = len(own), own[by_count[:keep]].view(np.int64)
            lengths = [len(r) for _, r in found.values()]
            columns = [np.repeat(np.array(list(found), np.int64), lengths), np.repeat(np.array([n for n, _ in found.values()], np.int64), lengths)]
            shingle = np.concatenate([np.zeros(0, np.int64), *(r for _, r in found.values())])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (shingle, *columns)], ["shingle", "node", "n_shingles"])

    return docs.select("text").mapInArrow(rare, "shingle bigint, node bigint, n_shingles bigint")


def _least_shared(n: str, percent: int) -> F.Column:
    """How many rare shingles a set of size `n` shares at least with any similar set.

    A similar set has at least `percent` hundredths of its size, and two sets
    share at least a tenth of the smaller size.
    """
    return F.greatest(F.lit(1), F.floor(F.ceil(F.col(n) * percent / 100) / 10))


def _shared_shingles(rare: DataFrame, percent: int) -> DataFrame:
    """shingle, node, n_shingles of rare shingles in two or more sets, for nodes with enough of them."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row, whose partner may come in the next batch
        for b in batches:
            if not b.num_rows:
                continue
            rows = b if held is None else pa.Table.from_batches([held, b]).combine_chunks().to_batches()[0]
            token, node = np.asarray(rows.column(0)), np.asarray(rows.column(1))
            same = (token[1:] == token[:-1]) & (node[1:] != node[:-1])
            shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            if held is not None:
                shared[0] &= not held_shared
            held, held_shared = rows.slice(rows.num_rows - 1), bool(shared[-1])
            yield rows.filter(pa.array(shared))

    sorted_rows = rare.repartition("shingle").sortWithinPartitions("shingle", "node")
    shared = sorted_rows.mapInArrow(keep, "shingle bigint, node bigint, n_shingles bigint").distinct().checkpoint()
    likely = shared.groupBy("node").agg(F.count("*").alias("shared"), F.first("n_shingles").alias("n"))
    return shared.join(likely.where(F.col("shared") >= _least_shared("n", percent)).select("node"), "node")


def _assign_groups(shared: DataFrame) -> DataFrame:
    """node, n_shingles, leader and member_of.

    A node's leader is the first node of most of its rare shingles; nodes with
    one leader form groups, split at GROUP_SHINGLES by a hash.
    """
    first = shared.groupBy("shingle").agg(F.min("node").alias("leader"))
    votes = shared.join(first, "shingle").groupBy("node", "n_shingles", "leader").count()
    best = votes.groupBy("node", "n_shingles").agg(F.max(F.struct("count", (-F.col("leader")).alias("minus"))).alias("best"))
    best = best.select("node", "n_shingles", (-F.col("best.minus")).alias("leader"))
    parts = best.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    return best.join(parts, "leader").select("node", "n_shingles", "leader", F.xxhash64("leader", part).alias("member_of"))


def _whole_sets(docs: DataFrame, described: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """node, member_of and member, the node with its whole set."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [block.column("member_of"), block.column("node"), pa.array([s.tobytes() for s in _sets(block, size)], pa.binary())],
                ["member_of", "node", "shingles"],
            )

    first = described.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(groups.select("node", "member_of"), "node")
    texts = docs.join(first, "doc_id").select("member_of", "node", "text")
    found = texts.mapInArrow(sets, "member_of bigint, node bigint, shingles binary")
    return found.select("node", "member_of", F.struct("node", "shingles").alias("member"))


def _incidence(members: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes, set sizes and which of the vocabulary's shingles each node has."""
    node = np.asarray(members.field(0))
    sets = [np.frombuffer(x, np.uint64) for x in members.field(1).to_pylist()]
    has = np.zeros((len(node), len(vocabulary)), np.float32)
    for i, own in enumerate(sets):
        at = np.minimum(np.searchsorted(vocabulary, own), len(vocabulary) - 1)
        has[i, at[vocabulary[at] == own]] = 1
    return node, np.array([len(s) for s in sets]), has


def _union(members: pa.Array) -> np.ndarray:
    return np.unique(np.concatenate([np.frombuffer(x, np.uint64) for x in members.field(1).to_pylist()]))


def linked_nodes(left: pa.Array, right: pa.Array, percent: int) -> Iterator[tuple[int, int]]:
    """Nodes of two groups that similar pairs connect, each with the smallest node it is connected to here."""
    common = np.intersect1d(_union(left), _union(right), assume_unique=True)
    if not len(common):
        return
    a, size_a, in_a = _incidence(left, common)
    b, size_b, in_b = _incidence(right, common)
    # The overlap with the other group's union bounds the overlap with its members.
    open_a = 100 * in_a.sum(axis=1) >= percent * size_a
    open_b = 100 * in_b.sum(axis=1) >= percent * size_b
    a, size_a, in_a, b, size_b, in_b = a[open_a], size_a[open_a], in_a[open_a], b[open_b], size_b[open_b], in_b[open_b]
    both = (in_a @ in_b.T).astype(np.int64)
    links = 100 * both >= percent * (size_a[:, None] + size_b[None, :] - both)
    links &= a[:, None] != b[None, :]
    label_a, label_b = a.copy(), b.copy()
    top = np.iinfo(np.int64).max
    while links.any():
        from_b = np.where(links, label_b[None, :], top).min(axis=1, initial=top)
        new_a = np.minimum(label_a, from_b)
        new_b = np.minimum(label_b, np.where(links, new_a[:, None], top).min(axis=0, initial=top))
        if (new_a == label_a).all() and (new_b == label_b).all():
            break
        label_a, label_b = new_a, new_b
    for node, label in {*zip(a.tolist(), label_a.tolist()), *zip(b.tolist(), label_b.tolist())}:
        if node != label:
            yield node, label


def _compare(pairs: DataFrame, percent: int) -> DataFrame:
    """Compare the members of left with those of right; connected nodes as (node, linked)."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [x for i in range(b.num_rows) for x in linked_nodes(b.column(0)[i].values, b.column(1)[i].values, percent)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["node", "linked"])

    return pairs.select("left", "right").mapInArrow(compare, "node bigint, linked bigint")


def connected(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component, until no label changes.

    Each round takes the smallest label among neighbours and then that label's
    own label, so long chains shorten quickly.
    """
    links = links.union(links.select("linked", "node")).distinct().checkpoint()
    labels = links.groupBy("node").agg(F.least(F.min("linked"), F.col("node")).alias("label")).checkpoint()
    while True:
        named = labels.select(F.col("node").alias("linked"), F.col("label").alias("near"))
        near = links.join(named, "linked").groupBy("node").agg(F.min("near").alias("near"))
        step = labels.join(near, "node").select("node", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        jump = step.select(F.col("node").alias("label"), F.col("label").alias("next"))
        step = step.join(jump, "label").select("node", F.least("label", "next").alias("label"), "old").checkpoint()
        labels = step.select("node", "label")
        if step.where("label < old").isEmpty():
            return labels


def _meetings(shared: DataFrame, known: DataFrame) -> DataFrame:
    """Where two groups with sets of different components share a shingle.

    `known` has node, member_of and label. Returns one row per shingle and pair
    of groups, however many of their nodes have it: shingle, own, member_of,
    the least n_shingles in `own`, and low, the smallest label in `member_of`,
    which is below another one in `own`.
    """
    places = shared.join(known.select("node", "member_of", "label"), "node").groupBy("shingle", "member_of").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.min("n_shingles").alias("least")
    )
    split = places.groupBy("shingle").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.count("*").alias("groups"))
    places = places.join(split.where("low < high AND groups > 1").select("shingle"), "shingle").checkpoint()
    asking = places.select("shingle", F.col("member_of").alias("own"), "high", "least")
    asked = places.select("shingle", "member_of", "low")
    return asking.join(asked, "shingle").where("member_of <> own AND low < high").drop("high")


def _open_questions(shared: DataFrame, groups: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Nodes, each with the other groups that may hold a similar set of another component.

    Of two components that with the larger label asks. Returns node, n_shingles
    and member_of, the group to ask.
    """
    known = groups.join(labels, "node", "left").select("node", "n_shingles", "member_of", F.coalesce("label", "node").alias("label"))
    met = _meetings(shared, known).groupBy("own", "member_of").agg(
        F.count("*").alias("count"), F.min("least").alias("least"), F.min("low").alias("low")
    )
    met = met.where(F.col("count") >= _least_shared("least", percent)).select("own", "member_of", "low")
    asking = known.select("node", "n_shingles", F.col("member_of").alias("own"), "label")
    return met.join(asking, "own").where("low < label").select("node", "n_shingles", "member_of")


def _asked_groups(questions: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """left, the nodes that ask a group, and right, its members.

    Those who ask one group come in packs of up to about GROUP_SHINGLES, so the
    group's sets are copied once per pack and not once per node.
    """
    packs = questions.groupBy("member_of").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("packs"))
    pack = F.pmod(F.xxhash64("node"), F.col("packs")).alias("pack")
    asking = questions.join(packs, "member_of").select("node", "member_of", pack).join(sets.select("node", "member"), "node")
    return asking.groupBy("member_of", "pack").agg(F.collect_list("member").alias("left")).join(groups, "member_of").select("left", "right")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of `docs` (doc_id, text).

    Documents link when their sets of `shingle_words`-word shingles have a
    Jaccard similarity of at least `percent` hundredths; component_id is the
    smallest doc_id reachable by links. With fewer words the whole sequence is
    one shingle; texts without words link with nothing. Every row is returned,
    repeated rows each for itself.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    described = _set_sizes(docs, shingle_words).checkpoint()
    shared = _shared_shingles(_rare_shingles(docs, shingle_words, percent), percent).checkpoint()
    assigned = _assign_groups(shared).checkpoint()
    sets = _whole_sets(docs, described, assigned, shingle_words).checkpoint()
    groups = sets.groupBy("member_of").agg(F.collect_list("member").alias("right"))

    led = assigned.select(F.col("node").alias("leader"), F.col("member_of").alias("led_by"))
    elsewhere = assigned.join(led, "leader").where("led_by <> member_of").select("member_of", "led_by").distinct()
    left = groups.withColumnRenamed("right", "left")
    with_leader = elsewhere.join(left, "member_of").drop("member_of").join(groups.withColumnRenamed("member_of", "led_by"), "led_by")
    within = groups.where(F.size("right") > 1).select(F.col("right").alias("left"), "right")
    links = _compare(with_leader.select("left", "right").union(within), percent).checkpoint()
    questions = _open_questions(shared, assigned, connected(links), percent).checkpoint()
    labels = connected(links.union(_compare(_asked_groups(questions, sets, groups), percent)))

    first_ids = described.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    sets_of = first_ids.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = sets_of.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = sets_of.join(smallest, "label").select("node", "component_id")
    return described.join(components, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def run_near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents: five-word shingles, Jaccard similarity of 0.8 or more."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
