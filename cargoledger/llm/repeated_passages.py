"""Removal of repeated passages by prefix doubling over a sample of suffixes.

A byte goes if a string of `length` bytes that covers it also starts earlier.
Prefix doubling ranks suffixes by ever longer beginnings: Spark sorts pairs of
(rank, rank at an offset) with their positions, equal pairs get equal new
ranks, and suffixes that became unique leave. Three things keep this small:

* Every string of `length` bytes contains one anchor, the start of the
  `CORE`-byte string with the lowest hash among those inside it. Equal strings
  have equal anchors, so the first rounds rank anchors only.
* Neighbouring strings that share an anchor form a stretch. A stretch whose
  whole text occurred before is removed at once.
* Only where a stretch shares its anchor's rank but not its whole text are the
  strings themselves ranked, by the pair of ranks of their halves.

All but the first of equal entries are found within each block of texts before
Spark deals out the rest by rank, so a very common passage sends a few entries
per block. Entries travel as packed columns, ten bytes of hashes and little more each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import checkpoint_dir
from .textblocks import RollingHash, TextBlock, mix, text_blocks

CORE = 32

# What is known of an entry: to be compared with others, to be compared and known to have rivals
# (only a witness, it is reported elsewhere), to be ranked at full length, seen earlier as a whole.
OPEN, WITNESS, RIVAL, SEEN = range(4)

NO_ID = -(1 << 63)

# An entry: rank and pair are hashes, doc_id and copy name the document, first and span the string starts it
# stands for.
FIELDS = {"rank": "<u8", "pair": "<u8", "doc_id": "<i8", "copy": "<u2", "first": "<u4", "span": "<u2", "state": "u1"}
# Bytes of each hash that an exchange keeps. With the part they make about 90 bits, enough for 10**12 entries.
HASHES = {"rank": 4, "pair": 6}
PLACES, ORDERED = ("doc_id", "copy", "first", "span", "state"), ("doc_id", "first")

PACKED = "part bigint, entries binary"
MARK = "doc_id bigint, copy bigint, first bigint, last bigint, state bigint"

Entries = dict[str, np.ndarray]


def _lowest(h: np.ndarray, width: int) -> np.ndarray:
    """For every range of `width` values the place of its lowest, the leftmost of equals."""
    n = len(h) - width + 1
    place = np.arange(len(h), dtype=np.uint64)
    out = np.empty(n, np.int64)
    step = 1 << 16
    for a in range(0, n, step):
        b = min(n, a + step)
        part = (h[a : b + width - 1] & ~np.uint64((1 << 24) - 1)) | (place[: b - a + width - 1])
        rows = -(-len(part) // width)
        grid = np.full(rows * width, np.iinfo(np.uint64).max)
        grid[: len(part)] = part
        grid = grid.reshape(rows, width)
        ahead = np.minimum.accumulate(grid, axis=1).ravel()
        behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(behind[: b - a], ahead[width - 1 : width - 1 + b - a])
        out[a:b] = (least & np.uint64((1 << 24) - 1)).astype(np.int64) + a
    return out


def _stretches(block: TextBlock, length: int) -> tuple[np.ndarray, ...]:
    """Rank (anchor text), pair (whole text), row, first and last start of every stretch of a block."""
    sizes = np.maximum(np.diff(block.bounds) - length + 1, 0)
    starts = np.repeat(block.bounds[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    if not len(starts):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    hashes = RollingHash(block.data)
    cores = hashes.windows(CORE)
    anchor = _lowest(cores, length - CORE + 1)[starts]
    change = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    first, last = starts[change], starts[np.append(change[1:], len(starts)) - 1]
    row = np.searchsorted(block.bounds, first, "right") - 1
    return cores[anchor[change]], hashes.ranges(first, last + length), row, first, last


def _judged(entries: Entries) -> Entries:
    """Sort entries by rank, pair and position and settle their states.

    Entries after the first of their pair were seen, unless a repeated row put
    the same entry twice. The first have rivals if their rank holds another
    pair or a witness.
    """
    order = np.lexsort([entries[f] for f in ("first", "copy", "doc_id", "pair", "rank")])
    e = {f: v[order] for f, v in entries.items()}
    if not len(order):
        return e
    new_rank = np.concatenate([[True], e["rank"][1:] != e["rank"][:-1]])
    new_pair = new_rank | np.concatenate([[True], e["pair"][1:] != e["pair"][:-1]])
    lead = np.maximum.accumulate(np.where(new_pair, np.arange(len(order)), 0))
    same = np.logical_and.reduce([e[f] == e[f][lead] for f in ("doc_id", "copy", "first")])
    group = np.cumsum(new_rank) - 1
    crowded = np.bincount(group, new_pair + 2 * (e["state"] == WITNESS)) > 1
    e["was"], e["state"] = e["state"], np.where(same, np.where(crowded[group], RIVAL, OPEN), SEEN)
    e["new_rank"] = new_rank
    return e


def _pack(entries: Entries, parts: int) -> pa.RecordBatch:
    """Entries dealt out by rank, in the order of their documents, which compresses well."""
    part = (entries["rank"] >> np.uint64(33)) % np.uint64(parts)
    order = np.lexsort((entries["first"], entries["doc_id"], part))
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    rows = [(i, order[a:b]) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
    packed = [_squeeze({f: entries[f][own] for f in FIELDS}) for _, own in rows]
    return pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()), pa.array(packed, pa.binary())], ["part", "entries"])


def _squeeze(entries: Entries) -> bytes:
    """Hashes as they are, then everything else compressed: ids and places as differences, which are small."""
    plain = b"".join([entries[f].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes() for f, size in HASHES.items()])
    steps = [np.diff(entries[f].astype(FIELDS[f]), prepend=np.zeros(1, FIELDS[f])) if f in ORDERED else entries[f].astype(FIELDS[f]) for f in PLACES]
    planes = b"".join([np.ascontiguousarray(v.view(np.uint8).reshape(len(v), -1).T).tobytes() for v in steps])
    return len(entries["rank"]).to_bytes(8, "little") + plain + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> Entries:
    n, at, out = int.from_bytes(packed[:8], "little"), 8, {}
    for name, size in HASHES.items():
        whole = np.zeros((n, 8), np.uint8)
        whole[:, :size] = np.frombuffer(packed, np.uint8, n * size, at).reshape(n, size)
        out[name] = whole.view("<u8").reshape(n)
        at += n * size
    sizes = [n * np.dtype(FIELDS[f]).itemsize for f in PLACES]
    planes, at = np.frombuffer(pa.decompress(packed[at:], sum(sizes), "zstd", asbytes=True), np.uint8), 0
    for name, size in zip(PLACES, sizes):
        kind = np.dtype(FIELDS[name])
        values = np.ascontiguousarray(planes[at : at + size].reshape(kind.itemsize, n).T).view(kind).reshape(n)
        out[name] = np.cumsum(values, dtype=kind) if name in ORDERED else values
        at += size
    return out


def _marks(entries: Entries, keep: np.ndarray) -> pa.RecordBatch:
    first = entries["first"][keep].astype(np.int64)
    columns = [entries["doc_id"][keep], entries["copy"][keep], first, first + entries["span"][keep], entries["state"][keep]]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["doc_id", "copy", "first", "last", "state"])


def _block_entries(block: TextBlock, found: tuple[np.ndarray, ...], pairs_matter: bool, parts: int) -> pa.RecordBatch:
    """A block's entries after what the block alone can tell of them.

    Without `pairs_matter` (full-length strings) equal ranks and pairs are equal
    strings, so there are no rivals to look for.
    """
    rank, pair, row, first, last = found
    names = {f: np.asarray(block.column(f))[row] for f in ("doc_id", "copy")}
    places = {"first": first - block.bounds[row], "span": last - first}
    e = _judged({"rank": rank, "pair": pair, **names, **places, "state": np.full(len(rank), OPEN)})
    if not pairs_matter:
        seen = e["state"] == SEEN
        e["state"] = np.where(seen, SEEN, OPEN)
        runs = _runs({f: v[seen] for f, v in e.items()})
        e = {f: np.concatenate([v[~seen], runs[f]]) for f, v in e.items()}
    elif len(rank):
        witness = np.flatnonzero((e["state"] == RIVAL) & e["new_rank"])
        e = {f: np.concatenate([v, v[witness]]) for f, v in e.items()}
        e["state"][len(rank) :] = WITNESS
    return _pack(e, parts)


def _runs(e: Entries) -> Entries:
    """Join entries for neighbouring starts of a document into one entry each."""
    order = np.lexsort((e["first"], e["copy"], e["doc_id"]))
    e = {f: v[order] for f, v in e.items()}
    if not len(order):
        return e
    step = np.diff(e["first"]) != 1
    new = np.concatenate([[True], step | (np.diff(e["doc_id"]) != 0) | (np.diff(e["copy"]) != 0) | (e["first"][1:] % (1 << 15) == 0)])
    start = np.flatnonzero(new)
    e = {f: v[start] for f, v in e.items()}
    e["span"] = np.diff(np.append(start, len(order))) - 1
    return e


def _rerank(entries: DataFrame, pairs_matter: bool) -> DataFrame:
    """Bring entries of equal rank together and keep those seen earlier or with rivals."""

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for _, own in groupby(rows, lambda r: r[0]):  # one part at a time
            waiting = []
            for _, packed in own:
                e = _unpack(packed)
                known = e["state"] >= RIVAL
                if known.any():
                    yield _marks(e, known)
                waiting.append({f: v[~known] for f, v in e.items()})
            e = _judged({f: np.concatenate([x[f] for x in waiting]) for f in FIELDS})
            if len(e["rank"]):
                yield _marks(e, (e["was"] == OPEN) & (e["state"] >= (RIVAL if pairs_matter else SEEN)))

    return entries.repartition("part").sortWithinPartitions("part").mapInArrow(judge, MARK)


def _named(docs: DataFrame) -> DataFrame:
    """All columns, and copy, which tells texts with the same id apart; rows without an id share NO_ID."""
    docs = docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)))
    # Never null, so that inner and outer joins can share one exchange of the texts.
    return docs.withColumn("copy", F.coalesce(F.pmod(F.xxhash64("text"), F.lit(1 << 16)), F.lit(0)))


def _gathered(marks: DataFrame) -> DataFrame:
    """Per document its marks; a document has fewer of them than bytes."""
    return marks.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("first", "last")).alias("marks"))


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Byte spans whose every string of `length` bytes starts earlier somewhere.

    Earlier means a smaller doc_id, or the same document and an earlier start.
    Rows that repeat an id with another text count as further documents, rows
    that repeat id and text as the same one. Returns
    doc_id, copy, first and last start of such strings, spans may touch or
    overlap. Null, empty and short texts have none.
    """
    if not 2 * CORE <= length < 1 << 16:
        raise ValueError(f"length must be at least {2 * CORE} and below {1 << 16}")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(docs.sparkSession)
    half = (length + 1) // 2

    def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield _block_entries(block, _stretches(block, length), True, parts)

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=1 << 19):
            marks = block.column("marks")
            row = np.repeat(np.arange(len(block)), np.diff(np.asarray(marks.offsets)))
            first, last = (np.asarray(marks.flatten().field(i)) for i in (0, 1))
            n = last - first + 1
            row = np.repeat(row, n)
            start = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum()) + block.bounds[row]
            halves = RollingHash(block.data)
            rank = halves.ranges(start, start + half)
            pair = mix(rank * np.uint64(3) + halves.ranges(start + length - half, start + length))
            yield _block_entries(block, (rank, pair, row, start, start), False, parts)

    named = _named(docs)
    ranked = _rerank(named.select("doc_id", "copy", "text").mapInArrow(stretches, PACKED), True).checkpoint()
    rivals = _gathered(ranked.where(F.col("state") == RIVAL))
    ranked_strings = _rerank(named.join(rivals, ["doc_id", "copy"]).select("doc_id", "copy", "text", "marks").mapInArrow(strings, PACKED), False)
    return ranked.where(F.col("state") == SEEN).union(ranked_strings).select("doc_id", "copy", "first", "last")


def _removed(marks: pa.Scalar, size: int, length: int) -> np.ndarray:
    """Start and end of the maximal removed runs of one text."""
    if not marks.is_valid:
        return np.zeros((0, 2), np.int64)
    change = np.zeros(size + 1, np.int64)
    first, last = (np.asarray(marks.values.field(i)) for i in (0, 1))
    np.add.at(change, np.minimum(first, size), 1)
    np.add.at(change, np.minimum(last + length, size), -1)
    covered = np.concatenate([[0], (np.cumsum(change) > 0)[:size].astype(np.int8), [0]])
    return np.flatnonzero(np.diff(covered)).reshape(-1, 2)


def _apply_spans(docs: DataFrame, length: int, added: str, row: Callable[[bytes, np.ndarray], tuple]) -> DataFrame:
    """Replace text by what `row` makes of each text's bytes and removed runs; other columns stay."""
    marked = _named(docs).join(_gathered(repeated_spans(docs, length)), ["doc_id", "copy"], "left")
    kept = [c for c in docs.columns if c != "text"]
    names = [*kept, *(part.split()[0] for part in added.split(", "))]

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = []
            for i, marks in enumerate(block.column("marks")):
                text = block.data[block.bounds[i] : block.bounds[i + 1]]
                rows.append(row(text, _removed(marks, len(text), length)))
            yield pa.RecordBatch.from_arrays([*map(block.column, kept), *map(pa.array, zip(*rows))], names)

    schema = ", ".join([*(f"`{c}` {marked.schema[c].dataType.simpleString()}" for c in kept), added])
    result = marked.select(*kept, "text", "marks").mapInArrow(apply, schema)
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _kept(text: np.ndarray, runs: np.ndarray) -> bytes:
    keep = np.ones(len(text), bool)
    for start, end in runs.tolist():
        keep[start:end] = False
    return text[keep].tobytes()


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Replace text by kept_text and n_removed; other columns stay.

    A character that loses some of its bytes goes as a whole. Null and empty texts
    give an empty kept_text.
    """
    return _apply_spans(
        docs, length, "kept_text string, n_removed bigint",
        lambda text, runs: (_kept(text, runs).decode("utf-8", "ignore"), int((runs[:, 1] - runs[:, 0]).sum())),
    )


def run_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without the 100-byte strings that occurred before."""
    return _apply_spans(
        spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), 100,
        "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
        lambda text, runs: (
            len(text), int((runs[:, 1] - runs[:, 0]).sum()), len(runs), hashlib.sha256(_kept(text, runs)).hexdigest()
        ),
    )
