"""Byte-pair encoding and decoding with an index of pair occurrences.

The new words of a batch of texts are encoded together: an index maps every
mergeable pair of neighbouring tokens to all places where it stands. Merges are
applied in ascending rank, each at all its places at once, and only the pairs
beside a merged place change their entries. Known words are looked up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What byte-level models treat as one unit: English endings, words, numbers, other signs, white space.
UNIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
WORD_GAP = regex.compile(r" (?=\S)")
WIDE_GAP = regex.compile(r" \s")


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself if visible in Latin-1, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """A byte-level vocabulary: ids of bytes, ranked merges of ids, special tokens, and each id's bytes."""

    # More than any token id: a pair of ids as one number is first * SPAN + second.
    SPAN = 1 << 31

    def __init__(self, description: str):
        parts = json.loads(description)
        vocabulary, byte_of = parts["model"]["vocab"], printable_bytes()
        self.byte_ids = [0] * 256
        for sign, byte in byte_of.items():
            self.byte_ids[byte] = vocabulary[sign]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.bytes_of = {i: bytes(byte_of[c] for c in t) for t, i in vocabulary.items()} | {i: t.encode() for t, i in self.special.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
        self.merged = [vocabulary[a + b] for a, b in pairs]
        self.rank = {(vocabulary[a], vocabulary[b]): r for r, (a, b) in enumerate(pairs)}
        codes = np.array([a * self.SPAN + b for a, b in self.rank], np.int64)
        self.ranked = np.argsort(codes)
        self.codes = codes[self.ranked]
        made = {token: r for r, token in enumerate(self.merged)}
        if any(made.get(part, -1) >= r for pair, r in self.rank.items() for part in pair):
            raise ValueError("a merge uses a token that only a later merge makes")
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _places(self, token: np.ndarray, ends: np.ndarray) -> dict[int, list[int]]:
        """The index: where each mergeable pair of neighbours within a unit stands, by rank."""
        pairs = token[:-1] * self.SPAN + token[1:]
        at = np.minimum(np.searchsorted(self.codes, pairs), len(self.codes) - 1)
        found = self.codes[at] == pairs
        found[ends[:-1] - 1] = False
        where = np.flatnonzero(found)
        ranks = self.ranked[at[where]]
        order = np.argsort(ranks, kind="stable")
        active, first = np.unique(ranks[order], return_index=True)
        places, bounds = where[order].tolist(), [*first.tolist(), len(where)]
        return {r: places[a:b] for r, a, b in zip(active.tolist(), bounds, bounds[1:])}

    def merge(self, units: list[bytes]) -> list[list[int]]:
        """Token ids of each unit (not empty)."""
        if not units:
            return []
        rank, merged = self.rank, self.merged
        start = np.array(self.byte_ids, np.int64)[np.frombuffer(b"".join(units), np.uint8)]
        bounds = np.cumsum([len(u) for u in units])
        places, token, ends, n = self._places(start, bounds), start.tolist(), bounds.tolist(), len(start)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        for end in ends:
            after[end - 1] = -1
            if end < n:
                before[end] = -1
        active = list(places)
        heapify(active)
        while active:
            r = heappop(active)
            new = merged[r]
            # A place is stale if an overlapping merge has changed one of its tokens.
            for i in sorted(places.pop(r)):
                j = after[i]
                if j < 0 or rank.get((token[i], token[j])) != r:
                    continue
                token[i], token[j] = new, -1
                k = after[i] = after[j]
                after[j] = -1
                if k >= 0:
                    before[k] = i
                    if (s := rank.get((new, token[k]))) is not None:
                        if s not in places:
                            places[s] = []
                            heappush(active, s)
                        places[s].append(i)
                if (h := before[i]) >= 0 and (s := rank.get((token[h], new))) is not None:
                    if s not in places:
                        places[s] = []
                        heappush(active, s)
                    places[s].append(h)
        return [[t for t in token[a:b] if t >= 0] for a, b in zip([0, *ends], ends)]


class WordEncoder:
    """Encodes texts, remembering the ids of at most twice `max_words` words."""

    def __init__(self, pairs: BytePairs, max_words: int = 400_000):
        self.pairs, self.max_words = pairs, max_words
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        """Cut before every blank that a visible character follows, where a unit always starts."""
        if not WIDE_GAP.search(text):
            head, *rest = text.split(" ")
        else:
            head, *rest = WORD_GAP.split(text)
        return [head, *[" " + r for r in rest]] if head else [" " + r for r in rest]

    def _learn(self, words: list[str]) -> None:
        units = [[u.encode() for u in UNIT.findall(w)] for w in words]
        distinct = list({u for us in units for u in us})
        ids = {u: np.array(i, "<i4").tobytes() for u, i in zip(distinct, self.pairs.merge(distinct))}
        self.recent.update((w, b"".join([ids[u] for u in us])) for w, us in zip(words, units))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        special, split = self.pairs.special, self.pairs.split_special
        cut = []
        for text in texts:
            parts = split.split(text) if split and any(s in text for s in special) else [text]
            cut.append([p for part in parts if part for p in ([part] if part in special else self._pieces(part))])
        if len(self.recent) > self.max_words:
            self.older, self.recent = self.recent, {}
        self.recent |= {s: np.array([i], "<i4").tobytes() for s, i in special.items()}
        new = []
        for word in set().union(*cut).difference(self.recent):
            if (known := self.older.get(word)) is None:
                new.append(word)
            else:
                self.recent[word] = known
        self._learn(new)
        return [b"".join(map(self.recent.__getitem__, words)) for words in cut]


@lru_cache(maxsize=1)
def _load(description: str) -> BytePairs:
    return BytePairs(description)


def _chunks(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of about `size` bytes, at least one row each."""
    rows = max(1, batch.num_rows * size // max(size, batch.column(column).nbytes))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _with_column(docs: DataFrame, old: str, new: str, kind: str, change) -> DataFrame:
    """Replace column `old` by `new` through `change`, a function of a list of Arrow scalars' array."""
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in (old, new)]
    names = [f.name for f in docs.schema if f.name not in (old, new)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = change()
        for batch in batches:
            for part in _chunks(batch, old, 1 << 22):
                yield pa.RecordBatch.from_arrays([*[part.column(n) for n in names], work(part.column(old))], [*names, new])

    return docs.select(*[f"`{n}`" for n in names], F.col(old)).mapInArrow(run, ", ".join([*kept, f"`{new}` {kind}"]))


def encode(docs: DataFrame, description: str) -> DataFrame:
    """Replace the column text by ids, the token ids of the whole text.

    `description` is the content of a tokenizer file with a byte-level
    vocabulary. Special tokens written in a text get their own id. A null or
    empty text has no ids. Other columns stay, except an existing column `ids`,
    which is replaced; repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(description)

    def change():
        encoder = WordEncoder(_load(shared.value))

        def work(texts: pa.Array) -> pa.Array:
            found = encoder.encode([t or "" for t in texts.to_pylist()])
            offsets = np.cumsum([0, *[len(f) // 4 for f in found]]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), "<i4")))

        return work

    return _with_column(docs.withColumn("text", F.col("text").cast("string")), "text", "ids", "array<int>", change)


def decode(encoded: DataFrame, description: str) -> DataFrame:
    """Replace the column ids by text, special tokens included; bytes that form no character become U+FFFD.

    Null and empty ids give an empty text; an id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(description)

    def change():
        bytes_of = _load(shared.value).bytes_of

        def work(ids: pa.Array) -> pa.Array:
            parts = [bytes_of[i] for i in pc.list_flatten(ids).to_numpy().tolist()]
            ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()).tolist()
            return pa.array([b"".join(parts[a:b]).decode("utf-8", "replace") for a, b in zip([0, *ends], ends)], pa.string())

        return work

    return _with_column(encoded, "ids", "text", "string", change)


def read_description(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file from `folder`, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def run_encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents, decode the ids again, and return digests of both."""
    description = read_description()
    encoded = encode(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), description)
    digested = encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids"
    )
    return decode(digested, description).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
