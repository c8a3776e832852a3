"""Packing documents into training sequences by power-of-two decomposition.

Each document's token ids are cut into pieces whose lengths are powers of two:
as many full-length pieces as fit, then the binary digits of the rest, longest
first. A piece is a sequence of its own, so no sequence crosses documents and
none is padded; sequences of equal length form a bucket that can be stacked
into batches.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
PIECE_FIELDS = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())]
)


class CachedEncoder:
    """Token ids of texts as little-endian 32-bit integers, encoding each distinct word once.

    `ranks` is the content of a byte-level BPE rank file. A blank followed by a
    visible character always starts a new unit of such a BPE, so a text can be
    encoded word by word. At most `max_words` recently used words are kept
    twice over: when the recent ones reach that number, the older ones go.
    """

    UNIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    END_OF_TEXT = "<|endoftext|>"
    WORD_GAP = re.compile(r" (?=\S)")
    WIDE_GAP = re.compile(r" \s")

    def __init__(self, ranks: bytes, max_words: int = 300_000):
        import tiktoken

        table = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
        self.end_of_text = len(table)
        self.model = tiktoken.Encoding(
            "byte_bpe", pat_str=self.UNIT, mergeable_ranks=table, special_tokens={self.END_OF_TEXT: self.end_of_text}
        )
        self.max_words = max_words
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return self.model.encode_to_numpy(text, allowed_special="all")

    def _learn(self, words: list[str]) -> None:
        """Encode new words together, parted by the end-of-text token."""
        plain = [w for w in words if self.END_OF_TEXT not in w]
        ids = self._encode("".join([f" {w}{self.END_OF_TEXT}" for w in plain]))
        raw, at = ids.astype("<u4").tobytes(), 0
        for w, end in zip(plain, (4 * np.flatnonzero(ids == self.end_of_text)).tolist()):
            self.recent[w] = raw[at:end]
            at = end + 4
        for w in words:
            if w not in self.recent:
                self.recent[w] = self._encode(" " + w).astype("<u4").tobytes()

    def encode(self, text: str) -> bytes:
        head, *rest = self.WORD_GAP.split(text) if self.WIDE_GAP.search(text) else text.split(" ")
        if len(self.recent) > self.max_words:
            self.older, self.recent = self.recent, {}
        new = []
        for w in set(rest).difference(self.recent):
            if (known := self.older.get(w)) is None:
                new.append(w)
            else:
                self.recent[w] = known
        if new:
            self._learn(new)
        return b"".join([self._encode(head).astype("<u4").tobytes(), *map(self.recent.__getitem__, rest)])


def piece_lengths(n: int, max_length: int) -> list[int]:
    """Powers of two that add up to n, none above max_length (itself a power of two)."""
    rest = n % max_length
    return [max_length] * (n // max_length) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, ranks: bytes, max_length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut every document into sequences of power-of-two lengths.

    `docs` needs doc_id and text; other columns are ignored. A document is its
    ids followed by `end_id`; a null or empty text is the end id alone. Repeated
    rows are packed each for itself. Returns one row per piece: doc_id, start
    (the document's ids before it), length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id (unique) and offset (always 0: a piece fills its
    sequence). An empty table gives an empty result.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachedEncoder(ranks)
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, scalar in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = scalar.as_py()
                ids = (encoder.encode(text) if text else b"") + end
                n, start = len(ids) // 4, 0
                for length in piece_lengths(n, max_length):
                    rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], n))
                    start += length
                held += len(ids)
                if held > 1 << 22:
                    yield _piece_batch(rows)
                    rows, held = [], 0
        if rows:
            yield _piece_batch(rows)

    pieces = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECES)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("bigint"))


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE_FIELDS)], schema=PIECE_FIELDS)


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences into one folder per length, so that a reader stacks equal lengths."""
    packed.write.partitionBy("length").parquet(path)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A BPE rank file from `folder`, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def piece_digests(packed: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def run_packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return piece_digests(pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_ranks()))
