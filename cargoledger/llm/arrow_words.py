"""Words of many texts at once with Arrow's string kernels, each distinct word held once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .textblocks import text_blocks

BLOCK_BYTES = 1 << 23


@dataclass
class WordBlock:
    """The words of some rows: `row` and `word` have one entry per word, `terms` the distinct words."""

    rows: pa.RecordBatch
    row: np.ndarray
    word: np.ndarray
    terms: pa.Array

    def column(self, name: str) -> pa.Array:
        return self.rows.column(self.rows.schema.get_field_index(name))


def word_blocks(batches: Iterable[pa.RecordBatch], gaps: str) -> Iterator[WordBlock]:
    """Lower-case A-Z and split the whole texts of column `text` at `gaps`, a regular expression.

    Null and empty texts have no words. A batch is handled in blocks of a few
    megabytes; a longer text is a block of its own.
    """
    for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
        lists = pc.split_pattern_regex(pc.ascii_lower(block.column("text")), gaps)
        words = pc.list_flatten(lists)
        filled = pc.greater(pc.binary_length(words), 0)
        coded = pc.dictionary_encode(pc.filter(words, filled))
        row = pc.filter(pc.list_parent_indices(lists), filled)
        yield WordBlock(block.rows, row.to_numpy().astype(np.int64), coded.indices.to_numpy().astype(np.int64), coded.dictionary)
