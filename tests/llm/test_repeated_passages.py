"""What the search for repeated passages needs in memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from cargoledger.llm.repeated_passages import _stretches
from cargoledger.llm.textblocks import text_blocks


def test_stretches_of_a_block_take_little_memory():
    letters = np.random.default_rng(5).integers(97, 123, (500, 4000), np.uint8)  # made-up texts
    (block,) = text_blocks([pa.record_batch({"text": [row.tobytes().decode() for row in letters]})])
    _stretches(block, 100)  # fills the cached powers
    tracemalloc.start()
    try:
        _, _, row, first, last = _stretches(block, 100)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (last - first + 1).sum() == 500 * 3901 and (np.diff(row) >= 0).all()
    assert peak < 60 * len(block.data)
