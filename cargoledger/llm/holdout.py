"""Which documents a model may learn from: a fixed share is held out by a hash of its id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(modulus: int, remainder: int = 2, id_col: str = "doc_id") -> Column:
    """True where the CRC-32 of the id's text leaves `remainder` when divided by `modulus`."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def spread(id_col: str = "doc_id") -> Column:
    """A number in [0, 1) from the id's hash, to choose a repeatable sample."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / F.lit(float(1 << 30))
