"""A set of 64-bit hashes as a bit array of bounded size, for dropping rows before a join.

A hash outside the set can be taken for a member, never the other way round.
A full array therefore only lets more rows through to the join that follows.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 2**28  # 32 MB
_CELL = 2**15  # bits in one bitmap aggregate


def hash_set(hashes: DataFrame, column: str, max_bits: int = MAX_BITS) -> Broadcast:
    """The values of a long column as a broadcast bit array of 16 bits a row, ``max_bits`` at most."""
    bits = 2**20
    while bits < min(max_bits, 16 * hashes.count()):
        bits *= 2
    place = F.col(column).bitwiseAND(F.lit(bits - 1))
    cells = hashes.groupBy(F.shiftright(place, 15).alias("cell")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit(_CELL - 1))).alias("bits")
    )
    out = np.zeros((bits // _CELL, _CELL // 8), np.uint8)
    for cell, found in cells.where("cell IS NOT NULL").toLocalIterator():
        out[cell] = np.frombuffer(found, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(out.ravel())


def contains(array: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of some unsigned 64-bit hashes may be in the set."""
    place = hashes & np.uint64(8 * len(array) - 1)
    return (array[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
