"""A set of hashes as a bitmap of bounded size, for tasks that should pass on little else."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The bitmap has at least 16 bits for each hash up to this size: 32 MB. Beyond, more hashes pass by chance.
MOST_BITS = 1 << 28
_BUCKET = 1 << 15


def hash_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """Bitmap of the distinct values of a long column, combined on the executors; read with ``may_contain``."""
    bits = 1 << min(MOST_BITS.bit_length() - 1, max(20, (16 * hashes.count()).bit_length()))
    bit = F.pmod(column, F.lit(bits))
    table = np.zeros((bits // _BUCKET, _BUCKET // 8), np.uint8)
    for bucket, part in hashes.groupBy(F.floor(bit / _BUCKET)).agg(F.bitmap_construct_agg(bit % _BUCKET)).toLocalIterator():
        table[bucket] = np.frombuffer(part, np.uint8)
    return table.ravel()


def may_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False only for hashes that are not in the set."""
    place = (hashes % np.uint64(8 * len(table))).astype(np.int64)
    return (table[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
