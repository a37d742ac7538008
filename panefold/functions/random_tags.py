"""Deterministic per-row random integers.

``rand(seed)`` depends on how rows are spread over partitions, which changes
after any shuffle. Hashing the seed with a row's stable identity gives the
same draw on every rerun, whatever the partitioning, and is still uniform
over the range.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def uniform_int(start: int, end: int, seed: int, *identity: Column) -> Column:
    """An integer in ``[start, end)`` drawn from a hash of ``seed`` and the row identity."""
    if end <= start:
        raise ValueError("empty range: end must exceed start")
    width = end - start
    h = F.xxhash64(F.lit(seed), *identity)
    return (F.pmod(h, F.lit(width)) + F.lit(start)).cast("int")
