"""Running values in a total order without a single-task window.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key in
one task, and ``Window.orderBy(seq)`` puts the whole input in one task. Both
fail when one key holds a large share of the rows. The scans here split each
key's order into buckets (for example the arrival second):

1. aggregate every ``(key, bucket)`` to one row (partial, map-side);
2. scan the small bucket table per key to get what all earlier buckets carry;
3. join that carry back and finish the scan inside each ``(key, bucket)``.

Step 3 partitions on ``(key, bucket)``, so a hot key is spread over as many
tasks as it has buckets. The bucket expression must not decrease along the
order. Null keys form their own group, as in ``groupBy``; no row is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

_BUCKET = "_scan_bucket"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _order_key(order: Sequence[str | Column]) -> Column:
    return F.struct(*_cols(order))


_PANE = "_scan_part"


def _attach(d: DataFrame, carry: DataFrame, part: list[str]) -> DataFrame:
    """Join the per-bucket carry onto the rows on one struct of ``(keys, bucket)``.

    A struct is never null and compares null fields as equal, so rows with
    null keys find their carry; and the join leaves the rows hash-partitioned
    on that struct, which is what the window inside each bucket needs, so no
    second shuffle follows. The join is asked to be a merge join: with many
    keys the carry has nearly a row per input row, too many to broadcast.
    """
    keyed = d.withColumn(_PANE, F.struct(*[F.col(c) for c in part]))
    carry_keyed = carry.select(F.struct(*[F.col(c) for c in part]).alias(_PANE),
                               *[c for c in carry.columns if c not in part])
    return keyed.join(carry_keyed.hint("merge"), on=_PANE, how="inner")


def running(df: DataFrame, *, keys: Sequence[str], order: Sequence[str | Column], bucket: Column,
            specs: Sequence[tuple[str, str, str | None]], inclusive: bool = True) -> DataFrame:
    """Add running aggregates per key, in ``order``.

    ``specs`` holds ``(output, op, column)`` with op one of:

    * ``count``: rows so far (column ``None``) or non-null values of column;
    * ``sum``, ``max``, ``min``: of the column's non-null values so far
      (null while there are none);
    * ``last``: the latest non-null value of the column.

    With ``inclusive=False`` the current row is left out ("earlier rows").
    """
    keys = list(keys)
    part = [*keys, _BUCKET]
    d = df.withColumn(_BUCKET, bucket)
    order_key = _order_key(order)

    totals = []
    for out, op, col in specs:
        name = f"_tot_{out}"
        if op == "count":
            totals.append((F.count(F.lit(1)) if col is None else F.count(col)).alias(name))
        elif op == "sum":
            totals.append(F.sum(col).alias(name))
        elif op == "max":
            totals.append(F.max(col).alias(name))
        elif op == "min":
            totals.append(F.min(col).alias(name))
        elif op == "last":
            totals.append(F.max_by(col, F.when(F.col(col).isNotNull(), order_key)).alias(name))
        else:
            raise ValueError(f"unknown scan op {op!r}")
    bucket_totals = d.groupBy(*part).agg(*totals)

    before = (Window.partitionBy(*keys) if keys else Window).orderBy(_BUCKET) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carries = []
    for out, op, _ in specs:
        tot = F.col(f"_tot_{out}")
        if op in ("count", "sum"):
            c = F.sum(tot).over(before)
        elif op == "max":
            c = F.max(tot).over(before)
        elif op == "min":
            c = F.min(tot).over(before)
        else:
            c = F.last(tot, ignorenulls=True).over(before)
        carries.append(c.alias(f"_carry_{out}"))
    carry = bucket_totals.select(*part, *carries)

    joined = _attach(d, carry, part)
    frame_end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(_PANE).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, frame_end)
    outs = []
    for out, op, col in specs:
        cr = F.col(f"_carry_{out}")
        if op == "count":
            w = F.count(F.lit(1)).over(inside) if col is None else F.count(col).over(inside)
            v = F.coalesce(cr, F.lit(0)) + w
        elif op == "sum":
            w = F.sum(col).over(inside)
            v = F.when(cr.isNull() & w.isNull(), F.lit(None)).otherwise(F.coalesce(cr, F.lit(0)) + F.coalesce(w, F.lit(0)))
        elif op == "max":
            v = F.greatest(cr, F.max(col).over(inside))
        elif op == "min":
            v = F.least(cr, F.min(col).over(inside))
        else:
            v = F.coalesce(F.last(col, ignorenulls=True).over(inside), cr)
        outs.append(v.alias(out))
    result = joined.select(*df.columns, *outs)
    return result


def following(df: DataFrame, *, keys: Sequence[str], order: Sequence[str | Column], bucket: Column,
              column: str, output: str) -> DataFrame:
    """Add the value of ``column`` in the next row of the same key (null for the last row)."""
    keys = list(keys)
    part = [*keys, _BUCKET]
    d = df.withColumn(_BUCKET, bucket)
    firsts = d.groupBy(*part).agg(F.min_by(F.col(column), _order_key(order)).alias("_first"))
    per_key = (Window.partitionBy(*keys) if keys else Window).orderBy(_BUCKET)
    carry = firsts.select(*part, F.lead("_first").over(per_key).alias("_next_bucket_first"))
    w = Window.partitionBy(_PANE).orderBy(*_cols(order))
    joined = _attach(d, carry, part)
    nxt = F.when(F.lead(F.lit(1)).over(w).isNull(), F.col("_next_bucket_first")) \
        .otherwise(F.lead(F.col(column)).over(w))
    return joined.select(*df.columns, nxt.alias(output))


def first_reaching(probes: DataFrame, probe_key: str, events: DataFrame, event_key: str,
                   event_value: str, output: str, bucket_width: int) -> DataFrame:
    """For each probe, the smallest ``event_value`` among events with ``event_key >= probe_key``.

    When both event columns rise together (a running maximum and its arrival
    time), this is the first arrival at which the maximum reached the probe.
    It is a suffix minimum over the union of both inputs in key order,
    computed with the bucketed scan, so no range join and no exploded key
    range is needed. ``bucket_width`` is in units of the key.
    """
    ev = events.select(F.col(event_key).cast("bigint").alias("_k"), F.lit(1).alias("_kind"),
                       F.col(event_value).cast("bigint").alias("_v"), F.lit(None).cast("bigint").alias("_p"))
    pr = probes.select(F.col(probe_key).cast("bigint").alias("_k"), F.lit(0).alias("_kind"),
                       F.lit(None).cast("bigint").alias("_v"), F.col(probe_key).cast("bigint").alias("_p"))
    both = ev.unionByName(pr).filter(F.col("_k").isNotNull())
    # Reverse the order so a suffix becomes a prefix: larger keys first, and at an
    # equal key events before probes, so an event exactly at the probe key counts.
    both = both.withColumn("_rk", -F.col("_k")).withColumn("_rkind", -F.col("_kind"))
    scanned = running(both, keys=[], order=["_rk", "_rkind"],
                      bucket=F.floor(F.col("_rk") / F.lit(bucket_width)),
                      specs=[("_best", "min", "_v")])
    return scanned.filter(F.col("_kind") == 0).select(F.col("_p").alias(probe_key), F.col("_best").alias(output))
