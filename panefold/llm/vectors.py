"""Near-duplicate embeddings by an exact metric range join.

Unit vectors within a cosine threshold lie within a fixed distance. Pivots split the vectors of a label into cells of
the nearest pivot; a vector is copied into every other cell that, by the triangle inequality, could hold a neighbour
of it. Each cell then finds the neighbours of its own vectors alone, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panefold.llm.common import stored
from panefold.llm.components import connected_components
from panefold.session import reuse

#: Vectors of a cell that are compared at once with as many others.
BLOCK = 2048


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _spread_out(points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Points beyond ``reach`` of all those kept before them, and the distances between the kept ones.

    Cells of closer pivots would hold copies of the same vectors. Distances are norms of differences, as those taken
    from dot products are lost to rounding between almost equal points.
    """
    apart = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    kept: list[int] = []
    for i, row in enumerate(apart):
        if not (row[kept] <= reach).any():
            kept.append(i)
    return points[kept], apart[np.ix_(kept, kept)]


def _cells(vectors: DataFrame, pivots: dict[str, tuple[np.ndarray, np.ndarray]], reach: float) -> DataFrame:
    """Each vector once in its own cell, and once in every other cell within reach of the border."""
    sent = vectors.sparkSession.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = np.array(batch.column("space").to_pylist(), object)
            for space in dict.fromkeys(spaces):
                rows = np.flatnonzero(spaces == space)
                part = batch.take(pa.array(rows))
                x, (p, apart) = _matrix(part.column("unit")), sent.value[space]
                squares = 2 - 2 * x @ p.T
                own = squares.argmin(1)
                # The distance to the border between two cells; a neighbour beyond it is at least as far. The slack
                # is more than the squares can lose to rounding.
                slack = 1e-14 * (100 + x.shape[1])
                near = squares - squares[np.arange(len(x)), own][:, None] <= 2 * reach * apart[own] + slack
                near[np.arange(len(x)), own] = True
                which, cell = np.nonzero(near)
                out = part.take(pa.array(which))
                yield pa.RecordBatch.from_arrays(
                    [out.column("space"), pa.array(cell.astype(np.int32)), pa.array(cell == own[which]), out.column("node"),
                     out.column("copies"), out.column("unit")], ["space", "cell", "own", "node", "copies", "unit"])

    return vectors.mapInArrow(assign, "space string, cell int, own boolean, node long, copies long, unit array<double>")


def _neighbours(threshold: float):
    """Links of a block's own vectors: their number, and enough of them to keep what they connect."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("node")
        asks = np.array(table.column("asks").to_pylist(), bool)
        answers = np.array(table.column("answers").to_pylist(), bool)
        nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        x = _matrix(table.column("unit").combine_chunks())
        rows, columns = np.flatnonzero(asks), np.flatnonzero(answers)
        linked = x[rows] @ x[columns].T >= threshold
        linked &= nodes[rows][:, None] != nodes[columns]
        found = linked @ copies[columns]
        row_of = np.full(len(nodes), -1)
        row_of[rows] = np.arange(len(rows))
        root, a, b = np.full(len(nodes), -1), [], []
        for seed in range(len(rows)):
            if found[seed] and root[rows[seed]] < 0:
                wave, reached = np.array([seed]), np.zeros(len(columns), bool)
                while len(wave):
                    root[rows[wave]] = rows[seed]
                    fresh = linked[wave].any(0) & ~reached
                    reached |= fresh
                    wave = row_of[columns[fresh]]
                    wave = wave[wave >= 0]
                    wave = wave[root[rows[wave]] < 0]
                hit = columns[reached]
                # A vector that an earlier group reached stands for that group: one link joins the two.
                ours = (root[hit] < 0) | (root[hit] == rows[seed])
                other = np.unique(np.where(ours, hit, root[hit]))
                root[hit[ours]] = rows[seed]
                a += [int(nodes[rows[seed]])] * len(other)
                b += nodes[other].tolist()
        own = nodes[rows]
        return pa.table({"node": np.concatenate([own, np.array(a, np.int64)]),
                         "links": np.concatenate([found, np.zeros(len(a), np.int64)]),
                         "other": pa.array([None] * len(own) + b, pa.int64())})

    return compare


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 threshold: float = 0.98, cell_size: int = 4096, most_pivots: int = 1024) -> DataFrame:
    """Links between vectors of the same label with a cosine of at least ``threshold``, in double precision.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors linked directly) and ``component_id`` (the
    smallest id reachable, itself included). Rows of a null label, and vectors that are null, empty, zero or hold a
    null or non-finite component, link with nothing; so do vectors of different lengths. Equal vectors are compared
    once and counted as often as they occur. Rows with a null id count as neighbours and keep a null component if no
    id is reachable through equal vectors. Pivots are a sample of at most ``most_pivots`` vectors a label.
    """
    v = F.col(vector_col).cast("array<double>")
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    usable = F.col(label_col).isNotNull() & (norm > 0) & (norm < float("inf")) & ~F.isnan(norm)
    rows = reuse(vectors.select(F.col(id_col).alias("id"), F.when(F.coalesce(usable, F.lit(False)), F.concat_ws(
        ":", F.size(v), F.col(label_col).cast("string"))).alias("space"), v.alias("v"), norm.alias("norm"))
        .select("id", "space", F.when(F.col("space").isNotNull(), F.transform("v", lambda x: x / F.col("norm"))).alias("unit")))
    distinct = reuse(rows.filter("space is not null").groupBy("space", "unit")
                     .agg(F.min("id").alias("node"), F.count("*").alias("copies")).filter("node is not null"))
    # The sample of a space grows with it, up to most_pivots.
    wanted = distinct.groupBy("space").agg(F.least(F.lit(most_pivots), F.ceil(F.count("*") / cell_size)).alias("k"))
    first = Window.partitionBy("space").orderBy(F.xxhash64("node"), "node")
    sample = (distinct.select("space", "node", "unit", F.row_number().over(first).alias("place"))
              .filter(F.col("place") <= most_pivots).join(wanted, "space").filter("place <= k"))
    pivots: dict[str, list] = {}
    for space, unit in sample.select("space", "unit").collect():
        pivots.setdefault(space, []).append(unit)
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-9
    cells = stored(_cells(distinct, {space: _spread_out(np.array(units), reach) for space, units in pivots.items()}, reach), "cells")
    # A cell of many blocks compares each block of its own vectors with each block of all.
    blocks = cells.groupBy("space", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    task = lambda i, j, asks, answers: F.struct(i.alias("i"), j.alias("j"), asks.alias("asks"), answers.alias("answers"))
    yes, no = F.lit(True), F.lit(False)
    tasks = F.concat(F.transform(F.filter(every, lambda k: F.col("own")), lambda j: task(block, j, yes, block == j)),
                     F.transform(F.filter(every, lambda k: ~F.col("own") | (k != block)), lambda i: task(i, block, no, yes)))
    found = (cells.join(blocks, ["space", "cell"]).select("space", "cell", "node", "copies", "unit", F.explode(tasks).alias("t"))
             .select("space", "cell", "t.*", "node", "copies", "unit").groupBy("space", "cell", "i", "j")
             .applyInArrow(_neighbours(threshold), "node long, links long, other long"))
    found = reuse(found)
    components = connected_components(found.filter("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    result = (distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(components, "node", "left")
              .select("space", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    return (rows.join(result, ["space", "unit"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))
