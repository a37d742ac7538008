"""Hard negatives from blocks of vectors in Hilbert order.

Vectors of a label are sorted along a Hilbert curve and cut into blocks, which are stored as Parquet with the smallest
and largest value of every dimension. From these ranges, interval arithmetic bounds the score of an anchor with anything
in a block; only where the bounds reach what the anchor still looks for is the block compared with it. The result is
exact: a block is left out only if nothing in it can count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from panefold.llm.common import stored
from panefold.session import run_folder

#: Vectors of a block.
BLOCK = 256
#: Anchors that are sent to the executors at once; more are handled in turns.
ANCHORS = 4096
#: Dimensions and bits of the curve; together they fit a long.
DIMENSIONS, BITS = 12, 5
LARGEST = np.iinfo(np.int64).max

_BLOCKS = "label string, ids array<long>, width int, vectors array<long>, low array<long>, high array<long>"


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point along the Hilbert curve; coordinates are whole numbers of ``bits`` bits."""
    x, n = points.astype(np.int64).T.copy(), points.shape[1]
    for level in range(bits - 1, 0, -1):  # undo the turns of each sub-cube, the coarsest first
        below = (1 << level) - 1
        for axis in range(n):
            flip = (x[axis] >> level & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(flip, below, swap)
            x[axis] ^= swap
    for axis in range(1, n):
        x[axis] ^= x[axis - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    index = np.zeros_like(turned)
    for level in range(bits - 1, -1, -1):
        for axis in range(n):
            index = index << 1 | (x[axis] ^ turned) >> level & 1
    return index


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


@F.arrow_udf(LongType())
def _curve(vectors: pa.Array) -> pa.Array:
    x = _matrix(vectors)[:, :DIMENSIONS].astype(float)
    spread = np.sqrt(np.mean(x * x, axis=1, keepdims=True)) if x.shape[1] else np.ones((len(x), 1))
    scaled = (x / np.where(spread > 0, spread, 1) + 2) / 4 * (1 << BITS)
    grid = np.clip(scaled, 0, (1 << BITS) - 1).astype(np.int64)
    return pa.array(hilbert_index(np.pad(grid, ((0, 0), (0, DIMENSIONS - grid.shape[1]))), BITS))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of one label from sorted rows; inside a block, rows are ordered by id."""
    for batch in batches:
        labels, ids, x = batch.column("label").to_pylist(), batch.column("id").to_numpy(), _matrix(batch.column("vector"))
        rows, start = [], 0
        for end in range(1, len(ids) + 1):
            if end == len(ids) or end - start == BLOCK or labels[end] != labels[start]:
                at = start + np.argsort(ids[start:end], kind="stable")
                rows.append((labels[start], ids[at], x.shape[1], x[at].ravel(), x[at].min(0), x[at].max(0)))
                start = end
        columns = list(zip(*rows)) or [[]] * 6
        lists = [pa.array(columns[k], pa.list_(pa.int64())) for k in (1, 3, 4, 5)]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), lists[0], pa.array(columns[2], pa.int32()), *lists[1:]],
                                         ["label", "ids", "width", "vectors", "low", "high"])


class Best:
    """The ``k`` highest scores of every slot, ties by smaller id, among all that are offered."""

    def __init__(self, slots: int, k: int):
        self.k, self.floor = k, np.full(slots, -LARGEST)
        self.held = [np.zeros(0, np.int64)] * 3

    def offer(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(slot):
            return
        slot, score, ids = [np.concatenate(pair) for pair in zip(self.held, (slot, score, ids))]
        order = np.lexsort((ids, -score, slot))
        slot = slot[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        top = order[place < self.k]
        self.held = [np.sort(slot[place < self.k], kind="stable"), score[top], ids[top]]
        full = place == self.k - 1
        self.floor[slot[full]] = score[order[full]]


class Anchors:
    """Anchors with their windows of scores: ``low`` and ``high`` have a row per anchor and a column per window."""

    def __init__(self, labels: list[str], ids: np.ndarray, vectors: list[list[int]], low: np.ndarray, high: np.ndarray):
        self.ids, self.low, self.high = ids, low, high
        self.labels = np.array(labels, object)
        self.x = _matrix(pa.array(vectors, pa.list_(pa.int64())))

    def search(self, batches: Iterator[pa.RecordBatch], k: int, same_label: bool) -> Iterator[pa.RecordBatch]:
        """The ``k`` best rows of each window among the given blocks, of the anchor's label or of all others."""
        windows = self.low.shape[1]
        best = Best(self.low.size, k)
        for batch in batches:
            for block in batch.to_pylist():
                width = min(block["width"], self.x.shape[1])
                floor = np.maximum(self.low, best.floor.reshape(self.low.shape))
                low, high = (np.array(block[c], np.int64)[:width] for c in ("low", "high"))
                x = self.x[:, :width]
                up, down = np.maximum(x, 0), np.minimum(x, 0)
                most, least = _product(up, high) + _product(down, low), _product(up, low) + _product(down, high)
                read = (self.labels == block["label"]) == same_label
                read &= ((most[:, None] >= floor) & (least[:, None] <= self.high)).any(1)
                rows = np.flatnonzero(read)
                if not len(rows):
                    continue
                ids = np.array(block["ids"], np.int64)
                score = _product(x[rows], np.array(block["vectors"], np.int64).reshape(len(ids), -1)[:, :width].T)
                other = self.ids[rows][:, None] != ids
                for w in range(windows):
                    hit, column = np.nonzero((score >= floor[rows, w][:, None]) & (score <= self.high[rows, w][:, None]) & other)
                    best.offer(rows[hit] * windows + w, score[hit, column], ids[column])
        slot, score, ids = best.held
        yield pa.RecordBatch.from_arrays([pa.array(self.ids[slot // windows]), pa.array((slot % windows).astype(np.int32)),
                                          pa.array(ids), pa.array(score)], ["anchor", "window", "id", "score"])


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer matrix product; sums beyond a long become the largest or smallest one."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    about = a.astype(float) @ b.astype(float)
    if largest < 2 ** 53:  # exact, and faster than with integers
        return about.astype(np.int64)
    # Integers wrap around, but come out right if the sum itself fits.
    return np.where(np.abs(about) < 2.0 ** 63, a @ b, np.where(about > 0, LARGEST, -LARGEST))


def _best(blocks: DataFrame, anchors: Anchors, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of every anchor and window, with their ``place`` from 1."""
    sent = blocks.sparkSession.sparkContext.broadcast(anchors)
    found = blocks.mapInArrow(lambda batches: sent.value.search(batches, k, same_label), "anchor long, window int, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).filter(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For the rows that ``anchors`` selects, vectors of other labels that score nearly as high as those of the same.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product. An anchor's positives are
    the ``positives`` best other rows of its label. For each, the ``negatives`` best rows of other labels whose score is
    between ``low`` and ``high`` per cent of the positive's are returned: ``anchor_id``, ``positive_id``, ``rank`` from
    1, ``negative_id``, ``positive_score`` and ``negative_score``. Ties go to the smaller id.

    Rows with a null id, label or vector, or a null or non-finite component, take no part; shorter vectors are filled up
    with zeros; repeated rows count each, but an anchor's id is never its own partner; nothing to return gives an empty
    table; scores beyond a long count as the largest or smallest one. Anchors go to the executors about ANCHORS at a time, and each task keeps only their best rows.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                    F.transform(v, lambda x: F.floor(x * scale)).alias("vector"), anchors.alias("anchor")))
    chosen = stored(rows.filter("anchor").dropDuplicates(["id"]), "anchors")
    sorted_rows = rows.select("id", "label", "vector", _curve("vector").alias("curve")).repartitionByRange("label", "curve", "id")
    blocks = stored(sorted_rows.sortWithinPartitions("label", "curve", "id").mapInArrow(_cut, _BLOCKS), "blocks")
    turns = max(1, -(-chosen.count() // ANCHORS))
    out = run_folder(vectors.sparkSession, "hard_negatives")
    for turn in range(turns):
        part = chosen.filter(F.pmod(F.xxhash64("id"), F.lit(turns)) == turn).select("label", "id", "vector").toArrow()
        labels, ids, x = part["label"].to_pylist(), part["id"].to_numpy(), part["vector"].to_pylist()
        wide = Anchors(labels, ids, x, np.full((len(ids), 1), -LARGEST), np.full((len(ids), 1), LARGEST))
        near = stored(_best(blocks, wide, positives, same_label=True), "positives")
        score = np.full((len(ids), positives), -1, np.int64)
        found = near.select("anchor", "place", "score").toArrow()
        order = np.argsort(ids)
        at = order[np.searchsorted(ids[order], found["anchor"].to_numpy())] if len(ids) else np.zeros(0, np.int64)
        score[at, found["place"].to_numpy() - 1] = found["score"].to_numpy()
        # A negative score has no window: its lower bound lies above its upper one.
        exact = score.astype(object)
        floor, ceiling = [np.where(score < 0, none, bound).astype(np.int64) for none, bound in (
            (1, -(-low * exact // 100)), (0, high * exact // 100))]
        far = _best(blocks, Anchors(labels, ids, x, floor, ceiling), negatives, same_label=False)
        pairs = near.select("anchor", (F.col("place") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        (far.join(pairs, ["anchor", "window"])
         .select(F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"),
                 "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(out))
    return vectors.sparkSession.read.parquet(out)
