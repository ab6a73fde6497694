"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Each positive of an anchor sets a window of scores, from a share of its own score up to it, and the
windows of one anchor overlap. Its positives' scores therefore cut the scale into disjoint slots: a
row falls into exactly one, and only the best few of each slot are kept, first within a block of
rows and then over all blocks. Merging the slots from the lowest upwards gives the best rows at or
below every positive at once; the share then cuts off those that score too low.

Anchors and rows are dealt into blocks of bounded size. Each pair of blocks is scored in one task as
a matrix product, so neither side is ever held whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.components import Scratch

#: Rows and anchors of one block; a task holds one block of each.
ROWS_PER_BLOCK = 8192
ANCHORS_PER_BLOCK = 16_384
#: Anchors scored at once within a task.
_STEP = 256
_FOUND = "slot int, score bigint"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix, shorter ones filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; a component that one side lacks counts as zero."""
    width = min(anchors.shape[1], rows.shape[1])
    a, b = anchors[:, :width], rows[:, :width].T
    if width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2.0**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _positions(values: pa.ChunkedArray, among: pa.ChunkedArray) -> np.ndarray:
    """Where each value stands in ``among``, or -1."""
    return pc.fill_null(pc.index_in(values, value_set=among.combine_chunks()), -1).to_numpy()


def _slot_masks(scores: np.ndarray, same: np.ndarray, limits: np.ndarray | None) -> Iterator[np.ndarray]:
    """One mask per slot: all rows of the anchor's label, or the others between two limits."""
    if limits is None:
        yield same
        return
    for k in range(limits.shape[1]):
        inside = ~same & (scores <= limits[:, k, None])
        yield inside & (scores > limits[:, k + 1, None]) if k + 1 < limits.shape[1] else inside


def _best_of_blocks(most: int, limited: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function over a block of anchors and one of rows: the best ``most`` rows of each slot."""
    none = np.iinfo(np.int64).min

    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")  # argmax takes the first of equal scores
        labels = pc.unique(rows["label"])
        own, theirs = _positions(anchors["label"], pa.chunked_array([labels])), _positions(rows["label"], pa.chunked_array([labels]))
        itself = _positions(anchors["id"], rows["id"])
        left, right = _matrix(anchors["vector"]), _matrix(rows["vector"])
        limits = None
        if limited:
            lists = anchors["limits"].combine_chunks()
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            limits = np.full((len(sizes), int(sizes.max(initial=0))), none)
            limits[np.arange(limits.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 4]
        for lo in range(0, len(left) if len(right) else 0, _STEP):
            part = slice(lo, lo + _STEP)
            scores = _products(left[part], right)
            at = np.arange(len(scores))
            same = own[part, None] == theirs
            known = itself[part] >= 0
            masks = _slot_masks(scores, same, None if limits is None else limits[part])
            for slot, mask in enumerate(masks):
                mask[at[known], itself[part][known]] = False
                open_scores = np.where(mask, scores, none)
                for _ in range(most):
                    best = open_scores.argmax(1)
                    hit = np.flatnonzero(mask[at, best] & (open_scores[at, best] > none))
                    if not len(hit):
                        break
                    found.append((hit + lo, best[hit], np.full(len(hit), slot), scores[hit, best[hit]]))
                    open_scores[hit, best[hit]] = none
        anchor, row, slot, score = (np.concatenate(c) for c in zip(*found))
        return pa.table(
            {
                "anchor": anchors["id"].take(pa.array(anchor)),
                "id": rows["id"].take(pa.array(row)),
                "slot": pa.array(slot, pa.int32()),
                "score": pa.array(score, pa.int64()),
            }
        )

    return find


def _best(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], most: int) -> DataFrame:
    """(anchor, id, slot, score): the best ``most`` rows of every slot of every anchor."""
    anchor_blocks, row_blocks = -(-sizes[0] // ANCHORS_PER_BLOCK) or 1, -(-sizes[1] // ROWS_PER_BLOCK) or 1
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    tasks = 2 * anchor_blocks * row_blocks
    renewed = [F.col(c).alias(c) for c in anchors.columns]  # tells the two sides of one table apart
    left = anchors.select(*renewed, block(anchor_blocks).alias("a")).select("*", every(row_blocks).alias("r"))
    right = rows.select("*", block(row_blocks).alias("r")).select("*", every(anchor_blocks).alias("a"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = (
        left.repartition(tasks, "a", "r")
        .groupBy("a", "r")
        .cogroup(right.repartition(tasks, "a", "r").groupBy("a", "r"))
        .applyInArrow(_best_of_blocks(most, "limits" in anchors.columns), f"anchor {id_type}, id {id_type}, {_FOUND}")
    )
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most).drop("place")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_share: tuple[int, int] = (80, 100),
    id: str = "id",
    label: str = "label",
    vector: str = "vector",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors of whole numbers and must fit in 64 bits. An
    anchor's positives are the ``positives`` best other rows of its label. For each of them come the
    ``negatives`` best rows of other labels whose score lies between ``least_share`` of the
    positive's score and that score. Equal scores are ordered by id, and fewer rows come where there
    are fewer. A positive with a negative score has an empty window.

    Rows with a NULL id, label, vector or component take no part. Of rows that repeat an id, the one
    with the least label and vector counts. Where vectors differ in length, missing components are
    zero. Other columns may have any name; ``is_anchor`` is a condition on the columns of ``vectors``.
    """
    scratch = Scratch(vectors.sparkSession, "hard_negatives")
    usable = F.col(label).isNotNull() & F.col(id).isNotNull() & ~F.coalesce(F.exists(vector, F.isnull), F.lit(True))
    picked = vectors.filter(usable).select(
        F.col(id).alias("id"),
        F.struct(F.col(label).alias("label"), F.col(vector).cast("array<bigint>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"),
    )
    rows = scratch.keep(picked.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    counts = rows.agg(F.count_if("anchor"), F.count("id")).first()
    anchors, others = rows.filter("anchor").drop("anchor"), rows.drop("anchor")

    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id", "score")))
    near = scratch.keep(_best(anchors, others, counts, positives).groupBy("anchor").agg(ordered.alias("positives")))
    limits = F.transform("positives", lambda p: p["score"]).alias("limits")
    limited = anchors.join(near.select(F.col("anchor").alias("id"), limits), "id")
    slots = F.array_sort(F.collect_list(F.struct("slot", (-F.col("score")).alias("below"), "id", "score")))
    far = _best(limited, others, counts, negatives).groupBy("anchor").agg(slots.alias("found"))

    def merge(windows: Column, slot: Column) -> Column:
        """Put the window of ``slot`` before those of the lower slots: its own rows, then theirs."""
        own = F.filter("found", lambda f: f["slot"] == slot)
        lower = F.coalesce(F.get(windows, F.lit(0)), F.slice("found", 1, 0))
        return F.concat(F.array(F.slice(F.concat(own, lower), 1, negatives)), windows)

    upwards = F.reverse(F.sequence(F.lit(0), F.size("positives") - 1))
    none = F.slice(F.array("found"), 1, 0)
    windows = near.join(far, "anchor").withColumn("windows", F.aggregate(upwards, none, merge))
    low, high = least_share
    pairs = windows.select("anchor", F.explode(F.arrays_zip("positives", "windows")).alias("p"))
    times = lambda factor, score: F.lit(factor) * score.cast("decimal(20,0)")
    enough = lambda n: times(low, F.col("p.positives.score")) <= times(high, n["score"])
    kept = pairs.select("anchor", "p.positives", F.posexplode(F.filter("p.windows", enough)).alias("place", "negative"))
    return kept.select(
        F.col("anchor").alias("anchor_id"),
        F.col("positives.id").alias("positive_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"),
        F.col("positives.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )
