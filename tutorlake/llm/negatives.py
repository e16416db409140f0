"""Hard negatives for contrastive training: wrong answers that score just below the right ones.

Candidates are sorted along a Hilbert curve and written as Parquet blocks, so
that the vectors of a block are alike.  Every block has a zone map, the least
and the largest value of each dimension.  From it follows by interval
arithmetic between which bounds an anchor's products with the block's vectors
lie.  An anchor looks for products within windows: any product for its
positives, then a window below each positive for the negatives.  It reads only
blocks whose bounds meet one of its windows.

Vectors are first turned so that few dimensions tell most about them; this
changes no product.  A sample of the candidates narrows each window from the
start, to products that can still be among the best.  Products themselves are
worked out in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorlake.llm.cluster import kept, with_code
from tutorlake.session import checkpoint_dir

BLOCK_ROWS, PACK_ROWS, ZONES = 1024, 256, 1024
#: The turn and the first windows follow from so many candidates.
SAMPLE_ROWS = 4096
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
LEAST, MOST = -(1 << 52), 1 << 52
NONE = np.iinfo(np.int64).min

BLOCK = "block long, label long, ids binary, vectors binary, low binary, high binary"
PACK = "pack long, labels binary, ids binary, vectors binary, least binary, most binary"


class Guide(NamedTuple):
    """What all tasks know of the candidates: how to turn vectors, their range along the curve, and the sample."""

    turn: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` whole numbers; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of cell numbers, all below 2**bits."""
    x = cells.T.astype(np.int64).copy()
    q = 1 << (bits - 1)
    while q > 1:  # undo the turns and flips of the sub-cubes, large ones first
        p = q - 1
        for axis in x:
            high = (axis & q) > 0
            swapped = np.where(high, 0, (x[0] ^ axis) & p)
            x[0] ^= np.where(high, p, swapped)
            axis ^= swapped
        q >>= 1
    x[1:] = np.bitwise_xor.accumulate(x, axis=0)[1:]
    flips = np.zeros(x.shape[1], np.int64)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flips ^= np.where(x[-1] & q, q - 1, 0)
    x ^= flips
    place = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> b & 1)
    return place


def _guide(vectors: DataFrame) -> Guide | None:
    width = vectors.agg(F.max(F.size("components"))).first()[0]
    if width is None:
        return None
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
    own = _matrix(sample["components"].combine_chunks(), max(1, width))
    _, turn = np.linalg.eigh(own.T.astype(float) @ own)
    turn = turn[:, ::-1]
    seen = (own @ turn)[:, :CURVE_DIMENSIONS]
    return Guide(turn, seen.min(0), seen.max(0), sample["id"].to_numpy(), sample["label"].to_numpy(), own)


def _lined_up(vectors: DataFrame, guide: Guide, least: int) -> DataFrame:
    """Vectors sorted by label and then along the curve, in ranges of about equal size and mostly over ``least`` rows."""
    schema = vectors.withColumn("place", F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = (_matrix(batch["components"], len(guide.turn)) @ guide.turn)[:, :CURVE_DIMENSIONS]
            cells = (turned - guide.begin) / np.maximum(guide.end - guide.begin, 1e-9) * (1 << CURVE_BITS)
            places = hilbert_places(np.clip(cells, 0, (1 << CURVE_BITS) - 1).astype(np.int64), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], schema.names)

    order = ["label", "place", "id"]
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lined = vectors.mapInArrow(run, schema).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return lined.coalesce(max(1, vectors.count() // least))


def _row(kind: str, *values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], [x.split()[0] for x in kind.split(", ")])


def _numbers() -> Iterator[int]:
    """Numbers that no other task gives."""
    return count(TaskContext.get().partitionId() << 32)


def _stored(blocks: DataFrame) -> DataFrame:
    """Blocks as a Parquet table in the shared folder, whose zone maps can be read alone."""
    folder = f"{checkpoint_dir(blocks.sparkSession)}/candidate-blocks-{uuid4().hex}"
    blocks.write.parquet(folder)
    return blocks.sparkSession.read.schema(blocks.schema).parquet(folder)


def candidate_blocks(vectors: DataFrame, guide: Guide) -> DataFrame:
    """Blocks of at most ``BLOCK_ROWS`` candidates of one label, each with its zone map."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _numbers()
        for batch in batches:
            labels = batch["label"].to_numpy()
            edges = np.flatnonzero(np.append(True, labels[1:] != labels[:-1])[:len(labels)])
            for begin, end in zip(edges, np.append(edges[1:], len(labels))):
                for lo in range(begin, end, BLOCK_ROWS):
                    part = batch.slice(lo, min(BLOCK_ROWS, end - lo))
                    order = np.argsort(part["id"].to_numpy())
                    own = _matrix(part["components"], len(guide.turn))[order]
                    turned = own @ guide.turn
                    yield _row(BLOCK, next(numbers), int(labels[lo]), part["id"].to_numpy()[order].tobytes(),
                               own.tobytes(), turned.min(0).tobytes(), turned.max(0).tobytes())

    return _stored(_lined_up(vectors, guide, 8 * BLOCK_ROWS).mapInArrow(run, BLOCK))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products in whole numbers; floating point ones are exact as long as they stay small."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return a @ b.T if largest >= 2 ** 53 else (a.astype(float) @ b.T.astype(float)).astype(np.int64)


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k largest allowed scores of each row; ties go to the earlier column."""
    n = scores.shape[1]
    ranks = np.where(allowed, scores * n + np.arange(n - 1, -1, -1), NONE)
    if n > k:
        allowed = allowed & (ranks >= np.partition(ranks, n - k, axis=1)[:, n - k, None])
    return np.nonzero(allowed)


def _allowed(labels: np.ndarray, ids: np.ndarray, other_labels: np.ndarray, other_ids: np.ndarray, same: bool) -> np.ndarray:
    return ((labels[:, None] == other_labels) == same) & (ids[:, None] != other_ids)


def _packs(anchors: DataFrame, guide: Guide, k: int, same: bool) -> DataFrame:
    """Anchors in packs, with windows that the sample has narrowed to what can be among the best k."""
    by_id = np.argsort(guide.ids)
    known = guide._replace(ids=guide.ids[by_id], labels=guide.labels[by_id], vectors=guide.vectors[by_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _numbers()
        for batch in batches:
            for lo in range(0, len(batch), PACK_ROWS):
                part = batch.slice(lo, PACK_ROWS)
                ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
                own = _matrix(part["components"], len(guide.turn))
                windows = max(1, part["least"].value_lengths().to_numpy().max())
                least, most = _matrix(part["least"], windows), _matrix(part["most"], windows)
                missing = np.arange(windows) >= part["least"].value_lengths().to_numpy()[:, None]
                least[missing], most[missing] = 1, 0
                scores = _products(own, known.vectors)
                allowed = _allowed(labels, ids, known.labels, known.ids, same)
                for w in range(windows):
                    inside = np.where(allowed & (scores <= most[:, w, None]), scores, LEAST)
                    if inside.shape[1] >= k:
                        least[:, w] = np.maximum(least[:, w], np.partition(inside, inside.shape[1] - k, axis=1)[:, -k])
                yield _row(PACK, next(numbers), *(x.tobytes() for x in (labels, ids, own, least, most)))

    return kept(_lined_up(anchors, guide, 4 * PACK_ROWS).mapInArrow(run, PACK))


def _arrays(row: dict, *names: str, kind: type = np.int64) -> list[np.ndarray]:
    """The row's packed columns as matrices, with as many rows as the first one has numbers."""
    return [np.frombuffer(row[c], kind).reshape(len(row[names[0]]) // 8, -1) for c in names]


def blocks_to_read(packs: DataFrame, blocks: DataFrame, guide: Guide, same: bool) -> DataFrame:
    """Which blocks each pack has to read: (pack, block).

    A block is needed if its zone map allows products within a window of an anchor.
    """

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), ZONES):
                part = batch.slice(lo, ZONES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part[c].to_numpy().tobytes()], pa.binary()) for c in ("block", "label")]
                    + [pa.array([b"".join(part[c].to_pylist())], pa.binary()) for c in ("low", "high")],
                    ["blocks", "block_labels", "low", "high"])

    zones = blocks.select("block", "label", "low", "high").coalesce(8).mapInArrow(
        bundled, "blocks binary, block_labels binary, low binary, high binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                labels, own, least, most = _arrays(row, "labels", "vectors", "least", "most")
                numbers, low, high = _arrays(row, "blocks", "low", "high", kind=float)
                turned = own @ guide.turn
                up, down = np.maximum(turned, 0), np.minimum(turned, 0)
                room = 1e-9 * (np.abs(turned) @ np.maximum(np.abs(low), np.abs(high)).T) + 1e-6  # for rounding
                top, bottom = up @ high.T + down @ low.T + room, up @ low.T + down @ high.T - room
                meets = np.zeros(top.shape, bool)
                for w in range(least.shape[1]):
                    meets |= (least[:, w] <= most[:, w])[:, None] & (top >= least[:, w, None]) & (bottom <= most[:, w, None])
                meets &= (labels == np.frombuffer(row["block_labels"], np.int64)) == same
                needed = numbers.view(np.int64)[meets.any(axis=0), 0]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(needed), row["pack"])), pa.array(needed)], ["pack", "block"])

    # The stated anchors meet all zone maps, a block of each at a time; no vectors of candidates are read.
    return packs.drop("ids").crossJoin(zones).mapInArrow(run, "pack long, block long")


def best_in_windows(anchors: DataFrame, blocks: DataFrame, guide: Guide, k: int, same: bool) -> DataFrame:
    """The k largest products within each window of each anchor: (anchor, window, rank, id, score).

    ``anchors`` has id, label, components, and the bounds of its windows in
    ``least`` and ``most`` (arrays).  Candidates are of the anchor's label
    (``same``) or of another one.  Ties go to the smaller id.
    """
    packs = _packs(anchors, guide, k, same)
    pairs = kept(blocks_to_read(packs, blocks, guide, same))
    of_block = blocks.select("block", F.col("label").alias("block_label"), F.col("ids").alias("block_ids"),
                             F.col("vectors").alias("block_vectors"))
    read = packs.join(pairs, "pack").drop("pack").join(of_block, "block").drop("block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                labels, ids, own, least, most = _arrays(row, "labels", "ids", "vectors", "least", "most")
                of, others = _arrays(row, "block_ids", "block_vectors")
                scores = _products(own, others)
                allowed = _allowed(labels[:, 0], ids[:, 0], np.full(len(of), row["block_label"]), of[:, 0], same)
                for w in range(least.shape[1]):
                    anchor, candidate = _best(scores, allowed & (scores >= least[:, w, None]) & (scores <= most[:, w, None]), k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[anchor, 0]), pa.array(np.full(len(anchor), w, np.int32)), pa.array(of[candidate, 0]),
                         pa.array(scores[anchor, candidate])], ["anchor", "window", "id", "score"])

    found = read.mapInArrow(run, "anchor long, window int, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "anchor", "window", "rank", "id", "score")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has ``id`` and ``label`` (long) and ``components`` (array of
    long, below 2**20 or so, that products stay below 2**52).  Anchors are the
    rows for which ``is_anchor`` holds.  An anchor's positives are the other
    rows of its label with the largest inner products.  For each of them, the
    negatives are the rows of other labels with the largest products among
    those within ``window``, in per cent of the positive's product, its bounds
    included.  Ties go to the smaller id; fewer rows give fewer results.

    Rows with a null id, label or vector take no part.  Of rows with one id,
    the smallest label and vector count.  A shorter vector ends in zeros.
    """
    with_code(vectors.sparkSession)
    vectors = kept(vectors.where("id is not null and label is not null and components is not null")
                   .groupBy("id").agg(F.min(F.struct("label", "components")).alias("v")).select("id", "v.label", "v.components"))
    guide = _guide(vectors)
    if guide is None:
        return vectors.limit(0).selectExpr("id anchor_id", "id positive_id", "0 rank", "id negative_id", "id positive_score",
                                           "id negative_score")
    blocks = candidate_blocks(vectors, guide)
    anchors = vectors.where(is_anchor)
    any_product = [F.array(F.lit(x)).alias(name) for x, name in ((LEAST, "least"), (MOST, "most"))]
    right = kept(best_in_windows(anchors.select("*", *any_product), blocks, guide, positives, True))
    score, (low, high) = F.col("score"), window
    below = right.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct(
        "rank", F.ceil(score * low / 100).alias("least"), F.floor(score * high / 100).alias("most")))).alias("windows"))
    wrong = best_in_windows(anchors.join(below, F.col("id") == F.col("anchor")).select(
        "id", "label", "components", F.col("windows.least").alias("least"), F.col("windows.most").alias("most")),
        blocks, guide, negatives, False)
    right = right.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return wrong.join(right, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def usable_vectors(rows: DataFrame, steps: int = 256) -> DataFrame:
    """Embeddings as ``hard_negatives`` takes them, in steps of 1/``steps``; vectors with odd components are left out."""
    x = F.col("embedding")
    usable = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return rows.where(usable).select(F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"),
                                     F.transform(x, lambda v: F.floor(v.cast("double") * steps)).alias("components"))
