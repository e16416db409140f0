"""Exact search for the vectors with the largest inner products.

Vectors are turned first, by an orthogonal matrix that puts most of their
length into few leading components; it is fitted on a bounded sample and
changes no inner product.  Each turned vector is cut into segments, coarse ones
and finer ones, and keeps the mean and the deviation of each.  From these
follows a lower bound of the distance of two vectors, and so an upper bound of
their inner product: a segment of n components adds at most
n * (mean * mean + deviation * deviation).  Each candidate is held against the
worst of a query's best results so far, coarse bounds first, and only the
survivors' products are worked out, in whole numbers.

Vectors travel in blocks.  Every block of queries meets every block of
candidates once, and keeps only its best results.  The sample also gives each
query a first bound, so that no task starts with nothing to compare against.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorlake.llm.cluster import with_code

#: How many leading components are segments of their own, level by level; each later segment is twice as long.
LEADING = (1, 16)
QUERY_ROWS, CANDIDATE_ROWS, SAMPLE_ROWS = 1024, 8192, 2048
#: Up to this share of survivors, they are looked up one query at a time.
FEW = 1 / 16


def _blocks(vectors: DataFrame, prefix: str, rows: int) -> DataFrame:
    """Vectors in blocks of at most ``rows``: ids and components as bytes of int64."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), rows):
                part = batch.slice(lo, rows)
                sizes = part["components"].value_lengths().to_numpy()
                block = np.zeros((len(part), max(1, sizes.max())), np.int64)
                block[np.arange(block.shape[1]) < sizes[:, None]] = part["components"].flatten().to_numpy()
                ids = part["id"].to_numpy()
                order = np.argsort(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[order].tobytes()], pa.binary()), pa.array([block[order].tobytes()], pa.binary())],
                    [f"{prefix}_ids", f"{prefix}_components"])

    return vectors.mapInArrow(run, f"{prefix}_ids binary, {prefix}_components binary")


def _padded(block: np.ndarray, width: int) -> np.ndarray:
    return np.pad(block, ((0, 0), (0, width - block.shape[1])))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products in whole numbers, by the faster float routine where it is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return a @ b.T if largest >= 2 ** 53 else (a.astype(float) @ b.T.astype(float)).astype(np.int64)


class Sample:
    """Some of the vectors: they show how to turn all of them, and give each query a first bound."""

    def __init__(self, ids: np.ndarray, components: np.ndarray):
        self.ids, self.components = ids, components
        x = components.astype(float)
        self.axes = np.linalg.eigh(x.T @ x)[1][:, ::-1]  # those that hold most length first

    def turned(self, block: np.ndarray) -> np.ndarray:
        """Components beyond the sample's stay as they are."""
        width = len(self.axes)
        return np.hstack([_padded(block[:, :width], width) @ self.axes, block[:, width:]])

    def first_bound(self, ids: np.ndarray, components: np.ndarray, k: int) -> np.ndarray:
        """The k-th best score of each query within the sample, which the whole can only raise."""
        if len(self.ids) <= k:
            return np.full(len(ids), -np.inf)
        width = max(components.shape[1], self.components.shape[1])
        scores = _products(_padded(components, width), _padded(self.components, width)).astype(float)
        scores[ids[:, None] == self.ids] = -np.inf
        # Large scores were rounded just now, and a bound must not be too high.
        return np.nextafter(np.partition(scores, len(self.ids) - k, axis=1)[:, len(self.ids) - k], -np.inf)


def _summary(turned: np.ndarray, leading: int) -> np.ndarray:
    """Mean and deviation of each segment, times the root of its length: their products bound the inner one.

    A small share of the vector's length is added, more than what rounding can take away.
    """
    cuts = [*range(1, leading), *(leading * 2 ** i for i in range(64))]
    parts = np.split(turned, [c for c in cuts if c < turned.shape[1]], axis=1)
    return np.column_stack([*(f(c, axis=1) * np.sqrt(c.shape[1]) for c in parts for f in (np.mean, np.std)),
                            np.linalg.norm(turned, axis=1) * 1e-5])


class Best:
    """The best results so far of a block of queries."""

    def __init__(self, ids: np.ndarray, components: np.ndarray, k: int, sample: Sample):
        self.ids, self.components, self.k, self.sample = ids, components, k, sample
        self.found = np.zeros((3, 0), np.int64)  # index of the query, candidate, score
        self.least = sample.first_bound(ids, components, k)

    def hopeful(self, ids: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Which candidates (columns) may be among the best of which queries (rows)."""
        open_pairs = self.ids[:, None] != ids
        width = max(block.shape[1], self.components.shape[1])
        own, others, left = *(self.sample.turned(_padded(x, width)) for x in (self.components, block)), np.arange(len(ids))
        for leading in LEADING:
            bound = _summary(own, leading) @ _summary(others[left], leading).T
            open_pairs[:, left] &= bound >= self.least[:, None]
            left = left[open_pairs[:, left].any(axis=0)]
        return open_pairs

    def meet(self, ids: np.ndarray, block: np.ndarray) -> None:
        """Take in what a block of candidates has to offer."""
        open_pairs = self.hopeful(ids, block)
        left = open_pairs.any(axis=0)
        ids, block, open_pairs = ids[left], block[left], open_pairs[:, left]
        if not len(ids):
            return
        width = max(block.shape[1], self.components.shape[1])
        own, block = _padded(self.components, width), _padded(block, width)
        if open_pairs.mean() <= FEW:
            query, candidate = np.nonzero(open_pairs)
            score = np.concatenate([block[rows] @ x for x, rows in zip(own, open_pairs)])
        else:
            scores = _products(own, block)
            if len(ids) > self.k:
                ranked = np.where(open_pairs, scores, np.iinfo(np.int64).min)
                open_pairs &= scores >= np.partition(ranked, len(ids) - self.k, axis=1)[:, len(ids) - self.k, None]
            query, candidate = np.nonzero(open_pairs)
            score = scores[query, candidate]
        good = score >= self.least[query]
        found = np.hstack([self.found, [query[good], ids[candidate[good]], score[good]]])
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, place < self.k]
        last = place == self.k - 1
        self.least[found[0, last]] = found[2, last]

    def rows(self) -> pa.RecordBatch:
        query, candidate, score = self.found
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[query], candidate, score)],
                                          ["query_id", "id", "score"])


def _sample(vectors: DataFrame) -> Sample:
    """At most SAMPLE_ROWS vectors, spread evenly by a hash of their ids."""
    share = min(1.0, 2 * SAMPLE_ROWS / max(1, vectors.count()))
    rows = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(SAMPLE_ROWS).collect()
    block = np.zeros((len(rows), max((len(r.components) for r in rows), default=1) or 1), np.int64)
    for row, r in zip(block, rows):
        row[:len(r.components)] = r.components
    return Sample(np.array([r.id for r in rows], np.int64), block)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k largest inner products of each query: (query_id, rank, id, score).

    ``vectors`` has ``id`` (long) and ``components`` (array of long); queries
    are the rows for which ``is_query`` holds, candidates all rows with another
    id.  Ties go to the smaller id.  A shorter vector counts as ending in
    zeros.  Rows with a null id or vector take no part; of rows with one id,
    the smallest vector counts.
    """
    with_code(vectors.sparkSession)
    vectors = vectors.where("id is not null and components is not null").groupBy("id").agg(
        F.min("components").alias("components"))
    sample = _sample(vectors)
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    queries = _blocks(vectors.where(is_query), "query", QUERY_ROWS).repartition(max(1, parts // 8))
    candidates = _blocks(vectors, "candidate", CANDIDATE_ROWS).repartition(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for row in batch.to_pylist():
                ids, own = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "query_components"))
                if best is None or not np.array_equal(best.ids, ids):
                    if best:
                        yield best.rows()
                    best = Best(ids, own.reshape(len(ids), -1), k, sample)
                ids = np.frombuffer(row["candidate_ids"], np.int64)
                best.meet(ids, np.frombuffer(row["candidate_components"], np.int64).reshape(len(ids), -1))
        if best:
            yield best.rows()

    found = queries.crossJoin(candidates).mapInArrow(run, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest products for every twentieth one, in steps of 1/64."""
    x = F.col("embedding")
    usable = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(usable).select(
        F.col("vec_id").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * 64)).alias("components"))
    return top_k(vectors, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")
