"""Quality of texts: random-indexing word vectors, pooled, and a small network with calibrated scores.

Every token gets a sparse random index vector, and as its word vector the sum
of the index vectors found around it in the whole corpus.  Tokens are hashed
into a fixed number of rows, so that the table of vectors is bounded however
many words there are.  A text is the weighted mean of its tokens' vectors.  A
network of two layers learns from labelled texts, and a temperature fitted on
texts that it did not see makes its scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm.arrays import SpanHashes, chunks, split
from tutorlake.llm.cluster import with_code
from tutorlake.llm.training import labelled

ROWS, DIMENSIONS, NONZERO, WINDOW = 8192, 64, 2, 2
SLICES = 16
TRAINING_TEXTS = 20_000
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 32, 60, 256, 3e-3, 1e-4
COMMON = 1e-3
ACCEPTED = 0.3
#: Kind of each byte: 0 white space and controls, 1 letters and digits, 2 other signs.
KINDS = np.array([0 if b <= 32 else 1 if chr(b).isalnum() or b > 127 else 2 for b in range(256)], np.uint8)


class Vectors(NamedTuple):
    """A word vector for each row of hashed tokens, already weighted by how rare the tokens are."""

    table: np.ndarray


class Network(NamedTuple):
    """Standardisation, two layers, and the temperature that divides the output."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1)
        return (hidden @ self.w2 + self.b2) / self.temperature


def tokens(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row of each token, a run of letters and digits or of other signs; first token of each text.

    A token equal to one of the two before it is a repetition, and all of
    these share the last row.
    """
    begins, ends, first = split(KINDS[data], at)
    rows = (SpanHashes(data).of(begins, ends) % np.uint64(ROWS - 1)).astype(np.int64)
    again = np.zeros(len(rows), bool)
    for step in (1, 2):
        again[step:] |= rows[step:] == rows[:-step]
    return np.where(again, ROWS - 1, rows), first


def word_vectors(docs: DataFrame, text: str = "text") -> Vectors:
    """Word vectors from the neighbours of every token of every text.

    Tasks add up whole numbers, so the result does not depend on their order.
    """
    with_code(docs.sparkSession)
    random = np.random.default_rng(7)
    place = random.integers(0, DIMENSIONS, (ROWS, NONZERO))
    sign = random.choice([-1.0, 1.0], (ROWS, NONZERO))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ROWS, DIMENSIONS + 1), np.int64)
        for batch in batches:
            for _, data, at in chunks(batch["text"]):
                rows, first = tokens(data, at)
                of = np.repeat(np.arange(len(at) - 1), np.diff(first))
                around = np.zeros(ROWS * DIMENSIONS)
                for step in range(1, WINDOW + 1):
                    near = of[step:] == of[:-step]
                    left, right = rows[:-step][near], rows[step:][near]
                    for a, b in ((left, right), (right, left)):
                        for i in range(NONZERO):
                            around += np.bincount(a * DIMENSIONS + place[b, i], sign[b, i], ROWS * DIMENSIONS)
                total[:, :-1] += around.astype(np.int64).reshape(ROWS, DIMENSIONS)
                total[:, -1] += np.bincount(rows, minlength=ROWS)
        yield packed(enumerate(np.split(total, SLICES)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                part = np.frombuffer(row["counts"], np.int64)
                sums[row["slice"]] = sums[row["slice"]] + part if row["slice"] in sums else part
        yield packed(sums.items())

    def packed(parts) -> pa.RecordBatch:
        rows = [(i, x.tobytes()) for i, x in parts]
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int32()),
                                           pa.array([x for _, x in rows], pa.binary())], ["slice", "counts"])

    schema = "slice int, counts binary"
    sums = (docs.select(F.col(text).alias("text")).mapInArrow(count, schema)
            .repartition(SLICES, "slice").mapInArrow(add, schema).collect())
    total = np.zeros((ROWS, DIMENSIONS + 1))
    for row in sums:
        size = ROWS // SLICES
        total[row["slice"] * size:(row["slice"] + 1) * size] = np.frombuffer(row["counts"], np.int64).reshape(size, -1)
    around, n = total[:, :-1], total[:, -1]
    length = np.maximum(np.linalg.norm(around, axis=1, keepdims=True), 1)
    rare = COMMON / (COMMON + n / max(n.sum(), 1))
    return Vectors((around / length * rare[:, None]).astype(np.float32))


def pooled(vectors: Vectors, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The mean of the word vectors of each text; zeros for a text without tokens."""
    rows, first = tokens(data, at)
    out = np.zeros((len(at) - 1, DIMENSIONS), np.float32)
    for lo in range(0, len(out), 256):
        hi = min(lo + 256, len(out))
        of = np.repeat(np.arange(hi - lo), np.diff(first[lo:hi + 1]))
        counts = np.bincount(of * ROWS + rows[first[lo]:first[hi]], minlength=(hi - lo) * ROWS)
        out[lo:hi] = counts.reshape(-1, ROWS).astype(np.float32) @ vectors.table
    return out / np.maximum(np.diff(first), 1)[:, None]


def fitted(x: np.ndarray, y: np.ndarray) -> Network:
    """A network fitted to vectors and their labels (0 or 1); every fifth text sets the temperature."""
    held = np.arange(len(y)) % 5 == 0
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z, random = (x - mean) / scale, np.random.default_rng(11)
    weights = [random.normal(0, DIMENSIONS ** -0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN),
               random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step, own = 0, np.flatnonzero(~held)
    for _ in range(EPOCHS):
        for rows in np.array_split(random.permutation(own), -(-len(own) // BATCH)):
            w1, b1, w2, b2 = weights
            hidden = np.tanh(z[rows] @ w1 + b1)
            off = (_sigmoid(hidden @ w2 + b2) - y[rows]) / len(rows)
            back = np.outer(off, w2) * (1 - hidden ** 2)
            slopes = [z[rows].T @ back + DECAY * w1, back.sum(axis=0), hidden.T @ off + DECAY * w2, off.sum(keepdims=True)]
            step += 1
            for w, g, m in zip(weights, slopes, moments):
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.001 * (g * g - m[1])
                w -= RATE * m[0] / (1 - 0.9 ** step) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
    plain = Network(mean, scale, *weights[:3], float(weights[3][0]), 1.0)
    logits, truth = plain.logits(x[held]), y[held]
    losses = {t: np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean() for t in np.geomspace(0.25, 8, 61)}
    return plain._replace(temperature=min(losses, key=losses.get))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def quality_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "quality", training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, the probability of label 1.

    ``labels`` has the key and the label; rows whose label is null teach
    nothing.  The network learns from at most ``training_texts`` texts, the
    word vectors from all.  An empty or null text is scored like any other.
    If the labels are all alike, or there are none, every text gets their
    mean, or 0.5.
    """
    vectors = word_vectors(docs, text)
    sample = labelled(docs, labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("label")),
                      training_texts, key, text)
    rows = sorted(_mapped(sample, text, "vector array<float>", lambda data, at: list(pooled(vectors, data, at)))
                  .drop(text).collect(), key=lambda r: r[key])
    y = np.array([r["label"] for r in rows], float)
    if len(set(y)) < 2:
        return docs.withColumn("quality_score", F.lit(float(y.mean()) if len(y) else 0.5))
    network = fitted(np.array([r["vector"] for r in rows]), y)
    return _mapped(docs.drop("quality_score"), text, "quality_score double",
                   lambda data, at: _sigmoid(network.logits(pooled(vectors, data, at))))


def _mapped(docs: DataFrame, text: str, column: str, function) -> DataFrame:
    """``docs`` with one more column, worked out from runs of texts."""
    name, kind = column.split()
    schema = docs.withColumn(name, F.lit(None).cast(kind)).schema
    arrow = pa.float64() if kind == "double" else pa.list_(pa.float32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for _, data, at in chunks(batch[text]) for x in function(data, at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, arrow)], schema.names)

    return docs.mapInArrow(run, schema)


def held_out(key: str = "doc_id"):
    """Whether a document's label is kept for measuring: one in five, by the checksum of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = quality_scores(docs, labels)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted"))
