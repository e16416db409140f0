"""Toxicity of texts by a chain of linear classifiers.

Categories are predicted one after another.  Each classifier sees which telling
words and word beginnings a text has, and the probabilities of the categories
before it.  In training these come from models that did not see the text
(out-of-fold), so that later classifiers learn how far earlier ones can be
trusted.

Where texts are only marked as toxic or not, the marked ones are first grouped
by what they have in common.  These kinds are the first categories of the
chain: a text is then toxic if it is of some kind, which no single linear
classifier could tell.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm.arrays import SpanHashes, chunks, split
from tutorlake.llm.cluster import kept, with_code
from tutorlake.llm.training import labelled

TRAINING_TEXTS = 20_000
FEATURES, FOLDS, STEPS, RIDGE = 256, 3, 8, 1.0
BEGINNINGS = (5, 6, 7, 8)
TOXIC = 0.3
KINDS, KIND_STEPS = 4, 20
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
LETTERS = np.array([b > 127 or chr(b).isalnum() for b in range(256)], np.uint8)


class Chain(NamedTuple):
    """Sorted hashes of the features, and for each category its weights: features, earlier categories, constant."""

    features: np.ndarray
    categories: list[str]
    weights: list[np.ndarray]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        for w in self.weights:
            x = np.column_stack([x, _probability(x, w)])
        return x[:, len(self.features):]


def features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in lower case and of the beginnings of longer ones, and the text of each."""
    data = LOWER[data]
    accented = np.append(False, data[:-1] == 0xC3)[:len(data)] & (data >= 0x80) & (data <= 0x9E)
    data = np.where(accented, data | 0x20, data)
    begins, ends, first = split(LETTERS[data], at)
    texts, spans = np.repeat(np.arange(len(at) - 1), np.diff(first)), SpanHashes(data)
    found, of = [spans.of(begins, ends)], [texts]
    for size in BEGINNINGS:
        longer = ends - begins > size
        found.append(spans.of(begins[longer], begins[longer] + size) ^ np.uint64(size))
        of.append(texts[longer])
    return np.concatenate(found), np.concatenate(of)


def present(known: np.ndarray, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the ``known`` features each text has, as 0 or 1."""
    hashes, of = features(data, at)
    table = np.zeros(1 << 16, bool)
    table[known >> np.uint64(48)] = True
    likely = table[hashes >> np.uint64(48)]
    hashes, of = hashes[likely], of[likely]
    place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    same = known[place] == hashes if len(known) else np.zeros(0, bool)
    out = np.zeros((len(at) - 1, len(known)))
    out[of[same], place[same]] = 1
    return out


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -40, 40)))


def _linear(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's steps with a ridge."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    ridge = np.full(len(w), RIDGE)
    ridge[-1] = 1e-3
    for _ in range(STEPS):
        p = _probability(x[:, :-1], w)
        bent = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        w = w - np.linalg.solve(bent, x.T @ (p - y) + ridge * w)
    return w


def fitted(known: np.ndarray, x: np.ndarray, labels: dict[str, np.ndarray]) -> Chain:
    """Fit the classifiers of the categories in their order."""
    fold, weights = np.arange(len(x)) % FOLDS, []
    for y in labels.values():
        weights.append(_linear(x, y))
        unseen = np.zeros(len(x))
        for k in range(FOLDS):
            unseen[fold == k] = _probability(x[fold == k], _linear(x[fold != k], y[fold != k]))
        x = np.column_stack([x, unseen])
    return Chain(known, list(labels), weights)


def kinds_of(x: np.ndarray, kinds: int) -> np.ndarray:
    """The kind of each row, from 0: rows whose features point in like directions, by k-means from starts far apart."""
    x = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1)
    centres = x[[np.argmax(x @ x.sum(axis=0))]] if len(x) else np.zeros((1, x.shape[1]))
    some = x[x.any(axis=1)]
    while len(centres) < kinds and len(some):
        centres = np.vstack([centres, some[np.argmin((some @ centres.T).max(axis=1))]])
    for _ in range(KIND_STEPS):
        kind = np.argmax(x @ centres.T, axis=1)
        sums = np.array([x[kind == k].sum(axis=0) for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return kind


def telling_features(texts: DataFrame, label: str, text: str = "text") -> np.ndarray:
    """Hashes of the features whose presence tells most about the label (0 or 1), by chi-square."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch[label].to_numpy(zero_copy_only=False).astype(np.int64)
            for lo, data, at in chunks(batch[text]):
                hashes, of = features(data, at)
                order = np.lexsort((of, hashes))
                hashes, of = hashes[order], of[order]
                new = np.append(True, (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1]))[:len(hashes)]
                known, at_first = np.unique(hashes[new], return_index=True)
                ones = toxic[lo + of[new]]
                n = np.diff(np.append(at_first, len(ones)))
                with_label = np.add.reduceat(ones, at_first) if len(ones) else ones
                yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(n), pa.array(with_label)],
                                                 ["feature", "n", "ones"])

    whole = texts.agg(F.count("*").alias("texts"), F.sum(F.col(label).cast("long")).alias("marked"))
    counts = texts.mapInArrow(count, "feature long, n long, ones long").groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("ones").alias("ones"))
    off = F.col("ones") - F.col("n") * F.col("marked") / F.col("texts")
    best = (counts.where("n > 2").crossJoin(F.broadcast(whole)).where("n < texts")
            .orderBy(F.desc(off * off / (F.col("n") * (F.col("texts") - F.col("n")))), "feature").limit(FEATURES))
    return np.sort(np.array([r["feature"] for r in best.select("feature").collect()], np.int64).view(np.uint64))


def toxicity_scores(docs: DataFrame, labels: DataFrame, categories: list[str], key: str = "doc_id",
                    text: str = "text", training_texts: int = TRAINING_TEXTS, kinds: int = 0) -> DataFrame:
    """All columns of ``docs``, and for each category its probability as ``p_<category>`` (double).

    ``labels`` has the key and a column for each category (0 or 1), predicted
    in the order given; the last one decides which features are used.  If
    ``kinds`` is given, the texts of the last category are grouped into so many
    kinds, which come first in the chain, as ``p_kind_1`` and so on.  Rows
    with a null label teach nothing.  At most ``training_texts`` texts are
    learned from.  An empty or null text is scored like any other.  Without
    labels every probability is 0.
    """
    with_code(docs.sparkSession)
    found_kinds = [f"kind_{i + 1}" for i in range(kinds)]
    names = [f"p_{c}" for c in (*found_kinds, *categories)]
    docs = docs.drop(*names)
    labels = labels.select(key, *(F.col(c).cast("int").alias(f"label_{c}") for c in categories)).dropna()
    texts = kept(labelled(docs, labels, training_texts, key, text))
    known = telling_features(texts, f"label_{categories[-1]}", text)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(x.astype(bool)).tobytes() for _, data, at in chunks(batch[text])
                    for x in present(known, data, at)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(bits, pa.binary())],
                                             [*batch.schema.names[:-1], "bits"])

    found = sorted(texts.mapInArrow(rows, texts.drop(text).withColumn("bits", F.lit(b"")).schema).collect(),
                   key=lambda r: r[key])
    if not found:
        return docs.withColumns({n: F.lit(0.0) for n in names})
    x = np.array([np.unpackbits(np.frombuffer(r["bits"], np.uint8))[:len(known)] for r in found], float)
    x, marks = x.reshape(len(found), -1), {c: np.array([r[f"label_{c}"] for r in found], float) for c in categories}
    kind = np.full(len(found), -1)
    if kinds:
        marked = marks[categories[-1]] == 1
        kind[marked] = kinds_of(x[marked], kinds)
    chain = fitted(known, x, {c: (kind == i).astype(float) for i, c in enumerate(found_kinds)} | marks)
    schema = docs.withColumns({n: F.lit(None).cast("double") for n in names}).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, len(names)))]
            found += [chain.probabilities(present(known, data, at)) for _, data, at in chunks(batch[text])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, np.concatenate(found).T.copy())],
                                             schema.names)

    return docs.mapInArrow(score, schema)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities that a document is of each kind of toxic text and that it is toxic at all, and the verdict."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity_scores(docs, labels, ["toxic"], kinds=KINDS)
    return scored.drop("text").withColumn("toxic", F.col("p_toxic") >= TOXIC)
