"""Near-duplicate texts by SimHash fingerprints, found by a generalised pigeonhole search.

A fingerprint has 64 bits, each the majority among the hashes of a text's word
shingles.  Two texts are linked if their fingerprints differ in few bits.  To
find all links without comparing all pairs, the bits are put into partitions,
correlated ones together, and each partition i gets a threshold t_i such that
the t_i + 1 add up to one more than the allowed distance: linked fingerprints
then differ in at most t_i bits within some partition i.  A dynamic program
chooses the thresholds by the candidates and signatures that they are expected
to cost.  Only texts that agree so far in a partition are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm.arrays import chunks
from tutorlake.llm.cluster import kept, with_code
from tutorlake.llm.components import components

BITS = 64
SIGNATURE_COST, CANDIDATE_COST = 10, 1
#: The bits of each value of a byte, highest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


class Part(NamedTuple):
    """A partition: its bits, and how many of them linked fingerprints may differ in."""

    bits: tuple[int, ...]
    threshold: int


def fingerprint(text: bytes, size: int) -> int:
    """The majority of each bit among the XXH64 hashes of the text's word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = (list(map(b" ".join, zip(*(words[i:] for i in range(size))))) if len(words) >= size
                else [b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), ">u8", len(shingles))
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = [np.bincount(by_byte[:, i], minlength=256) @ BYTE_BITS for i in range(8)]
    return int.from_bytes(np.packbits(np.concatenate(set_bits) * 2 > len(shingles)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, size: int = 4, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` and a ``fingerprint`` (long) in place of the text.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text of fewer words than ``size`` is one shingle; without
    words, or null, it has fingerprint 0.
    """
    with_code(docs.sparkSession)
    others = [c for c in docs.columns if c not in (text, "fingerprint")]
    docs = docs.select(*others, text)
    schema = docs.drop(text).withColumn("fingerprint", F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(data[a:b].tobytes(), size)
                     for _, data, at in chunks(batch[text]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())], schema.names)

    return docs.mapInArrow(run, schema)


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many each two bits are both set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS), np.int64), 0
        for batch in batches:
            values = batch["fingerprint"].to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1).astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
            n += len(batch)
        cells = np.append(total.ravel(), n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    sums = prints.select("fingerprint").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = dict(map(tuple, sums.collect()))
    cells = np.array([found.get(i, 0) for i in range(BITS * BITS + 1)])
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def partitions(n: int, both: np.ndarray, distance: int) -> list[Part]:
    """Partitions and thresholds of the least expected cost for ``n`` fingerprints."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tied = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    same = share ** 2 + (1 - share) ** 2
    return min((_allotted(groups, same, n, distance)
                for groups in (_grouped(tied, m) for m in range(min(2, distance + 1), distance + 2))), key=lambda x: x[0])[1]


def _grouped(tied: np.ndarray, m: int) -> list[tuple[int, ...]]:
    """Bits in m groups of about equal size: each grows by the bit most correlated with it."""
    free, groups = set(range(BITS)), []
    for k in range(m):
        group = [min(free, key=lambda b: -tied[b, sorted(free - {b})].max(initial=0))]
        free -= {*group}
        while len(group) < (BITS * (k + 1)) // m - (BITS * k) // m:
            group.append(max(sorted(free), key=lambda b: tied[b, group].sum()))
            free.remove(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def _allotted(groups: list[tuple[int, ...]], same: np.ndarray, n: int, distance: int) -> tuple[float, list[Part]]:
    """Thresholds of least cost whose sum, each plus 1, is distance + 1; -1 leaves a partition out."""
    best: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
    for bits in groups:
        near = np.zeros(distance + 1)  # chance that two fingerprints differ in so many of the bits
        near[0] = 1
        for b in bits:
            near = near * same[b] + np.append(0, near[:-1]) * (1 - same[b])
        cost = [0.0]
        for t in range(distance + 1):
            signatures = sum(comb(len(bits), k) for r in (t // 2, t - t // 2) for k in range(r + 1))
            cost.append(SIGNATURE_COST * n * signatures + CANDIDATE_COST * n * n * near[:t + 1].sum())
        best = {total: min(((best[total - e][0] + cost[e], [*best[total - e][1], Part(bits, e - 1)])
                            for e in range(total + 1) if total - e in best), key=lambda x: x[0])
                for total in range(distance + 2)}
    return best[distance + 1]


def _signatures(part: int, bits: tuple[int, ...], radius: int) -> Column:
    """All values within ``radius`` bits of the partition's own, each with the partition's number."""
    mask = sum(1 << (BITS - 1 - b) for b in bits)
    flips = [sum(1 << (BITS - 1 - b) for b in some) for k in range(radius + 1) for some in combinations(bits, k)]
    signed = [x - (1 << BITS) if x >> (BITS - 1) else x for x in [mask, *flips]]
    own = F.col("fingerprint").bitwiseAND(F.lit(signed[0]))
    return F.transform(F.lit(np.array(signed[1:], np.int64)),
                       lambda flip: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(flip).alias("value")))


def near_pairs(prints: DataFrame, distance: int = 4) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints that differ in at most ``distance`` bits, a < b.

    ``prints`` has each fingerprint once.  A pair may come more than once.
    """
    parts = [p for p in partitions(*bit_counts(prints), distance) if p.threshold >= 0]

    def side(name: str, radius) -> DataFrame:
        every = F.concat(*(_signatures(i, p.bits, radius(p.threshold)) for i, p in enumerate(parts)))
        return prints.select(F.col("fingerprint").alias(name), F.inline(every))

    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    known, probes = side("a", lambda t: t // 2), side("b", lambda t: t - t // 2)
    return known.join(probes, (known.part == probes.part) & (known.value == probes.value)
                      & (F.col("a") != F.col("b")) & (apart <= distance)).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_duplicates(docs: DataFrame, size: int = 4, distance: int = 4,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of each document: (key, fingerprint, component_id).

    ``component_id`` is the smallest key among the documents that are reached
    over links of at most ``distance`` differing bits, the document itself
    included.  Every row of ``docs`` gives a row, repeated ones too; rows with
    a null key count as links but never name a group.
    """
    prints = kept(fingerprints(docs.select(key, text), size, text))
    distinct = kept(prints.groupBy("fingerprint").agg(F.min(key).alias("first"), F.count("*").alias("rows")), "fingerprint")
    roots = components(near_pairs(distinct.select("fingerprint"), distance))
    linked = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    named = linked.groupBy("root").agg(F.min("first").alias("named"))
    groups = distinct.join(linked.join(named, "root").select("fingerprint", "named"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("named", "first").alias("component_id"), "rows")
    # A fingerprint with more than its share of the rows is looked up where they lie.  Shares are so
    # large that there can't be more such fingerprints than four for each partition.
    share = prints.count() / (4 * int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    groups = kept(groups)
    frequent = F.broadcast(groups.where(F.col("rows") > share).drop("rows"))
    return (prints.join(frequent, "fingerprint").unionByName(
        prints.join(frequent, "fingerprint", "left_anti").join(groups.where(F.col("rows") <= share).drop("rows"), "fingerprint"))
        .select(key, "fingerprint", "component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id among its near duplicates."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
