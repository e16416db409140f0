"""Removal of passages that repeat earlier text word for word.

Passages of at least ``size`` words are found over fixed blocks.  Every text is
laid out in blocks of half that size, side by side; these are the anchors.
Every rolling window of a block's length is then looked up among the anchors.
A repeated passage holds a whole block of the earlier text, so it gives a hit.
Hits are extended to all windows of the full size around them; those that also
start earlier are repeats, and overlapping repeats join into maximal passages.

Windows travel as packed arrays: a task cuts its texts into windows, deals
their hashes into buckets, and each bucket is sorted as one array.  A window's
occurrences are counted or ordered there, never paired, so a passage in very
many texts costs no more than its words.  Of equal windows within a unit of
about a million words only the earliest is dealt; the unit keeps the others'
places to itself.  So a very common window puts no more than one entry of each
unit into its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tutorlake.llm.arrays import WORD_BASES, chunks, hashed_words, whole_windows, window_hashes
from tutorlake.llm.cluster import numbered, with_code
from tutorlake.operators.sizing import estimated_bytes

UNIT_WORDS = 1_000_000
BUCKET_BYTES = 8_000_000
UNKNOWN_BYTES = 1 << 60  # Spark's estimate for tables of unknown size is higher
DEALT = "bucket long, unit long, hashes binary, places binary, owners binary"
FOUND = "unit long, hashes binary, places binary, owners binary"
SPANS = "owner long, digest long, begins array<int>, ends array<int>"


class Windows(NamedTuple):
    """Windows of some texts: bucket, rest of the hash, which word each begins at, index of its text."""

    buckets: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    texts: np.ndarray


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, mostly rising, as bytes of their steps; equal high bytes lie together."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def _short(hashes: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each hash."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _long(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view(np.uint64).ravel()


def _row(schema: str, *rows: tuple) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}
    fields = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows), fields)],
                                      [name for name, _ in fields])


class Again(NamedTuple):
    """Equal windows among those of a unit, by place.

    ``sure`` are repeats whatever other units hold, ``led`` if their ``leaders`` are.
    """

    sure: np.ndarray
    led: np.ndarray
    leaders: np.ndarray


def _one_of_equal(windows: Windows, owners: np.ndarray, ordered: bool) -> tuple[Windows, Again]:
    """The earliest of all equal windows, and what is known of the others.

    If not ``ordered``, the lowest bit of a hash marks blocks; the earliest
    window gets it if any of its equals has it.
    """
    buckets, hashes, places, texts = windows
    full = (hashes if ordered else hashes >> np.uint64(1)) * np.uint64(buckets.max(initial=0) + 1) + buckets.astype(np.uint64)
    order = np.argsort(full)
    same = full[order][1:] == full[order][:-1]
    of = order[(np.append(False, same) | np.append(same, False))[:len(order)]]
    if not len(of):
        return windows, Again(*[np.zeros(0, np.int64)] * 3)
    of = of[np.lexsort((places[of], owners[texts[of]], full[of]))]
    first = np.append(True, full[of][1:] != full[of][:-1])
    run = np.cumsum(first) - 1
    sure = ~first
    if not ordered:
        has_block = np.bincount(run, hashes[of] & np.uint64(1)) > 0
        hashes = hashes.copy()
        hashes[of[first]] |= has_block.astype(np.uint64)
        sure = has_block[run]
    led = ~first & ~sure
    dealt = np.ones(len(hashes), bool)
    dealt[of[~first]] = False
    return (Windows(buckets[dealt], hashes[dealt], places[dealt], texts[dealt]),
            Again(places[of[sure]], places[of[led]], places[of[first][run[led]]]))


def _deal(cut: Callable[[pa.RecordBatch, int, np.ndarray, np.ndarray], tuple[Windows, np.ndarray]],
          width: int, ordered: bool):
    """Deal the windows that ``cut`` takes from texts into buckets, by units of about a million words.

    A row has the windows of one unit and bucket.  More rows of each unit tell
    which text its words belong to and where windows occur again within it;
    they have a bucket of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, size = TaskContext.get().partitionId() << 20, 0, 0
        found: list[Windows] = []
        texts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def unit() -> Iterator[pa.RecordBatch]:
            owners, digests, begins = map(np.concatenate, zip(*texts))
            windows, again = _one_of_equal(Windows(*map(np.concatenate, zip(*found))), owners, ordered)
            own = -1 - task - number, task + number
            yield _row(DEALT, (*own, digests.tobytes(), _packed(begins), _packed(owners)))
            if len(again.sure):
                yield _row(DEALT, (*own, None, _packed(np.sort(again.sure)), None))
            if len(again.led):
                by_place = np.argsort(again.led)
                yield _row(DEALT, (*own, _packed(again.leaders[by_place]), _packed(again.led[by_place]), None))
            bucket, hashes, places, of = windows
            order = np.argsort(bucket.astype(np.uint16) if bucket.max(initial=0) < 1 << 16 else bucket, kind="stable")
            hashes, places, of = hashes[order], places[order], owners[of[order]]
            for b, lo, hi in _runs(bucket[order]):
                yield _row(DEALT, (int(b), task + number, _short(hashes[lo:hi], width), _packed(places[lo:hi]),
                                   _packed(of[lo:hi]) if ordered else None))

        for batch in batches:
            if "begins" in batch.schema.names:
                batch = batch.filter(batch["begins"].is_valid())
            owner = batch["owner"].to_numpy(zero_copy_only=False)
            digest = batch["digest"].to_numpy(zero_copy_only=False)
            for lo, data, at in chunks(batch["text"]):
                windows, first = cut(batch, lo, data, at)
                before = sum(len(x[0]) for x in texts)
                found.append(windows._replace(places=windows.places + size, texts=windows.texts + before))
                texts.append((owner[lo:lo + len(at) - 1], digest[lo:lo + len(at) - 1], first[:-1] + size))
                size += int(first[-1])
                if size >= UNIT_WORDS:
                    yield from unit()
                    found, texts, size, number = [], [], 0, number + 1
        if texts:
            yield from unit()

    return run


def _runs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each run of equal values, with its begin and end."""
    edges = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    for lo, hi in zip(edges, np.append(edges[1:], len(values))):
        yield values[lo], int(lo), int(hi)


def _answer(width: int, chosen: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]):
    """For the windows of a bucket, send back to each unit the places of the ``chosen`` ones."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        if rows[0]["bucket"] < 0:
            return table.select(["unit", "hashes", "places", "owners"])
        hashes = [_long(r["hashes"], width) for r in rows]
        places = [_unpacked(r["places"]) for r in rows]
        owners = [_unpacked(r["owners"]) for r in rows if r["owners"] is not None]
        hits = chosen(np.concatenate(hashes), np.concatenate(places), np.concatenate(owners) if owners else None)
        each = np.split(hits, np.cumsum([len(p) for p in places])[:-1])
        out = [(r["unit"], None, _packed(p[h]), None) for r, p, h in zip(rows, places, each) if h.any()]
        return pa.Table.from_batches([_row(FOUND, *out)] if out else [], _row(FOUND, (0, None, None, None)).schema)

    return run


def _spans(before: int, after: int):
    """Join the places of each text, each from ``before`` words earlier to ``after`` words later."""

    def run(table: pa.Table) -> pa.Table:
        places, led, of = [np.zeros(0, np.int64)], None, None
        for r in table.to_pylist():
            if r["owners"] is None and r["hashes"] is None:
                places.append(_unpacked(r["places"]))
            elif r["owners"] is None:
                led = _unpacked(r["places"]), _unpacked(r["hashes"])
            else:
                of = _unpacked(r["owners"]), np.frombuffer(r["hashes"], np.int64), _unpacked(r["places"])
        if led is not None:
            places.append(led[0][np.isin(led[1], np.concatenate(places))])
        owners, digests, first = of
        at = np.sort(np.concatenate(places))
        text = np.searchsorted(first, at, "right") - 1
        begins, ends = np.maximum(at - before, first[text]), at + after
        new = np.ones(len(at), bool)
        new[1:] = (begins[1:] > ends[:-1]) | (text[1:] != text[:-1])
        last = np.append(new[1:], True)[:len(at)]
        text, begins, ends = text[new], begins[new] - first[text[new]], ends[last] - first[text[last]]
        out = [(int(owners[t]), int(digests[t]), begins[lo:hi], ends[lo:hi]) for t, lo, hi in _runs(text)]
        return pa.Table.from_batches([_row(SPANS, *out)] if out else [], _row(SPANS, (0, 0, [], [])).schema)

    return run


def _anchored(hashes: np.ndarray, *_) -> np.ndarray:
    """Windows that occur again, at least once as a block; the lowest bit marks blocks."""
    order = np.argsort(hashes)
    window, block = hashes[order] >> np.uint64(1), (hashes[order] & np.uint64(1)).astype(np.int64)
    new = np.append(True, window[1:] != window[:-1])
    run = np.cumsum(new) - 1
    hits = np.empty(len(hashes), bool)
    hits[order] = ((np.bincount(run) > 1) & (np.bincount(run, block) > 0))[run]
    return hits


def _repeated(hashes: np.ndarray, places: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Windows that also start earlier: in a text of a smaller key, or before in the same."""
    order = np.lexsort((places, owners, hashes))
    same = hashes[order][1:] == hashes[order][:-1]
    hits = np.zeros(len(hashes), bool)
    hits[order[1:]] = same
    return hits


def repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """The repeated passages of texts: (owner, digest, begins, ends), in words.

    ``docs`` has ``owner`` (long), ``digest`` of the text, and ``text``.
    """
    half, total = size // 2, estimated_bytes(docs)
    if total > UNKNOWN_BYTES:
        total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = np.uint64(max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_BYTES))

    def dealt(hashes):
        return (hashes % buckets).astype(np.int64), hashes // buckets

    def blocks_and_windows(batch, lo, data, at):
        words = hashed_words(data, at)
        hashes, whole = window_hashes(words.hashes, half), whole_windows(words.first, half)
        places = np.flatnonzero(whole)
        texts = np.repeat(np.arange(len(at) - 1), np.diff(words.first))[places]
        is_block = (places - words.first[texts]) % half == 0
        bucket, rest = dealt(hashes[places])
        # The lowest bit tells blocks from other windows.
        return Windows(bucket, rest << np.uint64(1) | is_block.astype(np.uint64), places, texts), words.first

    def near_hits(batch, lo, data, at):
        words = hashed_words(data, at)
        begins, ends = (batch[c].slice(lo, len(at) - 1) for c in ("begins", "ends"))
        first = np.repeat(words.first[:-1], begins.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        near = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(near, begins.flatten().to_numpy() + first, 1)
        np.add.at(near, np.minimum(ends.flatten().to_numpy() + first, len(words.hashes)), -1)
        whole = whole_windows(words.first, size)
        places = np.flatnonzero(whole & (np.cumsum(near)[:len(whole)] > 0))
        texts = np.repeat(np.arange(len(at) - 1), np.diff(words.first))[places]
        return Windows(*dealt(window_hashes(words.hashes, size, WORD_BASES[1])[places]), places, texts), words.first

    def exchanged(df: DataFrame, cut, width: int, ordered: bool, chosen, before: int, after: int) -> DataFrame:
        return (df.mapInArrow(_deal(cut, width, ordered), DEALT)
                .groupBy("bucket").applyInArrow(_answer(width, chosen), FOUND)
                .groupBy("unit").applyInArrow(_spans(before, after), SPANS)
                .dropDuplicates(["owner", "digest"]))

    texts = docs.where("owner is not null").select("owner", "digest", "text")
    hits = exchanged(texts, blocks_and_windows, 5, False, _anchored, half - 1, 1)
    # Texts are dealt with all their columns and rows, as a caller does who joins the result to them:
    # then Spark moves them once for both joins.  A repeated row is one text: taken twice, it would
    # seem to start earlier than itself.
    near = docs.join(hits, ["owner", "digest"], "left").dropDuplicates(["owner", "digest"])
    return exchanged(near, near_hits, 8, True, _repeated, 0, size)


def without_repeats(docs: DataFrame, size: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without the words of passages that repeat earlier text.

    A passage is removed if each of its words lies in a run of ``size`` words
    that also starts earlier: in a text with a smaller key, or before in the
    same text.  Words are runs of characters other than ASCII white space.

    All columns stay; ``text`` has the kept words, one blank between them, and
    ``n_words``, ``n_removed`` (long), ``begins`` and ``ends`` (removed
    passages, in words; null if there are none) are put in or replaced.  A null
    text has no words and becomes empty.  Rows with a null key stay whole and
    repeat nothing.  Keys that are no whole numbers count in Spark's order.  Rows that share key and text count as one text, so they do not
    repeat each other and all get the same result.
    """
    with_code(docs.sparkSession)
    others = [c for c in docs.columns if c not in (text, "n_words", "n_removed", "begins", "ends")]
    named = {c: f"_{i}" for i, c in enumerate(others)}
    own = docs.select(F.col(key).alias("owner"), F.xxhash64(text).alias("digest"),
                      F.col(text).alias("text"), *(F.col(c).alias(n) for c, n in named.items()))
    if isinstance(own.schema["owner"].dataType, IntegralType):
        own = own.withColumn("owner", F.col("owner").cast("long"))
    else:
        places = numbered(own.select("owner").where("owner is not null").distinct(), "owner")
        own = own.join(places, "owner", "left").drop("owner").withColumnRenamed("place", "owner")
    spans = repeats(own, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins, ends = batch["begins"], batch["ends"]
            for lo, data, at in chunks(batch["text"]):
                kept, counts, removed = [], [], []
                for i, (a, b) in enumerate(zip(at, at[1:]), lo):
                    words = data[a:b].tobytes().split()
                    counts.append(len(words))
                    if begins[i].is_valid:
                        for x, y in zip(reversed(begins[i].as_py()), reversed(ends[i].as_py())):
                            del words[x:y]
                    removed.append(counts[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                part = batch.slice(lo, len(kept))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kept, pa.string()), *(part[n] for n in named.values()), part["begins"], part["ends"],
                     pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                    ["text", *named.values(), "begins", "ends", "n_words", "n_removed"])

    schema = own.drop("owner", "digest").selectExpr(
        "*", "array(0) begins", "array(0) ends", "0L n_words", "0L n_removed").schema
    for field in schema.fields:
        field.nullable = True
    out = own.join(spans, ["owner", "digest"], "left").mapInArrow(run, schema)
    back = {n: c for c, n in named.items()} | {"text": text}
    order = [c for c in docs.columns if c in others or c == text] + ["n_words", "n_removed", "begins", "ends"]
    return out.select(*(F.col(c).alias(back.get(c, c)) for c in out.columns)).select(*order)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeat earlier text, and a digest of those kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
