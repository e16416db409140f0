"""Benchmark passages in training texts, found over winnowed fingerprints.

Every run of k words has a hash, and of every w neighbouring hashes the
smallest is kept as a fingerprint.  Two texts that share k + w - 1 words in a
row share all hashes there and so a fingerprint.  Texts and benchmark items
are joined on fingerprints, and each hit is extended word by word to both
sides; it counts if the shared run is long enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm.cluster import kept
from tutorlake.llm.words import words
from tutorlake.operators.sizing import BROADCAST_LIMIT_BYTES

LONGEST_GRAM = 5


def _gram_hashes(k: int) -> Column:
    """Hash of the k words from each place of ``words`` on, as far as there are k."""
    at = F.slice("words", 1, F.greatest(F.size("words") - (k - 1), F.lit(0)))
    return F.transform(at, lambda word, i: F.xxhash64(word, *(F.get("words", i + d) for d in range(1, k))))


def _fingerprints(w: int) -> Column:
    """The smallest of every w neighbouring ``hashes``, each value once."""
    at = F.slice("hashes", 1, F.greatest(F.size("hashes") - (w - 1), F.lit(0)))
    least = F.transform(at, lambda h, i: F.least(h, *(F.get("hashes", i + d) for d in range(1, w)))) if w > 1 else at
    return F.array_distinct(least)


def _around(at: Column, reach: int, k: int) -> Column:
    """The words from ``reach`` before a place to ``reach`` after its k words; null beyond the text."""
    return F.transform(F.sequence(F.lit(-reach), F.lit(reach + k - 1)), lambda d: F.get("words", at + d))


def _agreeing(reach: int, positions: list[int]) -> Column:
    """How many of the positions agree in ``near`` and ``item_near`` before the first that does not."""
    same = [F.coalesce(F.get("near", F.lit(p)) == F.get("item_near", F.lit(p)), F.lit(False)) for p in positions]
    count, so_far = F.lit(0), F.lit(True)
    for s in same:
        so_far = so_far & s
        count = count + so_far.cast("int")
    return count


def _of_same_text(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on key and digest; texts without a key are matched too."""
    right = right.withColumnsRenamed({"key": "_key", "digest": "_digest"})
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("digest") == F.col("_digest"))
    return left.join(right, same, how).drop("_key", "_digest")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """What each text shares with the items: (key, digest, n_words, n_hit, items).

    A window is ``size`` consecutive words of an item, or all words of a
    shorter one.  ``n_hit`` counts the words of a text that lie inside an
    occurrence of a window, ``items`` has the ids of the items whose windows
    occur.  Items and texts that are null or have no words share nothing.
    There is one row for each different pair of key and text; ``digest`` is
    the text's xxhash64.
    """
    items = benchmark.select(F.col(item).alias("item"), words(F.col(item_text)).alias("words")).where("size(words) > 0")
    shortest = items.agg(F.min(F.size("words"))).first()[0] or size
    k = min(LONGEST_GRAM, shortest)
    w, reach = min(size, shortest) - k + 1, size - k

    hashed = items.withColumn("hashes", _gram_hashes(k)).withColumn("chosen", _fingerprints(w))
    places = F.filter(F.sequence(F.lit(0), F.size("hashes") - 1),
                      lambda i: F.array_contains("chosen", F.get("hashes", i)))
    known = hashed.select("item", "words", "hashes", F.explode(places).alias("at")).select(
        "item", F.get("hashes", F.col("at")).alias("fingerprint"), _around(F.col("at"), reach, k).alias("item_near"),
        F.least(F.size("words"), F.lit(size)).alias("needed")).distinct()
    # Places with equal surroundings are compared once, whichever items they are from.  No word has a space or a dash.
    around = F.md5(F.concat_ws(" ", F.array_join("item_near", " ", "-"), F.col("needed")))
    known = kept(known.withColumn("around", around))
    # Counted, as Spark's estimate starts from compressed files and misses the rows that explode adds.
    row_bytes = F.octet_length(F.array_join("item_near", "")) + 16 * (2 * reach + k) + 64
    is_small = (known.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES
    how = "broadcast" if is_small else "merge"
    marks = known.select("fingerprint", F.lit(True).alias("is_known")).distinct().hint(how)
    surroundings = known.drop("item").distinct().hint(how)
    sources = known.select("around", "item").distinct().hint(how)

    own = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    cut = own.select("key", "digest", words(F.col("text")).alias("words"))
    found = (cut.withColumn("hashes", _gram_hashes(k))
             .select("key", "digest", F.size("words").cast("long").alias("n_words"),
                     F.explode_outer(_fingerprints(w)).alias("fingerprint"))
             .join(marks, "fingerprint", "left").groupBy("key", "digest", "n_words")
             .agg(F.collect_set(F.when(F.col("is_known"), F.col("fingerprint"))).alias("shared")))
    found = kept(found)

    hits = (_of_same_text(own, found.where("size(shared) > 0").select("key", "digest", "shared"))
            .select("key", "digest", "shared", words(F.col("text")).alias("words"))
            .withColumn("hashes", _gram_hashes(k)))
    places = F.filter(F.sequence(F.lit(0), F.size("hashes") - 1),
                      lambda i: F.array_contains("shared", F.get("hashes", i)))
    hits = (hits.select("key", "digest", "words", "hashes", F.explode(places).alias("at"))
            .select("key", "digest", "at", F.get("hashes", F.col("at")).alias("fingerprint"),
                    _around(F.col("at"), reach, k).alias("near"))
            .join(surroundings, "fingerprint")
            .withColumn("left", _agreeing(reach, list(range(reach - 1, -1, -1))))
            .withColumn("right", _agreeing(reach, list(range(reach + k, 2 * reach + k))))
            .where(F.col("left") + F.col("right") + k >= F.col("needed"))
            .select("key", "digest", "around", (F.col("at") - F.col("left")).alias("begin"),
                    (F.col("at") + F.col("right") + (k - 1)).alias("end")).distinct())
    n_hit = (hits.select("key", "digest", F.explode(F.sequence("begin", "end")).alias("word")).distinct()
             .groupBy("key", "digest").agg(F.count("*").alias("n_hit")))
    shared = hits.select("key", "digest", "around").distinct().join(sources, "around").groupBy("key", "digest").agg(F.collect_set("item").alias("items"))
    none = F.array().cast(shared.schema["items"].dataType)
    return (_of_same_text(found.drop("shared"), _of_same_text(n_hit, shared), "left")
            .select(F.col("key").alias(key), "digest", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", none).alias("items")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and from which items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
