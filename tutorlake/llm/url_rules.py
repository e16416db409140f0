"""Host and path rules for web pages, looked up in a cascade of Bloom filters.

A rule names a host and how the path begins; it fits the host itself and all
of its subdomains.  The keys that a page could be listed under follow from its
address.  Whether a key is listed is asked of a cascade: the first filter
holds the listed keys, the second those keys of the corpus that the first one
takes for listed, the third the listed keys that the second one takes for
those, and so on until a filter makes no mistake.  Every key of the corpus has
gone through this, so the answers are exact, and pages are judged where they
lie, without a join.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm.cluster import kept
from tutorlake.llm.words import lower_ascii

#: Host, how the path begins, and what to do with such pages.
CRAWL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
#: Filters travel with each task; more listed keys than fit here are joined instead.
FILTER_BITS = 1 << 29


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, with A-Z in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class BloomFilter:
    """A set of keys as bits; asks in Spark expressions.  ``share`` of other keys pass as well."""

    def __init__(self, keys: DataFrame, n: int, share: float, seed: int):
        self.seed = seed
        self.hashes = max(1, round(log2(1 / share)))
        self.bits = 64 * ceil(max(1, n) * log2(1 / share) / 0.69 / 64)
        one = F.explode(F.array(*self._places(F.col("key")))).alias("place")
        words = dict(map(tuple, keys.select(one).groupBy(F.floor(F.col("place") / 64)).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int")))).collect()))
        # A text is handed over at once, and turned into numbers once for each plan.
        text = ",".join(str(words.get(i, 0)) for i in range(self.bits // 64))
        self.words = F.split(F.lit(text), ",").cast("array<bigint>")

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(i)), F.lit(self.bits)) for i in range(self.hashes)]

    def has(self, key: Column) -> Column:
        return reduce(Column.__and__, [
            F.getbit(F.get(self.words, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1
            for place in self._places(key)])


class Cascade:
    """Exact membership in ``listed`` for every key of ``listed`` and ``others``.

    Both have a column ``key``; ``others`` may repeat keys and may hold listed
    ones.  ``n_others`` is about how many distinct keys it has: it decides the
    filters' sizes only.
    """

    def __init__(self, listed: DataFrame, others: DataFrame, n_listed: int, n_others: int):
        self.filters: list[BloomFilter] = []
        share = min(0.5, max(2.0 ** -40, 0.7 * n_listed / max(1, n_others)))
        inside, outside, n = listed, others, n_listed
        while n:
            self.filters.append(BloomFilter(inside, n, share, len(self.filters)))
            wrong = outside.where(self.filters[-1].has(F.col("key")))
            if len(self.filters) == 1:
                wrong = wrong.distinct().join(listed, "key", "left_anti")
            inside, outside, share = kept(wrong), inside, 0.5
            n = inside.count()

    def has(self, key: Column) -> Column:
        """The first filter without the key decides: the odd ones hold listed keys, the even ones others."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for i in range(len(self.filters) - 1, -1, -1):
            answer = F.when(self.filters[i].has(key), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def judged(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has host, path and verdict ('block' or 'allow').  A rule fits a
    page if the page's host is the rule's or below it, and its path starts with
    the rule's.  Of the fitting rules the longest counts, by characters of host
    and path, then of the host; ``rule`` is its host and path, one after the
    other.  Pages without a fitting rule get ``otherwise`` and a null rule, as
    do those with a null or odd address.  A rule listed with both verdicts
    blocks; rules with a null part are left out.  Columns of ``pages`` named
    like the new ones are replaced.
    """
    rules = kept(rules.where("host is not null and path is not null and verdict is not null")
                 .groupBy(F.concat("host", "path").alias("key"), "host", "path").agg(F.max("verdict").alias("verdict")))
    # A page is looked up under one key for each shape of rule: labels of the host, length of the path.
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.char_length("path").alias("length"))
    shapes = F.array(*(F.struct(F.lit(r.labels).alias("labels"), F.lit(r.length).alias("length"))
                       for r in shapes.distinct().orderBy("labels", "length").collect())).cast("array<struct<labels:int,length:int>>")
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.select(*own, host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    fits = F.filter(shapes, lambda s: (F.size(F.split("host", r"\.")) >= s["labels"])
                    & (F.char_length("path") >= s["length"]))

    def key(s: Column) -> Column:
        labels = F.split("host", r"\.")
        name = F.array_join(F.slice(labels, F.size(labels) - s["labels"] + 1, s["labels"]), ".")
        return F.struct((F.char_length(name) + s["length"]).alias("size"), F.char_length(name).alias("host_size"),
                        F.concat(name, F.substr("path", F.lit(1), s["length"])).alias("key"))

    keys = F.transform(fits, key)
    universe = pages.select(F.explode(keys)).select("col.key")
    n_listed, n_blocking = rules.agg(F.count("*"), F.count_if(F.col("verdict") == "block")).first()
    n_others = universe.agg(F.approx_count_distinct("key", 0.02)).first()[0]
    if 3 * n_listed * log2(max(2, n_others)) > FILTER_BITS:
        return _joined(pages, keys, rules, otherwise)
    listed = Cascade(rules.select("key"), universe, n_listed, n_others)
    blocking = Cascade(rules.where("verdict = 'block'").select("key"), rules.select("key"), n_blocking, n_listed)
    rule = F.array_max(F.filter(keys, lambda k: listed.has(k["key"])))["key"]
    found = pages.withColumn("rule", rule)
    return found.withColumn("verdict", F.when(F.col("rule").isNull(), otherwise)
                            .when(blocking.has(F.col("rule")), "block").otherwise("allow"))


def _joined(pages: DataFrame, keys: Column, rules: DataFrame, otherwise: str) -> DataFrame:
    """The same for lists too long for filters: each distinct address joins the rules."""
    found = (pages.select("host", "path").distinct().select("host", "path", F.explode(keys).alias("k"))
             .join(rules.select("key", "verdict"), F.col("k.key") == F.col("key"))
             .groupBy("host", "path").agg(F.max(F.struct("k.size", "k.host_size", "key", "verdict")).alias("best")))
    return pages.join(found, ["host", "path"], "left").select(
        *pages.columns, F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its host and path, the crawl rule that fits it best, and whether to keep it out."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judged(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"), rules).drop("url")
