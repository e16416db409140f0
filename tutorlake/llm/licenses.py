"""Licences and notices in texts, by ordered signature rules.

Only rules whose gating word is in a text are tried on it.  What they find are
runs of words.  A run inside another one is dropped unless its rule has the
higher priority; so "mit license" gives way to "released under the mit license".
Of equal runs that of the earlier rule stays.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorlake.llm.license_rules import STEMS, Rule, rules
from tutorlake.llm.words import words

BEGIN, END = "\x01", "\x02"


def _runs(parts: Column) -> Column:
    """Begin and end, in words, of each run whose first word has a begin mark and its last an end mark."""
    places = F.sequence(F.lit(0), F.size(parts) - 1)
    begins = F.filter(places, lambda i: F.startswith(F.get(parts, i), F.lit(BEGIN)))
    ends = F.filter(places, lambda i: F.endswith(F.get(parts, i), F.lit(END)))
    return F.zip_with(begins, ends, lambda b, e: F.struct(b.alias("begin"), e.alias("end")))


def detections(docs: DataFrame, signatures: list[Rule], stems: tuple[str, ...], key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """Every run of words that a signature matches, before any is dropped.

    Each signature's matches hold one of ``stems``, so other texts are passed over.

    Gives (key, digest, n_words) with the signature's place, label, priority,
    weight and is_base, and begin and end of the run; these are null in the
    rows of texts or signatures without matches.
    """
    by_gate: dict[str, list[tuple[int, Rule]]] = {}
    for place, rule in enumerate(signatures):
        by_gate.setdefault(rule.gate, []).append((place, rule))
    cut = (docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), words(F.col(text)).alias("words"))
           .select("key", "digest", F.size("words").cast("long").alias("n_words"),
                   F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("text")))
    likely = reduce(or_, (F.contains("text", F.lit(stem)) for stem in stems))
    table = F.array(*(F.struct(F.lit(gate).alias("gate"), F.array(*(
        F.struct(F.lit(place).alias("place"), *(F.lit(v).alias(n) for n, v in rule._asdict().items() if n != "gate"))
        for place, rule in own)).alias("rules"))
        for gate, own in by_gate.items()))
    gated = F.flatten(F.transform(F.filter(table, lambda g: F.contains("text", g["gate"])), lambda g: g["rules"]))
    tried = (cut.withColumn("text", F.when(likely, F.col("text")))
             .select("key", "digest", "n_words", "text", F.explode_outer(F.when(F.col("text").isNotNull(), gated)).alias("rule")))
    pattern = F.concat(F.lit("(?<= )(?:"), F.col("rule.pattern"), F.lit(")(?= )"))
    marked = F.regexp_replace("text", pattern, F.lit(f"{BEGIN}$0{END}"))
    found = F.when(F.regexp_like("text", pattern), F.split(F.trim(marked), " "))
    return (tried.select("key", "digest", "n_words", "rule", found.alias("parts"))
            .select("key", "digest", "n_words", "rule",
                    F.explode_outer(F.when(F.col("parts").isNotNull(), _runs(F.col("parts")))).alias("run"))
            .select("key", "digest", "n_words", *(F.when(F.col("run").isNotNull(), F.col(f"rule.{c}")).alias(c)
                                                  for c in ("place", "label", "priority", "weight", "is_base")), "run.*"))


def licences(docs: DataFrame, signatures: list[Rule] | None = None, stems: tuple[str, ...] = STEMS,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """The licences and notices of each text.

    Gives (key, digest, n_words, detections, score): ``detections`` has the
    label, is_base, begin and end (words from 0, both included) of every kept
    run, ``score`` the greatest weight among them, or 0.  Runs of base rules
    are always kept.  There is one row for each different pair of key and
    text, ``digest`` being the text's xxhash64; a null text is an empty one.
    """
    found = detections(docs, rules() if signatures is None else signatures, stems, key, text)
    order = (Window.partitionBy("key", "digest").orderBy("begin", F.desc("end"), F.desc("priority"), "place")
             .rowsBetween(Window.unboundedPreceding, -1))
    levels = sorted({r.priority for r in (rules() if signatures is None else signatures)})
    # A run that begins no later and is of no lower priority holds this one if it ends no earlier.
    covered = reduce(lambda rest, level: F.when(F.col("priority") == level, F.max(
        F.when(F.col("priority") >= level, F.col("end"))).over(order)).otherwise(rest), levels, F.lit(None).cast("int"))
    stays = F.col("label").isNotNull() & (F.col("is_base") | F.coalesce(covered < F.col("end"), F.lit(True)))
    run = F.struct("begin", "end", "label", "is_base")
    return (found.withColumn("stays", stays).groupBy("key", "digest", "n_words")
            .agg(F.array_sort(F.collect_set(F.when(F.col("stays"), run))).alias("detections"),
                 F.coalesce(F.max(F.when(F.col("stays"), F.col("weight"))), F.lit(0.0)).alias("score"))
            .select(F.col("key").alias(key), "digest", "n_words", "detections", "score"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, and where its stock phrases stand."""
    found = licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("detections", lambda d: d["is_base"])

    def labels(runs: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(runs, lambda d: d["label"]))), ",")

    begins = F.transform(base, lambda d: d["begin"].cast("long"))
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(begins).alias("first_word"), F.array_max(begins).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("detections")).alias("labels"), "score")
