"""From raw documents to training tokens: the stages of corpus preparation, in order."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm import decontamination, pieces, quality, simhash, substrings
from tutorlake.session import checkpoint_dir


def text_id(digest: Column) -> Column:
    """What tells a text from others: its id and digest, as one value in which missing ids are equal and come last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest.alias("digest"))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~quality.held_out())
    return quality.quality_scores(docs, labels).where(F.col("quality_score") >= quality.ACCEPTED).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id; one without an id if none has any."""
    own = text_id(F.xxhash64("text")).alias("text_id")
    first = simhash.near_duplicates(docs.select(own, "text"), key="text_id").where("text_id = component_id").select("text_id")
    rows = docs.select(own, F.struct(*docs.columns).alias("row"))
    return rows.dropDuplicates(["text_id"]).join(first, "text_id", "left_semi").select("row.*")


def fresh_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that repeat earlier ones; those of which nothing is left go.

    Texts that repeat nothing keep their white space.
    """
    found = substrings.without_repeats(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")))
    text = F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return found.where("n_removed = 0 or n_removed < n_words").select(
        *(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = found.where("n_hit > 0").select(text_id(F.col("digest")).alias("text_id"))
    rows = docs.select(text_id(F.xxhash64("text")).alias("text_id"), F.struct(*docs.columns).alias("row"))
    return rows.join(found, "text_id", "left_anti").select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids that a model is trained on, one list for each document."""
    return pieces.encode(docs, pieces.model_bytes()).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", fresh_text),
    ("benchmark", clean_documents),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to the written result of the one before.

    What a stage has written goes as soon as the next one is done; the last result stays.
    """
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{number - 1}")
            done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(done, True)
    return docs
