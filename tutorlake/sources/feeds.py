"""Scans of the raw feeds, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.schemas import RAW_FEEDS, STREAM_RECORD


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw feed stored as Parquet, read with its declared schema."""
    return spark.read.schema(RAW_FEEDS[name]).parquet(feed_path(data_dir, name))


def read_json_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A raw feed delivered as JSON: one array in each file, or JSON Lines.

    All files under ``path`` have the same form, told by their first sign: an
    array begins with a bracket.  JSON Lines are split between tasks, arrays
    are read file by file.  The nested body lands as its JSON text in
    ``raw_payload`` because the declared schema types it as a string.
    """
    line = spark.read.text(path).where(F.trim("value") != "").first()
    is_array = line is not None and line["value"].lstrip("\ufeff \t").startswith("[")
    return spark.read.schema(RAW_FEEDS[name]).option("multiLine", is_array).option("mode", "PERMISSIVE").json(path)


def read_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event topic's records as a batch (same shape as the Kafka source)."""
    return spark.read.schema(STREAM_RECORD).parquet(feed_path(data_dir, "stream_messages"))
