"""Daily marts kept up to date after new and late data: only the days that changed are written."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorlake.plans import bronze
from tutorlake.plans.lake import Lake
from tutorlake.plans.layers import Layers, layers

MARTS = {"learner_overview": ["user_key"], "concept_weakness": ["user_key", "topic_key"], "learning_progress": ["user_key"]}


def layers_as_of(lake: Lake, cutoff: datetime) -> Layers:
    """The layers as they would be without events and reports ingested from ``cutoff`` on.

    Catalogs, learners and the concept tree are those of all data, so keys stay.
    A key's landed row is its first one, so the landed rows ingested before the
    cutoff are what had landed by then; nothing is landed or parsed again.
    """
    full, past = layers(lake), Lake(lake.spark, lake.data_dir, lake.store.path(f"as_of/{cutoff:%Y%m%dT%H%M%S}"))
    shared = {
        "silver/question_bank": full.silver.question_bank, "silver/reference_materials": full.silver.reference_materials,
        "silver/learner_profiles": full.silver.learner_profiles, "silver/question_taxonomy": full.question_taxonomy,
        "silver/content_taxonomy": full.content_taxonomy, "gold/dim_learner": full.dim_learner, "gold/dim_topic": full.dim_topic,
        "gold/dim_reference_source": full.dim_reference_source}
    for name, build in shared.items():
        past.value(name, build)
    seen = F.col("ingestion_time") < F.lit(cutoff)
    for feed in bronze.LEARNER_FEEDS:
        past.value(f"landed:{feed}", lambda: bronze.landed(lake, feed).where(seen))
        past.value(f"silver/_parsed/{feed}", lambda: bronze.parsed(lake, feed).where(seen))
    return layers(past)


def daily_marts(lay: Layers) -> dict[str, DataFrame]:
    return {"learner_overview": lay.learner_overview(), "concept_weakness": lay.concept_weakness(),
            "learning_progress": lay.learning_progress()}


def write_days(mart: DataFrame, path: str, days: DataFrame | None = None) -> None:
    """Write a mart by day, or only some of its ``days``; Spark replaces the partitions that it writes.

    A day that has lost all its rows is written with a row without a learner,
    which ``stored_days`` leaves out.
    """
    if days is not None:
        mart = days.join(mart, "date", "left").select(*mart.columns)
    (mart.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def stored_days(mart: DataFrame, path: str) -> DataFrame:
    """What ``write_days`` has stored, with the columns of ``mart``."""
    return mart.sparkSession.read.schema(mart.schema).parquet(path).where("user_key is not null").select(*mart.columns)


def _same(column: str, kind: str) -> Column:
    a, b = F.col(f"a.{column}"), F.col(f"b.{column}")
    near = F.abs(a - b) <= 1e-9 if kind in ("double", "float") else F.lit(False)
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))


def changed_days(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """(date, rows_added, rows_removed, rows_changed) of every day on which two states of a mart differ."""
    keys = [*keys, "date"]
    a, b = (x.withColumn("here", F.lit(True)).alias(n) for x, n in ((old, "a"), (new, "b")))
    same = reduce(Column.__and__, [_same(c, kind) for c, kind in new.dtypes if c not in keys])
    pairs = a.join(b, reduce(Column.__and__, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys]), "full")
    return pairs.groupBy(F.coalesce("a.date", "b.date").alias("date")).agg(
        F.count_if(F.col("a.here").isNull()).alias("rows_added"), F.count_if(F.col("b.here").isNull()).alias("rows_removed"),
        F.count_if(F.col("a.here") & F.col("b.here") & ~same).alias("rows_changed")).where(
        "rows_added + rows_removed + rows_changed > 0")


def refresh(path: str, marts: dict[str, DataFrame]) -> DataFrame:
    """Bring the marts stored below ``path`` up to date, and report what changed by mart and day."""
    reports = []
    for name, mart in marts.items():
        changes = changed_days(stored_days(mart, f"{path}/{name}"), mart, MARTS[name]).checkpoint()
        if not changes.isEmpty():
            write_days(mart, f"{path}/{name}", changes.select("date"))
        reports.append(changes.select(F.lit(name).alias("mart"), "*"))
    return reduce(DataFrame.unionByName, reports)
