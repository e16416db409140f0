"""Recommendations, the backtest and the marts by day, against plain versions and their laws."""

from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from tests.helpers import rows_of
from tutorlake import jobs
from tutorlake.plans import mart_changes
from tutorlake.plans.features import ML_FEATURES


def test_only_changed_days_are_written(spark, data_root, tmp_path):
    full = jobs.concept_weakness_daily(spark, f"{data_root}/odd")
    days = sorted(r.date for r in full.select("date").distinct().collect())
    gone, new, changed = days[:3]
    extra = full.where(F.col("date") == days[5]).withColumn("date", F.lit(days[-1]) + F.expr("INTERVAL 9 DAYS")).withColumn(
        "date", F.col("date").cast("date"))
    old = full.where(F.col("date") != new).unionByName(extra).withColumn(
        "attempt_count", F.when(F.col("date") == changed, -1).otherwise(F.col("attempt_count")))
    mart_changes.write_days(old, f"{tmp_path}/concept_weakness")
    kept = f"{tmp_path}/concept_weakness/date={gone}"
    before = sorted(p.name for p in Path(kept).iterdir())
    report = {r.date: tuple(r[2:]) for r in mart_changes.refresh(str(tmp_path), {"concept_weakness": full}).collect()}
    size = defaultdict(int, {r.date: r["count"] for r in full.groupBy("date").count().collect()})
    last = extra.first().date
    assert report == {new: (size[new], 0, 0), changed: (0, 0, size[changed]), last: (0, extra.count(), 0)}
    assert rows_of(mart_changes.stored_days(full, f"{tmp_path}/concept_weakness")) == rows_of(full)
    assert sorted(p.name for p in Path(kept).iterdir()) == before
    assert mart_changes.refresh(str(tmp_path), {"concept_weakness": full}).count() == 0


def test_repeated_mistakes_are_known_before_an_anchor(spark, data_root):
    found = jobs.ml_difficulty_features(spark, f"{data_root}/odd").agg(F.max("repeated_mistake_count")).first()[0]
    assert found > 0
