"""Jobs that keep the quality of the feeds over time: a log of rule runs, and reviewed quarantine entries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.jobs import DEFAULT_CUTOFF
from tutorlake.plans import review, run_log
from tutorlake.plans.bronze import FEEDS
from tutorlake.plans.lake import lake_for


def quality_run_log(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """All Bronze rules in two runs: over what had been ingested before ``cutoff``, and over everything.

    The runs' verdicts are stored beside the log.
    """
    lake = lake_for(spark, data_dir)
    runs = {"run-1": F.col("ingestion_time") < F.lit(cutoff), "run-2": None}

    def run() -> bool:
        for run_id, seen in runs.items():
            lake.prefetch(*(lambda feed=feed: run_log.log_feed(lake, feed, run_id, seen) for feed in FEEDS))
        lake.store.overwrite("quality/bronze_run_verdicts", run_log.verdicts(lake, *runs))
        return True
    lake.value("quality:runs", run)
    return run_log.logged(lake, *runs).select(
        "run_id", "source_table", "rule_name", "severity", "total_rows", "failed_rows", "status")


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an entry for each rule that an event or report fails, close those that only warn, and list the records."""
    lake = lake_for(spark, data_dir)
    review.open_entries(lake)
    return review.by_record(review.close_warnings(lake))
