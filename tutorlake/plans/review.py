"""Quarantine entries with a life: opened by a failed rule, closed by a review.

Later layers go by the stored status alone.  A closed entry stays for audit and
is never opened again, whatever the rules say about the same record later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorlake.operators.quality import failed_rule_pairs
from tutorlake.plans import bronze
from tutorlake.plans.lake import Lake
from tutorlake.schemas import FEED_KEYS

ENTRIES = "quality/quarantine_entries"
ENTRY_KEY = ["source_table", "record_id", "failed_rule"]
OPEN, CLOSED = "OPEN", "CLOSED"


def open_entries(lake: Lake) -> DataFrame:
    """Add an open entry for each event or report and rule that it fails, unless there is one, open or closed."""
    found = reduce(DataFrame.unionByName, [
        failed_rule_pairs(bronze.rule_input(bronze.parsed(lake, feed), feed), bronze.bronze_rules(feed)).select(
            F.lit(feed).alias("source_table"), F.col(FEED_KEYS[feed][0]).alias("record_id"), "failed_rule", "severity")
        for feed in bronze.LEARNER_FEEDS])
    return lake.store.insert_only(ENTRIES, found.select(
        "*", F.lit(OPEN).alias("status"), F.current_timestamp().alias("changed_at")), ENTRY_KEY)


def close_warnings(lake: Lake) -> DataFrame:
    """Close the open entries that only warn; nothing is written if there are none."""
    entries = lake.store.read(ENTRIES)
    reviewed = entries.where((F.col("severity") == bronze.WARNING) & (F.col("status") == OPEN))
    if reviewed.isEmpty():
        return entries
    return lake.store.update_only(ENTRIES, reviewed.select(
        *ENTRY_KEY, F.lit(CLOSED).alias("status"), F.current_timestamp().alias("changed_at")), ENTRY_KEY, ["status", "changed_at"])


def readable(lake: Lake, feed: str) -> DataFrame:
    """Landed rows of a feed that later layers may read: those without an open entry."""
    held = lake.store.read(ENTRIES).where((F.col("source_table") == feed) & (F.col("status") == OPEN)).select(
        F.col("record_id").alias(FEED_KEYS[feed][0]))
    return bronze.landed(lake, feed).join(held, FEED_KEYS[feed][0], "left_anti")


def by_record(entries: DataFrame) -> DataFrame:
    """Entries of each record, those still open, and whether the record is back in processing."""
    return entries.groupBy("source_table", "record_id").agg(
        F.count("*").alias("entries"), F.count_if(F.col("status") == OPEN).alias("open_entries")).withColumn(
        "released", F.col("open_entries") == 0)
