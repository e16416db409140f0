"""Late-arrival handling of self-reports: classify each report by its
ingestion delay, reconcile routing with the Silver tables, and gate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorlake.functions.columns import epoch_seconds, round_half_up

LATE_LIMIT_SECONDS = 48 * 3600
ACCEPTED, TOO_LATE = "ACCEPTED", "TOO_LATE"
INVALID_TIMESTAMP, INVALID_NEGATIVE_DELAY = "INVALID_TIMESTAMP", "INVALID_NEGATIVE_DELAY"

# Silver table of each routed stage.
STAGE_TABLES = {"before_practice": "pre_practice_feedback",
                "after_practice": "post_practice_feedback",
                "general_check_in": "learner_check_in"}


def delay_seconds(arrival: str | Column, happened: str | Column) -> Column:
    return epoch_seconds(arrival) - epoch_seconds(happened)


def lateness_status(arrival: str | Column, happened: str | Column,
                    limit_seconds: int = LATE_LIMIT_SECONDS) -> Column:
    """First that applies: a NULL time, a negative delay, within the limit, else late."""
    a = F.col(arrival) if isinstance(arrival, str) else arrival
    h = F.col(happened) if isinstance(happened, str) else happened
    d = delay_seconds(a, h)
    return (F.when(a.isNull() | h.isNull(), F.lit(INVALID_TIMESTAMP))
            .when(d < 0, F.lit(INVALID_NEGATIVE_DELAY))
            .when(d <= limit_seconds, F.lit(ACCEPTED))
            .otherwise(F.lit(TOO_LATE)))


def classify(feedback: DataFrame, limit_seconds: int = LATE_LIMIT_SECONDS) -> DataFrame:
    d = delay_seconds("ingestion_time", "feedback_time")
    return feedback.select(
        "feedback_id", "feedback_stage", "feedback_time", "ingestion_time",
        round_half_up(d / 60.0, 2).alias("delay_minutes"),
        round_half_up(d / 3600.0, 2).alias("delay_hours"),
        lateness_status("ingestion_time", "feedback_time", limit_seconds).alias("lateness_status"))


def status_counts(classified: DataFrame) -> DataFrame:
    return (classified.groupBy("feedback_stage", "lateness_status")
            .agg(F.count(F.lit(1)).alias("row_count")))


def routing_violations(classified: DataFrame, silver_tables: dict[str, DataFrame]) -> DataFrame:
    """Accepted reports missing from their stage's table; too-late ones found in it.

    The destinations are tagged by stage and unioned, so one join checks all.
    """
    routed = reduce(DataFrame.unionByName, [
        silver_tables[stage].select(F.lit(stage).alias("feedback_stage"), "feedback_id",
                                    F.lit(True).alias("_present"))
        for stage in STAGE_TABLES]).dropDuplicates(["feedback_stage", "feedback_id"])
    checked = classified.filter(F.col("feedback_stage").isin(*STAGE_TABLES)).join(
        routed, on=["feedback_stage", "feedback_id"], how="left")
    present = F.coalesce(F.col("_present"), F.lit(False))
    return checked.select(
        "feedback_stage", "feedback_id",
        F.when((F.col("lateness_status") == ACCEPTED) & ~present, F.lit("accepted_missing"))
         .when((F.col("lateness_status") == TOO_LATE) & present, F.lit("too_late_present"))
         .alias("violation")).filter(F.col("violation").isNotNull())


def gate(landed_feedback: DataFrame, classified: DataFrame, violations: DataFrame) -> DataFrame:
    totals = landed_feedback.agg(F.count(F.lit(1)).alias("total_rows"))
    status = F.col("lateness_status")
    counts = classified.agg(
        F.count_if(status == ACCEPTED).alias("accepted"),
        F.count_if(status == TOO_LATE).alias("too_late"),
        F.count_if(status == INVALID_TIMESTAMP).alias("invalid_timestamp"),
        F.count_if(status == INVALID_NEGATIVE_DELAY).alias("invalid_negative_delay"))
    bad = violations.agg(F.count(F.lit(1)).alias("violations"))
    out = totals.crossJoin(counts).crossJoin(bad)
    incomplete = (F.col("accepted") + F.col("too_late") + F.col("invalid_timestamp")
                  + F.col("invalid_negative_delay")) != F.col("total_rows")
    invalid = (F.col("invalid_timestamp") + F.col("invalid_negative_delay")) > 0
    return out.select(*[F.col(c).cast("long") for c in out.columns],
                      F.when(incomplete | invalid | (F.col("violations") > 0), "FAIL")
                      .otherwise("PASS").alias("verdict"))
