"""Daily marts and concept state.  Each mart unions its inputs tagged by
source and aggregates once, instead of joining N aggregates to a key spine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorlake.functions.columns import hash_key, ratio, weighted_mean
from tutorlake.operators.sizing import broadcast_if_small

WEAK_MASTERY_BELOW, AT_RISK_FROM = 0.6, 0.6
MODEL_TAG = "prototype_weighted_v1"


def _mean_if(cond: Column, value: Column) -> Column:
    return F.avg(F.when(cond, value))


def _scores(rows: DataFrame) -> DataFrame:
    """Scores from the means of practice (p), understanding (u), confidence (c), difficulty (d) and confusion (x)."""
    mastery = F.round(weighted_mean([(F.col("p"), 0.5), (F.col("u"), 0.3), (F.col("c"), 0.2)]), 4)
    difficulty = F.round(weighted_mean([(1 - F.col("p"), 0.5), (F.col("d"), 0.3),
                                        (F.col("x"), 0.2)]), 4)
    return (rows.withColumn("mastery_score", mastery)
              .withColumn("difficulty_score", difficulty)
              .withColumn("confidence_score", F.round("c", 4))
              .withColumn("struggle_risk_score", F.round(weighted_mean(
                  [(F.col("difficulty_score"), 0.6), (1 - F.col("mastery_score"), 0.4)]), 4)))


def _keyed_evidence(ledger: DataFrame, learners: DataFrame, topics: DataFrame) -> DataFrame:
    """Evidence of known learners and nodes by their short keys, which cost far less to shuffle than their ids."""
    return (ledger.join(broadcast_if_small(learners), "user_id").join(broadcast_if_small(topics), "taxonomy_id")
            .drop("user_id", "taxonomy_id"))


def state_ids() -> dict[str, Column]:
    """Columns of the concept states that follow from their others."""
    return {"concept_state_key": hash_key("user_id", "taxonomy_id", F.lit("1")), "last_evidence_time": F.col("valid_from")}


def concept_state(ledger: DataFrame, dim: DataFrame, topics: DataFrame) -> DataFrame:
    """Mastery, difficulty, confidence and struggle risk per (learner, node)."""
    learners = dim.filter("is_current").select("user_id", "user_key")
    keys = topics.select("taxonomy_id", "topic_key")
    practice = F.col("evidence_type") == "practice_attempt"
    agg = _keyed_evidence(ledger, learners, keys).groupBy("user_key", "topic_key").agg(
        _mean_if(practice, F.col("score")).alias("p"),
        (F.avg("perceived_understanding_score") / 10.0).alias("u"),
        (F.avg("confidence_score") / 10.0).alias("c"),
        (F.avg("difficulty_score") / 10.0).alias("d"),
        F.avg(F.col("still_confused").cast("double")).alias("x"),
        F.count(F.lit(1)).alias("evidence_count"),
        F.count_if(practice).alias("practice_count"),
        F.count_if(practice & (F.col("is_correct") == F.lit(False))).alias("_wrong"),
        F.max("evidence_time").alias("last_evidence_time"),
        F.max_by(F.when(practice, F.col("score")),
                 F.when(practice, F.struct("evidence_time", F.unhex("evidence_id")))).alias("last_practice_score"))
    return (_scores(agg).join(broadcast_if_small(learners), on="user_key").join(broadcast_if_small(keys), on="topic_key")
            .select(hash_key("user_id", "taxonomy_id", F.lit("1")).alias("concept_state_key"),
                    "user_key", "topic_key", F.lit(1).alias("state_version"), "mastery_score",
                    "difficulty_score", "confidence_score",
                    F.greatest(F.col("_wrong") - 1, F.lit(0)).cast("int").alias("repeated_mistake_count"),
                    "last_practice_score", "struggle_risk_score",
                    F.col("evidence_count").cast("int").alias("evidence_count"),
                    "last_evidence_time", F.lit(MODEL_TAG).alias("state_calculation_version"),
                    F.col("last_evidence_time").alias("valid_from"),
                    F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"),
                    "user_id", "taxonomy_id"))


def concept_state_history(ledger: DataFrame, dim: DataFrame, topics: DataFrame) -> DataFrame:
    """Concept states as they developed: a version for each day with new evidence, scored from all evidence until then.

    Evidence is folded by day first, so the running totals of a learner and
    node see one row for each of its days.  Evidence without a time is left out.
    ``new_repeated_mistakes`` is what a version adds to the count of the one before it.
    """
    practice = F.col("evidence_type") == "practice_attempt"
    values = {"p": F.when(practice, F.col("score")), "u": F.col("perceived_understanding_score"), "c": F.col("confidence_score"),
              "d": F.col("difficulty_score"), "x": F.col("still_confused").cast("double")}
    node = ["user_key", "topic_key"]
    evidence = _keyed_evidence(ledger, dim.where("is_current").select("user_id", "user_key"), topics.select("taxonomy_id", "topic_key"))
    days = (evidence.where("evidence_time is not null").groupBy(*node, F.to_date("evidence_time").alias("day")).agg(
        *(f(v).alias(f"{kind}_{n}") for n, v in values.items() for kind, f in (("sum", F.sum), ("n", F.count))),
        F.count_if(practice & (F.col("is_correct") == F.lit(False))).alias("wrong"), F.count("*").alias("evidence"),
        F.max("evidence_time").alias("valid_from")))
    by_day = Window.partitionBy(*node).orderBy("day")
    until = by_day.rowsBetween(Window.unboundedPreceding, 0)
    tenths = {"u": 10.0, "c": 10.0, "d": 10.0}
    versions = _scores(days.select(
        *node, "valid_from", F.lead("valid_from").over(by_day).alias("valid_to"), F.row_number().over(by_day).alias("state_version"),
        *(ratio(F.sum(f"sum_{n}").over(until), F.sum(f"n_{n}").over(until)).alias(n) for n in values),
        F.col("wrong").alias("new_wrong"), F.sum("wrong").over(until).alias("wrong"), F.sum("evidence").over(until).alias("evidence_count"))
        .withColumns({n: F.col(n) / most for n, most in tenths.items()}))
    return (versions
            .select("user_key", "topic_key", "state_version", "mastery_score", "difficulty_score", "confidence_score",
                    "struggle_risk_score", F.greatest(F.col("wrong") - 1, F.lit(0)).alias("repeated_mistake_count"),
                    "evidence_count", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                    (F.greatest(F.col("wrong") - 1, F.lit(0)) - F.greatest(F.col("wrong") - F.col("new_wrong") - 1, F.lit(0)))
                    .alias("new_repeated_mistakes")))


def illusion(attempts: DataFrame, feedback: DataFrame) -> DataFrame:
    """Confidence before practice against the score then achieved, per topic."""
    practice = ["user_key", "session_id", "practice_id"]

    def first_report(stage: str, alias: str) -> DataFrame:
        rows = feedback.filter(F.col("feedback_stage") == stage)
        return (rows.groupBy(*practice).agg(F.min(F.struct(
            F.col("feedback_time").isNull().alias("a"), F.col("feedback_time").alias("b"),
            F.col("feedback_key").alias("c"), F.col("confidence_score").alias("v"))).alias("_m"))
            .select(*practice, F.col("_m.v").alias(alias)))

    scores = (attempts.filter(F.col("topic_key").isNotNull())
              .groupBy(*practice, "topic_key").agg(F.avg("score").alias("practice_score")))
    df = (scores.join(first_report("before_practice", "confidence_before"), on=practice)
          .join(first_report("after_practice", "confidence_after"), on=practice))
    gap = F.round(F.col("confidence_before") / 10.0 - F.col("practice_score"), 4)
    df = (df.withColumn("illusion_gap_score", gap)
          .withColumn("illusion_flag", F.col("illusion_gap_score") >= 0.3)
          .withColumn("confidence_drop", F.col("confidence_before") - F.col("confidence_after")))
    best = df.groupBy("user_key", "topic_key", "session_id").agg(F.min(F.struct(
        F.col("illusion_gap_score").isNull().alias("a"), (-F.col("illusion_gap_score")).alias("b"),
        F.col("practice_id").alias("c"), F.col("confidence_before").alias("confidence_before"),
        F.col("practice_score").alias("practice_score"),
        F.col("confidence_after").alias("confidence_after"),
        F.col("confidence_drop").alias("confidence_drop"),
        F.col("illusion_gap_score").alias("illusion_gap_score"),
        F.col("illusion_flag").alias("illusion_flag"))).alias("_b"))
    return best.select("user_key", "topic_key", "session_id",
                       F.col("_b.confidence_before").cast("int").alias("confidence_before"),
                       F.col("_b.practice_score").alias("practice_score"),
                       F.col("_b.confidence_after").cast("int").alias("confidence_after"),
                       F.col("_b.confidence_drop").cast("int").alias("confidence_drop"),
                       F.col("_b.illusion_gap_score").alias("illusion_gap_score"),
                       F.col("_b.illusion_flag").alias("illusion_flag"))


def daily_activity(events: DataFrame, practice_ev: DataFrame) -> DataFrame:
    ev = (events.filter(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
          .select("user_id", "event_date", "session_id", F.lit(None).cast("string").alias("taxonomy_id"),
                  F.lit(1).alias("_is_event")))
    pr = (practice_ev.filter(F.col("user_id").isNotNull() & F.col("evidence_time").isNotNull())
          .select("user_id", F.to_date("evidence_time").alias("event_date"),
                  F.lit(None).cast("string").alias("session_id"), "taxonomy_id",
                  F.lit(0).alias("_is_event")))
    out = ev.unionByName(pr).groupBy("user_id", "event_date").agg(
        F.count_distinct(F.when(F.col("_is_event") == 1, F.col("session_id"))).alias("total_sessions"),
        F.sum("_is_event").alias("total_learning_events"),
        F.count_distinct("taxonomy_id").alias("topics_practiced"))
    return out.filter(F.col("total_learning_events") > 0).select(
        "user_id", "event_date", F.col("total_sessions").cast("long"),
        F.col("total_learning_events").cast("long"), F.col("topics_practiced").cast("long"))


def daily_practice_progress(attempts: DataFrame, post: DataFrame) -> DataFrame:
    a = attempts.select("user_id", F.to_date("attempt_time").alias("date"), F.lit(1).alias("_a"),
                        F.col("is_correct"), F.col("score"), F.col("hints_used"),
                        F.lit(None).cast("boolean").alias("still_confused"))
    p = post.select("user_id", F.to_date("feedback_time").alias("date"), F.lit(0).alias("_a"),
                    F.lit(None).cast("boolean").alias("is_correct"),
                    F.lit(None).cast("double").alias("score"),
                    F.lit(None).cast("int").alias("hints_used"), "still_confused")
    rows = a.unionByName(p).filter(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    is_attempt = F.col("_a") == 1
    out = rows.groupBy("user_id", "date").agg(
        F.count_if(is_attempt).alias("total_attempts"),
        F.count_if(is_attempt & (F.col("is_correct") == F.lit(True))).alias("successful_attempts"),
        _mean_if(is_attempt, F.col("score")).alias("avg_practice_score"),
        F.count_if(is_attempt & (F.col("hints_used") > 0)).alias("_hinted"),
        F.avg(F.when(~is_attempt, F.col("still_confused").cast("double"))).alias("still_confused_rate"))
    return out.select("user_id", "date", "avg_practice_score",
                      F.col("total_attempts").cast("long"), F.col("successful_attempts").cast("long"),
                      ratio(F.col("_hinted"), F.col("total_attempts")).alias("hint_usage_rate"),
                      "still_confused_rate")


def topic_practice(attempts: DataFrame, recent_days: int = 7) -> DataFrame:
    """Attempts per learner and subtopic: counts, mean score, first and last time, and the newest days' mean score."""
    keys = ["user_id", "taxonomy_id"]
    last = attempts.where("user_id is not null").groupBy(*keys).agg(F.max("attempt_time").alias("last_attempt_time"))
    recent = F.col("attempt_time") >= F.col("last_attempt_time") - F.expr(f"INTERVAL {recent_days} DAYS")
    return attempts.join(last, keys).groupBy(*keys).agg(
        F.count("*").alias("attempts"), F.count_if("streamed").alias("streamed_attempts"), F.avg("score").alias("avg_score"),
        F.min("attempt_time").alias("first_attempt_time"), F.max("attempt_time").alias("last_attempt_time"),
        _mean_if(recent, F.col("score")).alias("recent_avg_score"))


def weakness_from_practice(practice_ev: DataFrame) -> DataFrame:
    rows = practice_ev.filter(F.col("evidence_time").isNotNull()).withColumn(
        "date", F.to_date("evidence_time"))
    g = rows.groupBy("user_id", "taxonomy_id", "date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("is_correct") == F.lit(False)).alias("_failed"),
        F.avg("score").alias("avg_score"),
        F.avg("hints_used").alias("avg_hints_used"))
    g = g.withColumn("failure_rate", F.col("_failed") / F.col("attempts"))
    g = g.withColumn("weakness_score",
                     (0.4 * F.col("failure_rate") + 0.2 * (1 - F.col("avg_score"))) / 0.6)
    rank = F.row_number().over(Window.partitionBy("user_id", "date").orderBy(
        F.col("weakness_score").desc(), F.col("taxonomy_id").asc()))
    return g.select("user_id", "taxonomy_id", "date", F.col("attempts").cast("long"),
                    "failure_rate", "avg_score", F.col("avg_hints_used").cast("double"),
                    "weakness_score", rank.cast("int").alias("weakness_rank"))


def event_status_distribution(events: DataFrame) -> DataFrame:
    return (events.groupBy("event_type", "source_system", "processing_status")
            .agg(F.count(F.lit(1)).alias("row_count")))


def approx_daily_active(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ sketches per day: mergeable partial aggregates, no distinct shuffle."""
    return (events.filter(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).alias("approx_learners"),
        F.approx_count_distinct("session_id", rsd).alias("approx_sessions"))
        .select("event_date", F.col("events").cast("long"), F.col("approx_learners").cast("long"),
                F.col("approx_sessions").cast("long")))


def _tag(df: DataFrame, tag: str, date_col: Column, cols: dict[str, Column],
         all_cols: list[str], keys: list[str]) -> DataFrame:
    """Project one input onto the mart's shared columns, tagged by its source."""
    sel = [F.col(k) for k in keys] + [date_col.alias("date"), F.lit(tag).alias("_src")]
    for c in all_cols:
        sel.append((cols[c] if c in cols else F.lit(None)).cast("double").alias(c))
    return df.select(*sel)


def learner_overview(interactions: DataFrame, attempts: DataFrame, state: DataFrame,
                     validations: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per learner and day with an event, report, validation or concept state:
    sessions, events, topics, weakness and moods."""
    cols = ["in_session", "events", "topic_key", "mastery", "risk", "mistakes", "reliability",
            "motivation", "stress", "understanding"]
    keys, checked_in = ["user_key"], F.col("feedback_stage") == "general_check_in"
    # A learner's sessions and topics of a day are told apart first, so all else is summed where it is read.
    sessions = interactions.groupBy("user_key", "event_date", "session_id").agg(F.count("*").alias("events"))
    practised = attempts.select("user_key", F.to_date("attempt_time").alias("day"), "topic_key").distinct()
    parts = [
        _tag(sessions, "event", F.col("event_date"),
             {"in_session": F.col("session_id").isNotNull(), "events": F.col("events")}, cols, keys),
        _tag(practised, "attempt", F.col("day"), {"topic_key": F.col("topic_key")}, cols, keys),
        _tag(state, "state", F.to_date("valid_from"),
             {"mastery": F.col("mastery_score"),
              "risk": F.col("struggle_risk_score"),
              "mistakes": F.col("repeated_mistake_count").cast("double")}, cols, keys),
        _tag(validations, "validation", F.to_date("validation_time"),
             {"reliability": F.col("reliability_score")}, cols, keys),
        _tag(feedback, "report", F.to_date("feedback_time"),
             {"motivation": F.when(checked_in, F.col("motivation_score")),
              "stress": F.when(checked_in, F.col("stress_score")),
              "understanding": F.when(checked_in, F.col("perceived_understanding_score"))}, cols, keys),
    ]
    src = F.col("_src")
    out = reduce(DataFrame.unionByName, parts).filter(F.col("date").isNotNull()).groupBy("user_key", "date").agg(
        F.coalesce(F.sum("events"), F.lit(0.0)).alias("total_learning_events"),
        F.count_if(src != "attempt").alias("_days"),
        F.count_if(F.col("in_session") == 1).alias("total_sessions"),
        F.count("topic_key").alias("topics_practiced"),
        F.count_if((src == "state") & (F.col("mastery") < WEAK_MASTERY_BELOW)).alias("weak_topics_count"),
        F.count_if((src == "state") & (F.col("risk") >= AT_RISK_FROM)).alias("at_risk_topics_count"),
        F.coalesce(F.sum(F.when(src == "state", F.col("mistakes"))), F.lit(0.0))
        .cast("int").alias("repeated_mistakes_count"),
        _mean_if(src == "state", F.col("mastery")).alias("avg_mastery_score"),
        _mean_if(src == "validation", F.col("reliability")).alias("avg_reliability_score"),
        F.avg("motivation").alias("avg_motivation_score"),
        F.avg("stress").alias("avg_stress_score"),
        F.avg("understanding").alias("avg_self_reported_understanding"))
    return out.filter(F.col("_days") > 0).select(
        "user_key", "date", *[F.col(c).cast("int").alias(c) for c in [
            "total_sessions", "total_learning_events", "topics_practiced", "weak_topics_count",
            "repeated_mistakes_count"]],
        "avg_mastery_score", F.col("at_risk_topics_count").cast("int").alias("at_risk_topics_count"),
        "avg_reliability_score", "avg_motivation_score", "avg_stress_score",
        "avg_self_reported_understanding")


def concept_weakness(attempts: DataFrame, feedback: DataFrame, state: DataFrame) -> DataFrame:
    """Per learner, topic and day: failure, score, hints, mistakes, difficulty, confidence."""
    cols = ["is_wrong", "graded", "score", "hints", "mistakes", "difficulty", "fb_conf", "st_conf"]
    keys = ["user_key", "topic_key"]
    parts = [
        _tag(attempts.filter(F.col("topic_key").isNotNull()), "attempt", F.to_date("attempt_time"),
             {"is_wrong": F.coalesce((F.col("is_correct") == F.lit(False)).cast("double"), F.lit(0.0)),
              "graded": F.lit(1.0), "score": F.col("score"),
              "hints": F.col("hints_used").cast("double")}, cols, keys),
        _tag(feedback.filter(F.col("topic_key").isNotNull()), "feedback", F.to_date("feedback_time"),
             {"fb_conf": F.col("confidence_score") / 10.0}, cols, keys),
        _tag(state, "state", F.to_date("valid_from"),
             {"mistakes": F.col("repeated_mistake_count").cast("double"),
              "difficulty": F.col("difficulty_score"), "st_conf": F.col("confidence_score")},
             cols, keys),
    ]
    src = F.col("_src")
    g = reduce(DataFrame.unionByName, parts).filter(F.col("date").isNotNull()).groupBy(
        "user_key", "topic_key", "date").agg(
        F.sum(F.when(src == "attempt", F.col("graded"))).alias("attempt_count"),
        F.sum(F.when(src == "attempt", F.col("is_wrong"))).alias("_wrong"),
        _mean_if(src == "attempt", F.col("score")).alias("average_score"),
        _mean_if(src == "attempt", F.col("hints")).alias("average_hints_used"),
        F.max(F.when(src == "state", F.col("mistakes"))).alias("repeated_mistake_count"),
        _mean_if(src == "state", F.col("difficulty")).alias("difficulty_score"),
        _mean_if(src == "feedback", F.col("fb_conf")).alias("_fb_conf"),
        _mean_if(src == "state", F.col("st_conf")).alias("_st_conf"))
    g = (g.withColumn("failure_rate", ratio(F.col("_wrong"), F.col("attempt_count")))
         .withColumn("confidence_score", F.round(F.coalesce("_fb_conf", "_st_conf"), 4)))
    weakness = weighted_mean([(F.col("failure_rate"), 0.4), (F.col("difficulty_score"), 0.3),
                              (1 - F.col("average_score"), 0.2), (1 - F.col("confidence_score"), 0.1)])
    # Ranked on the score rounded to 10 places, so float noise never reorders ties.
    g = g.withColumn("_weakness", F.round(weakness, 10))
    rank = F.when(F.col("_weakness").isNotNull(), F.row_number().over(
        Window.partitionBy("user_key", "date").orderBy(F.col("_weakness").desc_nulls_last(),
                                                       F.col("topic_key").asc())))
    return g.select("user_key", "topic_key", "date",
                    F.round("failure_rate", 4).alias("failure_rate"),
                    F.round("average_score", 4).alias("avg_score"),
                    F.round("average_hints_used", 4).alias("avg_hints_used"),
                    F.coalesce("repeated_mistake_count", F.lit(0.0)).cast("int").alias("repeated_mistake_count"),
                    F.col("confidence_score").alias("avg_confidence_score"),
                    F.round("difficulty_score", 4).alias("difficulty_score"),
                    rank.cast("int").alias("weakness_rank"),
                    F.coalesce("attempt_count", F.lit(0.0)).cast("int").alias("attempt_count"))


def learning_progress(attempts: DataFrame, feedback: DataFrame, state: DataFrame) -> DataFrame:
    """Per learner and day: mastery, score, attempts, successes, hints, and confusion in any report."""
    cols = ["mastery", "score", "correct", "hinted", "confused"]
    keys = ["user_key"]
    parts = [
        _tag(attempts, "attempt", F.to_date("attempt_time"),
             {"score": F.col("score"), "correct": (F.col("is_correct") == F.lit(True)).cast("double"),
              "hinted": (F.col("hints_used") > 0).cast("double")}, cols, keys),
        _tag(feedback.filter(F.col("still_confused").isNotNull()), "report",
             F.to_date("feedback_time"), {"confused": F.col("still_confused").cast("double")}, cols, keys),
        _tag(state, "state", F.to_date("valid_from"), {"mastery": F.col("mastery_score")}, cols, keys),
    ]
    src = F.col("_src")
    g = reduce(DataFrame.unionByName, parts).filter(F.col("date").isNotNull()).groupBy(
        "user_key", "date").agg(
        _mean_if(src == "state", F.col("mastery")).alias("avg_mastery_score"),
        _mean_if(src == "attempt", F.col("score")).alias("avg_practice_score"),
        F.count_if(src == "attempt").cast("int").alias("total_attempts"),
        F.coalesce(F.sum(F.when(src == "attempt", F.col("correct"))), F.lit(0.0))
        .cast("int").alias("successful_attempts"),
        ratio(F.count_if((src == "attempt") & (F.col("hinted") == 1.0)),
              F.count_if(src == "attempt")).alias("hint_usage_rate"),
        _mean_if(src == "report", F.col("confused")).alias("still_confused_rate"))
    return g


def mart_days(stored: dict[str, DataFrame]) -> DataFrame:
    """Rows and learners that each mart has for each day."""
    days = [df.groupBy(F.lit(name).alias("mart"), "date").agg(
        F.count("*").alias("mart_rows"), F.count_distinct("user_key").alias("learners"))
        for name, df in stored.items()]
    return reduce(DataFrame.unionByName, days)
