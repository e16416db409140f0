"""Point-in-time difficulty features per practice anchor.

An anchor is (learner, topic, session) at its first attempt time t; every
feature sees only facts strictly before t.  All features are prefix sums
over time (see ``operators.temporal``), so no range join is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorlake.functions.columns import epoch_micros, ratio
from tutorlake.operators.temporal import prefix_sums, trailing_sums

ANCHOR_KEY = ["user_key", "topic_key", "session_id"]
WEEK_MICROS = 7 * 86_400_000_000
STRUGGLE_AT_MOST = 0.5


def anchors(attempts: DataFrame) -> DataFrame:
    rows = attempts.filter(F.col("topic_key").isNotNull() & F.col("attempt_time").isNotNull())
    return rows.groupBy(*ANCHOR_KEY).agg(
        F.min("attempt_time").alias("anchor_time"), F.avg("score").alias("session_avg_score"),
        F.count(F.lit(1)).alias("attempts")).withColumn("attempts", F.col("attempts").cast("long"))


def _queries(anchor_df: DataFrame) -> DataFrame:
    """Anchors are known by their own key: an id made of it would only add to what is shuffled."""
    return anchor_df.select(*ANCHOR_KEY, epoch_micros("anchor_time").alias("_qt"))


def trailing_practice(anchor_df: DataFrame, attempts: DataFrame) -> DataFrame:
    graded = F.col("is_correct").isNotNull()
    sums = {
        "s_score": F.col("score"), "n_score": F.col("score").isNotNull().cast("int"),
        "n_fail": (F.col("is_correct") == F.lit(False)).cast("int"), "n_graded": graded.cast("int"),
        "s_hints": F.col("hints_used"),
        "s_dur": F.col("attempt_duration_seconds"),
        "n_dur": F.col("attempt_duration_seconds").isNotNull().cast("int"),
    }
    out = trailing_sums(attempts, _queries(anchor_df), ["user_key", "topic_key"],
                        epoch_micros("attempt_time"), sums, WEEK_MICROS, "session_id")
    return out.select(
        *ANCHOR_KEY, ratio(F.col("s_score"), F.col("n_score")).alias("avg_score_last_7_days"),
        ratio(F.col("n_fail"), F.col("n_graded")).alias("failure_rate_last_7_days"),
        F.round("s_hints").cast("long").alias("hints_used_last_7_days"),
        ratio(F.col("s_dur"), F.col("n_dur")).alias("avg_attempt_duration"))


def prior_session_confidence(anchor_df: DataFrame, feedback: DataFrame) -> DataFrame:
    before = feedback.filter(F.col("feedback_stage") == "before_practice")
    conf = F.col("confidence_score")
    out = prefix_sums(before, _queries(anchor_df).filter(F.col("session_id").isNotNull()),
                      ["user_key", "session_id"], epoch_micros("feedback_time"),
                      {"s": conf, "n": conf.isNotNull().cast("int")}, "topic_key")
    out = out.select(*ANCHOR_KEY, ratio(F.col("s"), F.col("n")).alias("confidence_before_avg"))
    return join_on_anchor(anchor_df.select(*ANCHOR_KEY), out)


def past_outcomes_other_sessions(anchor_df: DataFrame, feedback: DataFrame) -> DataFrame:
    """Earlier reports of the learner in other sessions = all earlier reports
    minus the earlier ones of the anchor's own (non-NULL) session."""
    after = feedback.filter(F.col("feedback_stage") == "after_practice")
    conf, confused = F.col("confidence_score"), F.col("still_confused")
    sums = {"s_conf": conf, "n_conf": conf.isNotNull().cast("int"),
            "s_confused": confused.cast("int"), "n_confused": confused.isNotNull().cast("int")}
    q = _queries(anchor_df)
    everyone = prefix_sums(after, q, ["user_key"], epoch_micros("feedback_time"), sums, "session_id")
    own = prefix_sums(after, q.filter(F.col("session_id").isNotNull()), ["user_key", "session_id"],
                      epoch_micros("feedback_time"), sums, "topic_key").select(
        *ANCHOR_KEY, *[F.col(n).alias(f"own_{n}") for n in sums])
    both = everyone.join(own, on=ANCHOR_KEY, how="left")
    diff = {n: F.col(n) - F.coalesce(F.col(f"own_{n}"), F.lit(0.0)) for n in sums}
    return both.select(*ANCHOR_KEY,
                       ratio(diff["s_conf"], diff["n_conf"]).alias("confidence_after_avg"),
                       ratio(diff["s_confused"], diff["n_confused"]).alias("still_confused_rate"))


def past_validations(anchor_df: DataFrame, validations: DataFrame) -> DataFrame:
    ec, rs = F.col("extraction_confidence"), F.col("reliability_score")
    out = prefix_sums(validations, _queries(anchor_df), ["user_key", "topic_key"],
                      epoch_micros("validation_time"),
                      {"s_ec": ec, "n_ec": ec.isNotNull().cast("int"),
                       "s_rs": rs, "n_rs": rs.isNotNull().cast("int")}, "session_id")
    return out.select(*ANCHOR_KEY, ratio(F.col("s_ec"), F.col("n_ec")).alias("extraction_confidence_avg"),
                      ratio(F.col("s_rs"), F.col("n_rs")).alias("reliability_score_avg"))


def gap_known(attempts: DataFrame, feedback: DataFrame) -> DataFrame:
    """When a session's illusion gap on a topic is known: after all its answers and practice reports.

    Sessions with an answer or report of unknown time are left out.
    """
    def last(rows: DataFrame, keys: list[str], time: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max(time).alias(time), F.count_if(F.col(time).isNull()).alias("_open")
                                       ).filter("_open = 0").drop("_open")

    answered = last(attempts.filter(F.col("topic_key").isNotNull()), ANCHOR_KEY, "attempt_time")
    reported = last(feedback.filter(F.col("feedback_stage").isin("before_practice", "after_practice")),
                    ["user_key", "session_id"], "feedback_time")
    return answered.join(reported, ["user_key", "session_id"]).select(
        *ANCHOR_KEY, F.greatest("attempt_time", "feedback_time").alias("known_time"))


def past_illusion(anchor_df: DataFrame, illusion_df: DataFrame, known: DataFrame) -> DataFrame:
    """Mean illusion gap of the learner's sessions on the topic that was known before t.

    The anchor's own session never counts: its answers do not precede its first one.
    """
    g = F.col("illusion_gap_score")
    out = prefix_sums(illusion_df.join(known, ANCHOR_KEY), _queries(anchor_df), ["user_key", "topic_key"],
                      epoch_micros("known_time"), {"s": g, "n": g.isNotNull().cast("int")}, "session_id")
    return out.select(*ANCHOR_KEY, ratio(F.col("s"), F.col("n")).alias("past_illusion_gap_avg"))


def state_as_of(anchor_df: DataFrame, history: DataFrame) -> DataFrame:
    """Repeated mistakes of the concept-state version that was valid before t (0 if none).

    What the versions before t have added makes up the newest one's count; most versions add nothing.
    """
    steps = history.where("new_repeated_mistakes > 0")
    out = prefix_sums(steps, _queries(anchor_df), ["user_key", "topic_key"], epoch_micros("valid_from"),
                      {"s": F.col("new_repeated_mistakes")}, "session_id")
    return out.select(*ANCHOR_KEY, F.round("s").cast("int").alias("repeated_mistake_count"))


def struggle_label() -> Column:
    """1 if the session's mean score is low, else 0."""
    return F.when(F.col("session_avg_score") <= STRUGGLE_AT_MOST, 1.0).otherwise(0.0)


def labels(anchor_df: DataFrame) -> DataFrame:
    return anchor_df.select(*ANCHOR_KEY, "session_avg_score", struggle_label().alias("struggle_label"))


TRAINING_FEATURES = [
    "avg_score_last_7_days", "failure_rate_last_7_days", "hints_used_last_7_days",
    "avg_attempt_duration", "confidence_before_avg", "confidence_after_avg",
    "still_confused_rate", "extraction_confidence_avg", "reliability_score_avg"]

# The fifteen model features in table order; three have no source yet and stay NULL.
ML_FEATURES = [
    "avg_score_last_7_days", "failure_rate_last_7_days", "hints_used_last_7_days",
    "avg_attempt_duration", "confidence_before_avg", "confidence_after_avg",
    "still_confused_rate", "illusion_gap_score", "repeated_mistake_count",
    "extraction_confidence_avg", "reliability_score_avg", "overall_motivation_avg",
    "overall_stress_avg", "topic_self_reported_understanding_avg", "topic_confidence_avg"]
UNFILLED_FEATURES = ["overall_motivation_avg", "overall_stress_avg",
                     "topic_self_reported_understanding_avg"]


def join_on_anchor(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on the anchor key, treating a NULL session as a value."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in ANCHOR_KEY else F.col(c)
                             for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in ANCHOR_KEY]
    return left.join(renamed, on=cond, how=how).drop(*[f"_r_{k}" for k in ANCHOR_KEY])


def assemble(anchor_df: DataFrame, parts: list[DataFrame]) -> DataFrame:
    out = anchor_df.select(*ANCHOR_KEY, "anchor_time")
    for p in parts:
        out = join_on_anchor(out, p)
    return out
