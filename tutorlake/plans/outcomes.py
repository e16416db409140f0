"""What came of it: practice around a question to the assistant, and practice after a prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorlake.functions.columns import epoch_micros, norm, ratio
from tutorlake.operators.sizing import broadcast_if_small
from tutorlake.operators.temporal import prefix_sums
from tutorlake.plans.features import WEEK_MICROS, struggle_label

# Probabilities are ranked within so many equal steps from 0 to 1, so that no task ranks a whole model's.
PROBABILITY_STEPS = 1000


def help_effect(insights: DataFrame, events: DataFrame, taxonomy: DataFrame, practice: DataFrame) -> DataFrame:
    """Per subtopic: mean practice score in the week before and the week after the assistant was asked about it.

    A help counts in the comparison if the learner has scores on both sides of it.
    """
    nodes = taxonomy.where("taxonomy_level = 'subtopic'").select("taxonomy_id", "subtopic", "normalized_subtopic")
    asked = (insights.select("event_id", norm("dynamic_concept_name").alias("normalized_subtopic"))
             .join(broadcast_if_small(nodes), "normalized_subtopic").select("event_id", "taxonomy_id").distinct())
    times = events.where("user_id is not null and event_time is not null").select(
        "event_id", "user_id", epoch_micros("event_time").alias("_at"))
    # Scores before three times, a week apart, give the sums of both weeks.
    ends = asked.join(times, "event_id").withColumn("_end", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).select(
        "user_id", "taxonomy_id", "event_id", "_end", (F.col("_at") + F.col("_end") * WEEK_MICROS).alias("_qt"))
    score = F.col("score")
    totals = prefix_sums(practice, ends, ["user_id", "taxonomy_id"], epoch_micros("evidence_time"),
                         {"s": score, "n": score.isNotNull().cast("int")}, "event_id")

    def week(start: int) -> Column:
        s, n = (F.sum(F.when(F.col("_end") == start + 1, F.col(c)).when(F.col("_end") == start, -F.col(c))) for c in "sn")
        return ratio(s, n)

    helps = totals.groupBy("event_id", "taxonomy_id").agg(week(-1).alias("before"), week(0).alias("after"))
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    return (helps.groupBy("taxonomy_id").agg(
        F.count("*").alias("helps"), F.count_if(both).alias("compared"),
        F.avg(F.when(both, F.col("before"))).alias("avg_score_before"),
        F.avg(F.when(both, F.col("after"))).alias("avg_score_after"),
        F.count_if(both & (F.col("after") > F.col("before"))).alias("improved"))
        .join(broadcast_if_small(nodes), "taxonomy_id")
        .select("taxonomy_id", "subtopic", "helps", "compared", "avg_score_before", "avg_score_after", "improved"))


def _next_outcome(asked: DataFrame, anchors: DataFrame) -> DataFrame:
    """Whether the learner struggled in the first session on the node after each ``prediction_created_at``.

    A window holds a learner's sessions on one node and the distinct times of its predictions.
    """
    key = ["user_id", "taxonomy_id"]
    first = F.min(F.struct(F.col("session_id").isNull(), "session_id", struggle_label().alias("outcome")))
    known = anchors.groupBy(*key, "anchor_time").agg(first["outcome"].alias("outcome"))
    both = asked.select(*key, "prediction_created_at").distinct().withColumn("outcome", F.lit(None).cast("double")).unionByName(
        known.withColumn("prediction_created_at", F.lit(None).cast("timestamp")), allowMissingColumns=True)
    at = -epoch_micros(F.coalesce("prediction_created_at", "anchor_time"))
    later = Window.partitionBy(*key).orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    return both.select(*key, "prediction_created_at", F.last("outcome", ignorenulls=True).over(later).alias("outcome")
                       ).where("prediction_created_at is not null")


def outcomes_by_model(history: DataFrame, anchors: DataFrame, dim: DataFrame, topics: DataFrame) -> DataFrame:
    """How well each stored model version foresaw the next practice: accuracy, Brier score and area under the curve.

    Incomplete predictions take no part; of repeated ones the newest counts, then the one with the highest probability.
    """
    key = ["user_id", "taxonomy_id"]
    named = (anchors.join(dim.select("user_key", "user_id"), "user_key")
             .join(broadcast_if_small(topics.select("topic_key", "taxonomy_id")), "topic_key"))
    newest = (history.dropna(subset=[c for c in history.columns if c != "struggle_label"])
              .groupBy(*key, "session_id", "model_version")
              .agg(F.max(F.struct("prediction_created_at", "struggle_probability")).alias("newest"))
              .select(*key, "model_version", "newest.*"))
    judged = newest.join(_next_outcome(newest, named), [*key, "prediction_created_at"], "left")

    # From here on there is one row for each probability of a model.
    p, struggles, fine = (F.col(c) for c in ("struggle_probability", "struggles", "fine"))
    counts = judged.groupBy("model_version", "struggle_probability").agg(
        F.count("*").alias("predictions"), F.count_if(F.col("outcome") == 1).alias("struggles"),
        F.count_if(F.col("outcome") == 0).alias("fine")).withColumn("step", F.floor(p * PROBABILITY_STEPS))
    step = ["model_version", "step"]
    lower_steps = Window.partitionBy("model_version").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy(*step).orderBy("struggle_probability").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.groupBy(*step).agg(F.sum("fine").alias("n")).select(
        *step, F.coalesce(F.sum("n").over(lower_steps), F.lit(0)).alias("in_lower_steps"))
    ranked = counts.withColumn("below", F.coalesce(F.sum("fine").over(lower), F.lit(0))).join(before, step)
    won = struggles * (F.col("below") + F.col("in_lower_steps") + fine / 2)
    n = F.sum(struggles + fine)
    return ranked.groupBy("model_version").agg(
        F.sum("predictions").alias("predictions"), n.alias("judged"), F.sum("struggles").alias("struggles"),
        ratio(F.sum(F.when(p > 0.5, struggles).otherwise(fine)), n).alias("accuracy"),
        ratio(F.sum(struggles * (p - 1) * (p - 1) + fine * p * p), n).alias("brier_score"),
        ratio(F.sum(won), F.sum(struggles).cast("double") * F.sum(fine)).alias("auc"))
