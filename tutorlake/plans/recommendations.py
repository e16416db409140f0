"""Reference materials for the topics that learners are weak in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tutorlake.plans.marts import WEAK_MASTERY_BELOW
from tutorlake.plans.taxonomy import match_score, matched_references, reliability_score


def study_recommendations(states: DataFrame, topics: DataFrame, references: DataFrame, sources: DataFrame,
                          most: int = 3) -> DataFrame:
    """The most reliable references for each weak topic of each learner.

    Every name is matched once, however many learners are weak in it.  The
    ranking window keeps only the best ``most`` of each name in every task.
    """
    weak = states.where(F.col("mastery_score") < WEAK_MASTERY_BELOW).select("user_key", "topic_key", "mastery_score").join(
        topics.select("topic_key", "topic_name", F.lower("normalized_topic_name").alias("needle")), "topic_key")
    active = references.where("is_active")
    needles = weak.select("needle").where("needle is not null").distinct()
    scored = (matched_references(needles, active).select("needle", "reference_id", match_score().alias("semantic_match_score"))
              .where("semantic_match_score > 0").join(active.select("reference_id", "reliability_level"), "reference_id")
              .withColumn("reliability_score", reliability_score(F.col("semantic_match_score"))))
    best = Window.partitionBy("needle").orderBy(F.desc("reliability_score"), "reference_id")
    ranked = (scored.withColumn("recommendation_rank", F.row_number().over(best)).where(F.col("recommendation_rank") <= most)
              .join(sources.select("reference_id", "reference_key"), "reference_id"))
    return weak.join(ranked, "needle").select(
        "user_key", "topic_key", "recommendation_rank", "topic_name", "mastery_score", "reference_key",
        "semantic_match_score", "reliability_score")
