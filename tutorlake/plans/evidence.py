"""Learner evidence on taxonomy nodes: practice, insights, validations,
self-reports and check-ins, unioned into one sparse ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorlake.functions.columns import hash_key, norm, slug_name
from tutorlake.operators.sizing import broadcast_if_small
from tutorlake.plans.silver import attempt_id
from tutorlake.plans.taxonomy import matchable_names

LEDGER_COLUMNS = [
    ("evidence_id", "string"), ("user_id", "string"), ("session_id", "string"),
    ("taxonomy_id", "string"), ("evidence_type", "string"), ("evidence_time", "timestamp"),
    ("source_table", "string"), ("source_record_id", "string"), ("event_id", "string"),
    ("attempt_id", "string"), ("feedback_id", "string"), ("insight_id", "string"),
    ("validation_id", "string"), ("is_correct", "boolean"), ("score", "double"),
    ("hints_used", "int"), ("attempt_duration_seconds", "int"), ("attempt_number", "int"),
    ("confidence_score", "int"), ("perceived_understanding_score", "int"),
    ("difficulty_score", "int"), ("still_confused", "boolean"),
    ("extraction_confidence", "double"), ("semantic_match_score", "double"),
    ("reliability_score", "double"), ("contradiction_flag", "boolean"),
]
#: What the ids of evidence are made of, besides the ledger's own columns.
ID_SOURCES = [("_question_id", "string"), ("_reference_id", "string"), ("_topic_id", "string")]


def attempt_subtopics(attempts: DataFrame, questions: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Attempts with the subtopic node of their question's normalized path."""
    q = questions.select("question_id", "question_version",
                         hash_key(F.lit("subtopic"), norm("domain"), norm("topic"),
                                  norm("subtopic")).alias("taxonomy_id"),
                         ((norm("domain") != "") & (norm("topic") != "")
                          & (norm("subtopic") != "")).alias("_full"))
    q = q.filter("_full").drop("_full")
    subs = taxonomy.filter(F.col("taxonomy_level") == "subtopic").select("taxonomy_id")
    known = q.join(broadcast_if_small(subs), on="taxonomy_id", how="left_semi")
    return attempts.join(broadcast_if_small(known), on=["question_id", "question_version"], how="inner")


def practice_bridge(mapped_attempts: DataFrame) -> DataFrame:
    return (mapped_attempts.filter(F.col("practice_id").isNotNull())
            .select("practice_id", "user_id", "session_id", "taxonomy_id").distinct())


def ledger_ids() -> dict[str, Column]:
    """The ledger's columns that follow from its others: ids are hashes, and each is its record's id too."""
    kind = F.col("evidence_type")
    return {
        "attempt_id": F.when(kind == "practice_attempt", attempt_id(question="_question_id")),
        "validation_id": F.when(kind == "validated_insight", hash_key("insight_id", "_reference_id")),
        "source_record_id": F.coalesce("attempt_id", "validation_id", "insight_id", "feedback_id"),
        "evidence_id": hash_key(kind, "source_record_id", "_topic_id", "taxonomy_id")}


def practice_evidence(mapped_attempts: DataFrame, *kept: Column) -> DataFrame:
    return mapped_attempts.select(
        *kept,
        hash_key(F.lit("practice_attempt"), "attempt_id", "taxonomy_id").alias("evidence_id"),
        "user_id", "session_id", "taxonomy_id", "event_id", "attempt_id",
        F.lit("practice_attempt").alias("evidence_type"),
        F.col("attempt_time").alias("evidence_time"), "is_correct", "score", "hints_used",
        "attempt_duration_seconds", "attempt_number",
        F.lit("practice_attempts").alias("source_table"))


def check_in_matches(topics: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Check-in topic rows with every node whose name equals the slug's name."""
    names = matchable_names(taxonomy)
    return (topics.withColumn("slug_name", slug_name("topic_id"))
            .join(broadcast_if_small(names), F.col("slug_name") == F.col("match_name"), "inner"))


def check_in_evidence(topics: DataFrame, taxonomy: DataFrame, *kept: Column) -> DataFrame:
    return check_in_matches(topics, taxonomy).select(
        hash_key(F.lit("check_in"), "feedback_id", "topic_id", "taxonomy_id").alias("evidence_id"),
        "user_id", "session_id", "taxonomy_id", "feedback_id",
        F.lit("check_in").alias("evidence_type"), F.col("feedback_time").alias("evidence_time"),
        F.col("topic_confidence_score").alias("confidence_score"),
        "perceived_understanding_score", "still_confused", *kept)


def unmatched_check_in_topics(topics: DataFrame, taxonomy: DataFrame) -> DataFrame:
    names = matchable_names(taxonomy).select("match_name").distinct()
    return (topics.withColumn("slug_name", slug_name("topic_id"))
            .join(broadcast_if_small(names), F.col("slug_name") == F.col("match_name"), "left_anti")
            .select("feedback_id", "user_id", "topic_id", "slug_name"))


def insight_evidence(insights: DataFrame, taxonomy: DataFrame) -> DataFrame:
    names = matchable_names(taxonomy)
    return (insights.withColumn("_n", norm("dynamic_concept_name"))
            .join(broadcast_if_small(names), F.col("_n") == F.col("match_name"), "inner")
            .select(hash_key(F.lit("ai_insight"), "insight_id", "taxonomy_id").alias("evidence_id"),
                    "user_id", "session_id", "taxonomy_id", "event_id", "insight_id",
                    F.lit("ai_insight").alias("evidence_type"),
                    F.col("extracted_at").alias("evidence_time"), "extraction_confidence"))


def validation_evidence(validations: DataFrame, taxonomy: DataFrame) -> DataFrame:
    names = matchable_names(taxonomy)
    return (validations.withColumn("_n", norm("dynamic_concept_name"))
            .join(broadcast_if_small(names), F.col("_n") == F.col("match_name"), "inner")
            .select(hash_key(F.lit("validated_insight"), "validation_id", "taxonomy_id")
                    .alias("evidence_id"), "user_id", "session_id", "taxonomy_id", "event_id",
                    "insight_id", "validation_id",
                    F.lit("validated_insight").alias("evidence_type"),
                    F.col("validation_time").alias("evidence_time"), "extraction_confidence",
                    "semantic_match_score", "reliability_score", "contradiction_flag", F.col("reference_id").alias("_reference_id")))


def feedback_evidence(feedback: DataFrame, bridge: DataFrame, evidence_type: str,
                      source_table: str, confidence: str, understanding: str,
                      difficulty: str, confused: str | None) -> DataFrame:
    """A practice report copied to every subtopic of that (practice, user, session)."""
    joined = feedback.join(bridge, on=["practice_id", "user_id", "session_id"], how="inner")
    return joined.select(
        hash_key(F.lit(evidence_type), "feedback_id", "taxonomy_id").alias("evidence_id"),
        "user_id", "session_id", "taxonomy_id", "feedback_id",
        F.lit(evidence_type).alias("evidence_type"), F.col("feedback_time").alias("evidence_time"),
        F.lit(source_table).alias("source_table"),
        F.col(confidence).alias("confidence_score"),
        F.col(understanding).alias("perceived_understanding_score"),
        F.col(difficulty).alias("difficulty_score"),
        (F.col(confused) if confused else F.lit(None).cast("boolean")).alias("still_confused"))


def conform(df: DataFrame, source_table: str, record_col: str) -> DataFrame:
    """Pad an evidence frame to the ledger's columns, and those that its ids are made of, with typed NULLs."""
    df = df.withColumn("source_table", F.lit(source_table)).withColumn(
        "source_record_id", F.col(record_col))
    cols = []
    for name, dtype in LEDGER_COLUMNS + ID_SOURCES:
        cols.append(F.col(name).cast(dtype) if name in df.columns
                    else F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def ledger(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def values(ledger_df: DataFrame) -> DataFrame:
    """What the scores of learners need of the ledger: no ids but those that order practice of equal time."""
    practice = F.col("evidence_type") == "practice_attempt"
    return ledger_df.select(
        "user_id", "taxonomy_id", "evidence_type", "evidence_time", F.when(practice, F.col("evidence_id")).alias("evidence_id"),
        "is_correct", "score", "confidence_score", "perceived_understanding_score", "difficulty_score", "still_confused",
        F.when(practice, F.col("event_id")).alias("_event_id"), "_question_id", F.col("attempt_number").alias("_attempt_number"))


def value_ids() -> dict[str, Column]:
    """The one id in ``values``, made as in the ledger."""
    kind = F.col("evidence_type")
    return {"evidence_id": F.when(kind == "practice_attempt", hash_key(
        kind, attempt_id("_event_id", "_question_id", "_attempt_number"), "taxonomy_id"))}


def coverage(ledger_df: DataFrame) -> DataFrame:
    return ledger_df.groupBy("user_id", "taxonomy_id", "evidence_type").agg(
        F.count(F.lit(1)).alias("evidence_count"),
        F.min("evidence_time").alias("first_evidence_time"),
        F.max("evidence_time").alias("last_evidence_time"))


def attempt_question_orphans(attempts: DataFrame, questions: DataFrame) -> DataFrame:
    exact = questions.select("question_id", "question_version")
    known_ids = questions.select("question_id").distinct().withColumn("known_question", F.lit(True))
    orphans = attempts.join(exact, on=["question_id", "question_version"], how="left_anti")
    return (orphans.join(known_ids, on="question_id", how="left")
            .select("attempt_id", "event_id", "user_id", "question_id", "question_version",
                    F.coalesce("known_question", F.lit(False)).alias("known_question")))


def content_hash_collisions(questions: DataFrame) -> DataFrame:
    """Hashes carried by two or more questions.  Ids are deduplicated map-side
    before the per-hash list is built."""
    per_id = (questions.filter(F.col("content_hash").isNotNull())
              .groupBy("content_hash", "question_id").agg(F.count(F.lit(1)).alias("_rows")))
    return (per_id.groupBy("content_hash").agg(
        F.count(F.lit(1)).alias("question_count"),
        F.sort_array(F.collect_list("question_id")).alias("question_ids"),
        F.sum("_rows").alias("version_rows"))
        .filter(F.col("question_count") >= 2)
        .select("content_hash", F.col("question_count").cast("long"), "question_ids",
                F.col("version_rows").cast("long")))


def item_analysis(questions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Success, hints, duration and discrimination of every question version, over its graded attempts.

    Discrimination correlates the score of an attempt with the learner's mean
    score on all other questions.  It is NULL if either never varies.
    """
    graded = attempts.filter(F.col("is_correct").isNotNull()).select(
        "question_id", "question_version", "user_id", "score", "hints_used", "attempt_duration_seconds")
    per_question = graded.filter(F.col("user_id").isNotNull()).groupBy("user_id", "question_id").agg(
        F.sum("score").alias("own"), F.count("*").alias("n"))
    per_learner = per_question.groupBy("user_id").agg(F.sum("own").alias("all"), F.sum("n").alias("all_n"))
    rest = per_question.join(per_learner, "user_id").filter("all_n > n").select(
        "user_id", "question_id", ((F.col("all") - F.col("own")) / (F.col("all_n") - F.col("n"))).alias("rest"))
    score = F.when(F.col("rest").isNotNull(), F.col("score"))
    varies = (F.min(score) < F.max(score)) & (F.min("rest") < F.max("rest"))
    found = graded.join(rest, ["user_id", "question_id"], "left").groupBy("question_id", "question_version").agg(
        F.count("*").alias("attempts"), F.count_distinct("user_id").alias("learners"),
        F.avg("score").alias("success_rate"), F.avg("hints_used").alias("avg_hints_used"),
        F.avg("attempt_duration_seconds").alias("avg_duration_seconds"),
        F.when(varies, F.round(F.try_divide(F.covar_pop(score, "rest"), F.stddev_pop(score) * F.stddev_pop("rest")), 6))
        .alias("discrimination"))
    none = F.lit(0).cast("long")
    return (questions.select("question_id", "question_version", "difficulty_level")
            .join(found, ["question_id", "question_version"], "left")
            .withColumn("attempts", F.coalesce("attempts", none)).withColumn("learners", F.coalesce("learners", none)))


def persistent_mistakes(attempts: DataFrame) -> DataFrame:
    """Questions that a learner got wrong at least twice, and the wrong option chosen most often.

    Attempts are folded by option first, so no learner's attempts meet in one task.
    """
    key = ["user_id", "question_id", "question_version"]
    wrong = ~F.col("is_correct")
    latest = F.max(F.struct("attempt_number", "is_correct")).alias("latest")
    options = (attempts.where("user_id is not null and is_correct is not null").groupBy(*key, "selected_option_letter").agg(
        F.count("*").alias("n"), F.count_if(wrong).alias("n_wrong"), latest,
        F.max(F.when(wrong, F.col("attempt_time"))).alias("last_wrong_time")))
    # The most frequent wrong option; the smallest of several.
    favourite = F.min(F.when(F.col("n_wrong") > 0, F.struct(
        (-F.col("n_wrong")).alias("less"), F.col("selected_option_letter").alias("option")))).alias("favourite")
    return (options.groupBy(*key).agg(
        F.sum("n").alias("attempts"), F.sum("n_wrong").alias("wrong_attempts"), favourite,
        F.max("last_wrong_time").alias("last_wrong_time"), F.max("latest").alias("latest"))
        .where("wrong_attempts >= 2").select(
            *key, "attempts", "wrong_attempts", F.col("favourite.option").alias("favourite_wrong_option"),
            (-F.col("favourite.less")).alias("favourite_count"), "last_wrong_time",
            F.col("latest.is_correct").alias("overcome")))
