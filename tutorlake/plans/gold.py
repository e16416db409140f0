"""Gold: versioned and stable-keyed dimensions, and the facts keyed to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorlake.functions.columns import epoch_seconds, hash_key, norm, slug_name
from tutorlake.operators.dedup import first_per_key
from tutorlake.operators.keys import dense_index, next_in_group, stable_keys
from tutorlake.operators.sizing import broadcast_if_small, stored_keys
from tutorlake.plans.silver import attempt_id
from tutorlake.plans.taxonomy import node_name, node_normalized_name

# -- dimensions -------------------------------------------------------------


def learner_versions(profiles: DataFrame) -> DataFrame:
    """SCD2 columns over all versions: valid_from, valid_to (next version), is_current."""
    return (next_in_group(profiles, ["user_id"], "profile_updated_at", "valid_to")
            .withColumn("valid_from", F.col("profile_updated_at"))
            .withColumn("is_current", F.col("valid_to").isNull())
            .withColumn("is_active", F.lit(True)))


DIM_LEARNER_COLUMNS = ["user_key", "user_id", "registration_date", "preferred_language",
                       "background_level", "learning_goal", "main_domain", "profile_updated_at",
                       "is_active", "valid_from", "valid_to", "is_current"]


def dim_learner(profiles: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row and key per profile version; known versions keep their keys."""
    versions = learner_versions(profiles)
    natural = ["user_id", "profile_updated_at"]
    if existing is None:
        keyed = dense_index(versions, natural, "user_key")
    else:
        keyed = stable_keys(versions, existing, natural, "user_key")
    return keyed.select(*DIM_LEARNER_COLUMNS)


def dim_topic(taxonomy: DataFrame) -> DataFrame:
    nodes = taxonomy.filter(F.col("is_active") & F.col("validation_status").isin("approved", "pending"))
    keyed = dense_index(nodes.select(
        "taxonomy_id", "taxonomy_level", "parent_taxonomy_id", "domain", "first_detected_at",
        "validation_status", "is_active", node_name().alias("topic_name"),
        node_normalized_name().alias("normalized_topic_name")), ["taxonomy_id"], "topic_key")
    parents = keyed.select(F.col("taxonomy_id").alias("parent_taxonomy_id"),
                           F.col("topic_key").alias("parent_topic_key"))
    return keyed.join(parents, on="parent_taxonomy_id", how="left").select(
        "topic_key", "taxonomy_id",
        F.concat(F.col("taxonomy_level"), F.lit("_"),
                 F.regexp_replace("normalized_topic_name", " ", "_")).alias("topic_id"),
        "topic_name", "normalized_topic_name", "domain", "parent_topic_key", "taxonomy_level",
        "first_detected_at", "validation_status", "is_active")


def dim_reference_source(references: DataFrame) -> DataFrame:
    active = references.filter(F.col("is_active")).select(
        "reference_id", "source_name", "source_type", "file_name", "reliability_level",
        "domain", "is_active")
    return dense_index(active, ["reference_id"], "reference_key").select(
        "reference_key", "reference_id", "source_name", "source_type", "file_name",
        "reliability_level", "domain", "is_active")


# Six literal content types with their skill flags.
CONTENT_TYPES = [
    ("verbal", True, False, False, False, False),
    ("visual", False, True, False, False, False),
    ("quantitative", False, False, True, False, False),
    ("logical", False, False, False, True, False),
    ("memory_based", False, False, False, False, True),
    ("mixed", True, True, True, True, True),
]


def dim_content_type(spark) -> DataFrame:
    rows = [(i + 1, name, *flags) for i, (name, *flags) in enumerate(CONTENT_TYPES)]
    return spark.createDataFrame(rows, "content_type_key int, content_type_id string, "
                                 "is_verbal boolean, is_visual boolean, is_quantitative boolean, "
                                 "is_logical boolean, is_memory_based boolean")


def current_learners(dim: DataFrame) -> DataFrame:
    return broadcast_if_small(dim.filter(F.col("is_current")).select("user_id", "user_key"))


# -- facts ------------------------------------------------------------------


def interaction_ids() -> dict[str, Column]:
    """Columns of the interaction fact that follow from its others."""
    return {"interaction_key": hash_key("event_id", "_user_id", "session_id")}


def attempt_ids() -> dict[str, Column]:
    return {"attempt_id": attempt_id(), "attempt_key": hash_key("attempt_id", "event_id", "question_id")}


def validation_ids() -> dict[str, Column]:
    reference = F.col("_reference_id")
    return {"validation_id": hash_key("insight_id", reference), "extracted_at": F.col("validation_time"),
            "validation_key": hash_key("validation_id", "insight_id", reference)}


def fact_interaction(events: DataFrame, dim: DataFrame) -> DataFrame:
    return events.join(current_learners(dim), on="user_id", how="inner").select(
        hash_key("event_id", "user_id", "session_id").alias("interaction_key"), "event_id",
        "user_key", "session_id", "event_time", "event_date", "event_hour", "event_type",
        "source_system", (F.col("event_type") == "practice_submitted").alias("is_practice_event"), F.col("user_id").alias("_user_id"))


def fact_attempt(mapped_or_all_attempts: DataFrame, attempt_nodes: DataFrame, dim: DataFrame,
                 topics: DataFrame) -> DataFrame:
    """Attempts with the current learner key and their subtopic's topic key.

    All attempts at a question version share its subtopic, so subtopics are joined by question.
    """
    question = ["question_id", "question_version"]
    node, few = stored_keys(attempt_nodes.select(*question, "taxonomy_id").dropDuplicates(question))
    keys = topics.select("taxonomy_id", "topic_key")
    df = (mapped_or_all_attempts.join(current_learners(dim), on="user_id", how="inner")
          .join(F.broadcast(node) if few else node, on=question, how="left")
          .join(broadcast_if_small(keys), on="taxonomy_id", how="left"))
    return df.select(
        hash_key("attempt_id", "event_id", "question_id").alias("attempt_key"), "attempt_id",
        "event_id", "user_key", "session_id", "topic_key", "practice_id", "question_id",
        "question_version", "attempt_time", "selected_option_letter", "is_correct", "score",
        "hints_used", "attempt_duration_seconds", "attempt_number")


def fact_session(interactions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per (session, learner): span, events, earliest source, attempts, hints, score.

    Both sides aggregate map-side before their one join on the session key.
    """
    events = interactions.groupBy("session_id", "user_key").agg(
        F.min("event_time").alias("session_start_time"),
        F.max("event_time").alias("session_end_time"),
        F.count(F.lit(1)).alias("total_events"),
        F.min(F.struct(F.col("event_time").isNull().alias("a"), F.col("event_time").alias("b"),
                       F.col("event_id").alias("c"), F.col("source_system").alias("s")))
        .getField("s").alias("main_source_system"))
    tries = attempts.groupBy("session_id", "user_key").agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.sum("hints_used").alias("total_hints_used"),
        F.avg("score").alias("average_practice_score"))
    joined = events.join(tries, on=[events["session_id"].eqNullSafe(tries["session_id"]),
                                    events["user_key"] == tries["user_key"]], how="left")
    minutes = F.round((epoch_seconds(events["session_end_time"])
                       - epoch_seconds(events["session_start_time"])) / 60.0)
    total_attempts = F.coalesce(tries["total_attempts"], F.lit(0)).cast("int")
    return joined.select(
        events["session_id"], events["user_key"], "session_start_time", "session_end_time",
        minutes.cast("int").alias("session_duration_minutes"), "main_source_system",
        F.col("total_events").cast("int").alias("total_events"),
        total_attempts.alias("total_attempts"),
        F.coalesce(tries["total_hints_used"], F.lit(0)).cast("int").alias("total_hints_used"),
        "average_practice_score",
        F.when(total_attempts > 0, "completed").otherwise("interrupted").alias("session_status"))


FEEDBACK_FACT_COLUMNS = [
    "feedback_key", "user_key", "session_id", "topic_key", "practice_id", "feedback_stage",
    "feedback_time", "ingestion_time", "delay_minutes", "confidence_score",
    "perceived_understanding_score", "perceived_difficulty_score", "motivation_score",
    "stress_score", "still_confused"]


def fact_feedback(pre: DataFrame, post: DataFrame, check_in: DataFrame, topics_rows: DataFrame,
                  dim: DataFrame, topics: DataFrame) -> DataFrame:
    learners = current_learners(dim)
    null_int = F.lit(None).cast("int")
    before = pre.select(
        F.lit("before_practice").alias("feedback_stage"), "feedback_id", "user_id", "session_id",
        F.lit(None).cast("int").alias("topic_key"), "practice_id", "feedback_time",
        "ingestion_time", "delay_minutes", F.col("confidence_before_score").alias("confidence_score"),
        F.col("perceived_understanding_before_score").alias("perceived_understanding_score"),
        F.col("expected_difficulty_score").alias("perceived_difficulty_score"),
        null_int.alias("motivation_score"), null_int.alias("stress_score"),
        F.lit(None).cast("boolean").alias("still_confused"), F.lit(None).cast("string").alias("topic_id"))
    after = post.select(
        F.lit("after_practice").alias("feedback_stage"), "feedback_id", "user_id", "session_id",
        F.lit(None).cast("int").alias("topic_key"), "practice_id", "feedback_time",
        "ingestion_time", "delay_minutes", F.col("confidence_after_score").alias("confidence_score"),
        F.col("perceived_understanding_after_score").alias("perceived_understanding_score"),
        "perceived_difficulty_score", null_int.alias("motivation_score"),
        null_int.alias("stress_score"), "still_confused", F.lit(None).cast("string").alias("topic_id"))
    names = (topics.filter(F.col("taxonomy_level").isin("topic", "subtopic", "concept"))
             .groupBy(F.col("normalized_topic_name").alias("_slug"))
             .agg(F.min("topic_key").alias("topic_key")))
    parent = check_in.select("feedback_id", "ingestion_time", "delay_minutes",
                             F.col("overall_motivation_score").alias("motivation_score"),
                             F.col("overall_stress_score").alias("stress_score"))
    per_topic = (topics_rows.join(parent, on="feedback_id", how="inner")
                 .withColumn("_slug", slug_name("topic_id"))
                 .join(broadcast_if_small(names), on="_slug", how="left"))
    checkins = per_topic.select(
        F.lit("general_check_in").alias("feedback_stage"), "feedback_id", "user_id", "session_id",
        "topic_key", F.lit(None).cast("string").alias("practice_id"), "feedback_time",
        "ingestion_time", "delay_minutes", F.col("topic_confidence_score").alias("confidence_score"),
        "perceived_understanding_score", null_int.alias("perceived_difficulty_score"),
        "motivation_score", "stress_score", "still_confused", "topic_id")
    rows = reduce(DataFrame.unionByName, [before, after, checkins])
    return (rows.join(learners, on="user_id", how="inner")
            .withColumn("feedback_key", hash_key("feedback_stage", "feedback_id", "topic_id", "user_id"))
            .select(*FEEDBACK_FACT_COLUMNS))


def fact_validation(validations: DataFrame, dim: DataFrame, topics: DataFrame,
                    references: DataFrame) -> DataFrame:
    names = topics.groupBy(F.col("normalized_topic_name").alias("_n")).agg(
        F.min("topic_key").alias("topic_key"))
    refs = references.select("reference_id", "reference_key")
    df = (validations.withColumn("extracted_at", F.col("validation_time"))
          .join(current_learners(dim), on="user_id", how="inner")
          .withColumn("_n", norm("dynamic_concept_name"))
          .join(broadcast_if_small(names), on="_n", how="left")
          .join(broadcast_if_small(refs), on="reference_id", how="left"))
    return df.select(
        hash_key("validation_id", "insight_id", "reference_id").alias("validation_key"),
        "validation_id", "insight_id", "event_id", "user_key", "session_id", "topic_key",
        "reference_key", "dynamic_concept_name", "extracted_at", "validation_time",
        "extraction_confidence", "semantic_match_score", "reliability_score",
        "contradiction_flag", "validation_status", F.lit(1).alias("match_rank"), F.col("reference_id").alias("_reference_id"))


def scd2_checks(dim: DataFrame) -> DataFrame:
    """Six integrity checks of the versioned learner dimension, one pass each side."""
    per_user = dim.groupBy("user_id").agg(F.count_if(F.col("is_current")).alias("_cur"))
    with_next = next_in_group(dim.filter(F.col("valid_from").isNotNull()), ["user_id"], "valid_from",
                              "_next_from").select("user_key", "_next_from")
    df = (dim.join(per_user, on="user_id", how="left")
          .join(with_next, on="user_key", how="left"))
    checks = df.agg(
        F.count_if(F.col("_cur") != 1).alias("one_current_per_user"),
        F.count_if(~F.col("is_current") & F.col("valid_to").isNull()).alias("history_closed"),
        F.count_if(F.col("is_current") & F.col("valid_to").isNotNull()).alias("current_open"),
        F.count_if(F.col("valid_from").isNull()).alias("valid_from_set"),
        F.count_if(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")))
        .alias("valid_to_after_from"),
        F.count_if(F.col("_next_from").isNotNull() & (F.col("valid_to").isNull()
                                                      | (F.col("valid_to") > F.col("_next_from"))))
        .alias("no_overlap"))
    names = ["one_current_per_user", "history_closed", "current_open", "valid_from_set",
             "valid_to_after_from", "no_overlap"]
    rows = checks.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("failed_rows"))
        for n in names])).alias("_c"))
    return rows.select("_c.check_name", "_c.failed_rows",
                       F.when(F.col("_c.failed_rows") == 0, "PASS").otherwise("FAIL").alias("status"))


def first_valid(df: DataFrame, keys: list[str], time_col: str, id_col: str) -> DataFrame:
    return first_per_key(df, keys, [F.col(time_col).isNull(), F.col(time_col), F.col(id_col)])
