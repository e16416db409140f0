"""Dashboard datasets, table availability, export and staged runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tutorlake.operators.dedup import distinct_count
from tutorlake.operators.sizing import broadcast_if_small
from tutorlake.schemas import PREDICTIONS
from tutorlake.sources.tables import TableStore

TOP_K, TREND_DAYS = 8, 30
ANCHOR = ["user_key", "topic_key", "session_id"]

# Table groups whose presence the availability report checks.
TABLE_GROUPS = {
    "gold": ["gold/dim_learner", "gold/dim_topic", "gold/dim_reference_source",
             "gold/fact_learning_interaction", "gold/fact_practice_attempt",
             "gold/fact_learning_session", "gold/fact_learning_feedback",
             "gold/fact_ai_insight_validation", "gold/fact_learner_concept_state",
             "gold/agg_illusion_of_learning", "gold/ml_difficulty_features"],
    "ml": ["ml/training_rows", "ml/prediction_history"],
    "quality": ["quality/bronze_results", "quality/silver_results"],
}


def named_predictions(predictions: DataFrame, dim: DataFrame, topics: DataFrame) -> DataFrame:
    """Predictions by learner and tree node instead of surrogate keys, which may change as the tree grows."""
    return (predictions.join(dim.select("user_key", "user_id").distinct(), "user_key")
            .join(topics.select("topic_key", "taxonomy_id"), "topic_key").select(*PREDICTIONS.names))


def latest_predictions(history: DataFrame, dim: DataFrame, topics: DataFrame) -> DataFrame:
    """The newest stored prediction of each learner, node and session, with today's keys.

    The newest is that with the latest creation time, then model version, then
    probability; NULLs come last.  Learners and nodes that are gone have no key.
    """
    rest = ["prediction_created_at", "model_version", "struggle_probability", "prediction", "struggle_label"]
    nodes = topics.select("taxonomy_id", "topic_key")
    # A node's short key stands for its long id while predictions are compared; only nodes that are gone keep the id.
    keyed = history.join(broadcast_if_small(nodes), "taxonomy_id", "left").withColumn(
        "gone", F.when(F.col("topic_key").isNull(), F.col("taxonomy_id")))
    key = ["user_id", "topic_key", "gone", "session_id"]
    newest = keyed.groupBy(*key).agg(F.max(F.struct(*rest)).alias("newest")).select(*key, "newest.*")
    return (newest.join(broadcast_if_small(dim.where("is_current").select("user_id", "user_key")), "user_id", "left")
            .join(broadcast_if_small(nodes), "topic_key", "left").withColumn("taxonomy_id", F.coalesce("taxonomy_id", "gone"))
            .select(*ANCHOR, "user_id", "taxonomy_id", *reversed(rest)))


def kpis(dim: DataFrame, interactions: DataFrame, attempts: DataFrame, state: DataFrame,
         latest: DataFrame) -> DataFrame:
    learners = dim.filter("is_current").agg(F.count_distinct("user_id").alias("total_learners"))
    events = distinct_count(interactions, "event_id", "total_events")
    tries = distinct_count(attempts, "attempt_id", "total_attempts")
    st = state.agg(F.count_distinct(F.when(F.col("mastery_score") < 0.6, F.col("topic_key")))
                   .alias("weak_concepts"),
                   F.avg("mastery_score").alias("avg_mastery_score"))
    risk = latest.agg(F.count_distinct(F.when(F.col("struggle_probability") >= 0.6, F.col("user_key")))
                      .alias("learners_at_risk"))
    return learners.crossJoin(events).crossJoin(tries).crossJoin(st).crossJoin(risk)


def _topic_label(name_col: str, key_col: str):
    return F.coalesce(F.col(name_col), F.concat(F.lit("Topic "), F.col(key_col).cast("string")))


def weakest_concepts(state: DataFrame, topics: DataFrame) -> DataFrame:
    per_topic = (state.filter(F.col("is_current") & F.col("mastery_score").isNotNull())
                 .groupBy("topic_key").agg(F.avg("mastery_score").alias("avg_mastery_score"),
                                           F.count_distinct("user_key").alias("learner_count")))
    named = per_topic.join(topics.select("topic_key", "topic_name"), "topic_key", "left").withColumn(
        "concept", _topic_label("topic_name", "topic_key"))
    return (named.orderBy(F.col("avg_mastery_score").asc(), F.col("concept").asc(),
                          F.col("topic_key").asc()).limit(TOP_K)
            .select("concept", "avg_mastery_score", "learner_count"))


def progress_trend(progress: DataFrame, earliest: bool = True) -> DataFrame:
    daily = progress.groupBy("date").agg(
        F.avg("avg_practice_score").alias("avg_practice_score"),
        F.avg("avg_mastery_score").alias("avg_mastery_score"),
        F.sum("total_attempts").alias("event_count"))
    first = daily.orderBy(F.col("date").asc() if earliest else F.col("date").desc()).limit(TREND_DAYS)
    return first.orderBy("date")


def _gap_level(c):
    return F.when(c >= 0.3, "High").when(c >= 0.15, "Medium").otherwise("Low")


def confidence_gaps(illusion_df: DataFrame, topics: DataFrame) -> DataFrame:
    named = illusion_df.join(topics.select("topic_key", "topic_name"), "topic_key", "left").withColumn(
        "concept", _topic_label("topic_name", "topic_key"))
    order = [F.col("illusion_gap_score").desc_nulls_last(), F.col("concept").asc(),
             F.col("user_key").asc(), F.col("session_id").asc_nulls_first()]
    top = named.orderBy(*order).limit(TOP_K)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), "concept", "confidence_before",
                      "practice_score", "confidence_after", "illusion_gap_score",
                      _gap_level(F.col("illusion_gap_score")).alias("gap_level"))


def _two_places(c: str):
    return F.format_number(F.round(F.col(c), 2), 2)


def learner_risk(latest: DataFrame, feature_rows: DataFrame) -> DataFrame:
    """The anchors at highest risk are found first, so only their features are looked up."""
    from tutorlake.plans.features import join_on_anchor
    p = F.col("struggle_probability")
    order = [p.desc_nulls_last(), F.col("learner").asc(), F.col("topic_key").asc(),
             F.col("session_id").asc_nulls_first()]
    highest = latest.withColumn("learner", F.concat(F.lit("Learner "), F.col("user_key").cast("string"))).orderBy(*order).limit(TOP_K)
    highest = highest.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    feats = join_on_anchor(feature_rows.select(*ANCHOR, "failure_rate_last_7_days", "still_confused_rate",
                                               "illusion_gap_score", "repeated_mistake_count", "hints_used_last_7_days"),
                           F.broadcast(highest.select(*ANCHOR)), "left_semi").dropDuplicates(ANCHOR)
    top = join_on_anchor(highest, F.broadcast(feats))
    signal = F.coalesce(
        F.when(F.col("failure_rate_last_7_days").isNotNull(),
               F.concat(F.lit("Failure rate "), _two_places("failure_rate_last_7_days"))),
        F.when(F.col("still_confused_rate").isNotNull(),
               F.concat(F.lit("Confusion rate "), _two_places("still_confused_rate"))),
        F.when(F.col("illusion_gap_score").isNotNull(),
               F.concat(F.lit("Confidence gap "), _two_places("illusion_gap_score"))),
        F.when(F.col("repeated_mistake_count") > 0,
               F.concat(F.lit("Repeated mistakes "), F.col("repeated_mistake_count").cast("string"))),
        F.when(F.col("hints_used_last_7_days") > 0,
               F.concat(F.lit("Hints used "), F.col("hints_used_last_7_days").cast("string"))),
        F.lit("Model probability"))
    return top.select("rank",
                      "learner", "user_key", "topic_key", "session_id",
                      F.round(p, 4).alias("struggle_probability"),
                      F.when(p >= 0.75, "High").when(p >= 0.5, "Medium").otherwise("Low")
                      .alias("risk_level"), signal.alias("main_signal"))


OPEN_STATUSES = ["OPEN", "UNRESOLVED", "ACTIVE", "PENDING"]


def quality_summary(results: DataFrame, quarantine: DataFrame) -> DataFrame:
    counts = results.agg(F.count_if(F.col("status") == "PASS").alias("passed"),
                         F.count_if(F.col("status") == "WARNING").alias("warnings"),
                         F.count_if(F.col("status").isin("FAIL", "CRITICAL")).alias("failed"))
    q = quarantine.agg(F.count_if(F.upper("quarantine_status").isin(*OPEN_STATUSES)).alias("_open"),
                       F.count(F.lit(1)).alias("_all"))
    return counts.crossJoin(q).select(
        "passed", "warnings", "failed",
        F.when(F.col("_open") > 0, F.col("_open")).otherwise(F.col("_all")).alias("open_quarantine_rows"))


def availability(spark: SparkSession, store: TableStore) -> DataFrame:
    rows = []
    for group, names in TABLE_GROUPS.items():
        missing = [n for n in names if not store.exists(n)]
        rows.append((group, "Available" if not missing else "Partial", len(names) - len(missing),
                     len(names), missing))
    return spark.createDataFrame(rows, "table_group string, status string, present int, "
                                 "expected int, missing_tables array<string>")


def export(spark: SparkSession, store: TableStore, datasets: dict[str, DataFrame]) -> DataFrame:
    """Write each dataset as a JSON folder (a distributed write, no driver file)."""
    rows = []
    for name, df in datasets.items():
        path = store.path(f"reports/{name}")
        df.coalesce(1).write.mode("overwrite").json(path)
        rows.append((name, path))
    return spark.createDataFrame(rows, "dataset string, path string")


def run_stages(spark: SparkSession, stages) -> DataFrame:
    """Run stages in order, each giving a one-row verdict; stop after a FAIL."""
    rows, stopped = [], False
    for i, (name, run) in enumerate(stages, start=1):
        if stopped:
            rows.append((i, name, "SKIPPED", None))
            continue
        try:
            verdict = run().select("verdict").first()["verdict"]
            error = None
        except Exception as exc:
            verdict, error = "FAIL", f"{type(exc).__name__}: {exc}"
        rows.append((i, name, verdict, error))
        stopped = verdict != "PASS"
    return spark.createDataFrame(rows, "stage_order int, stage string, status string, error string")


def declare(spark: SparkSession, store: TableStore, declared: dict[str, T.StructType]) -> DataFrame:
    """Create absent tables as empty snapshots or segments with their schemas."""
    rows = []
    for name, schema in declared.items():
        created = False
        if not store.exists(name):
            empty = spark.createDataFrame([], schema)
            if name.startswith("bronze/") or name.startswith("quality/bronze_quarantine"):
                store.insert_only(name, empty, [schema.fields[0].name])
            else:
                store.overwrite(name, empty)
            created = True
        rows.append((name, name.split("/")[0], len(schema.fields), created, store.path(name)))
    return spark.createDataFrame(rows, "table_name string, layer string, columns int, "
                                 "created boolean, path string")
