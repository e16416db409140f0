"""Runnable jobs: each takes a session and the folder of raw feeds and
returns its result as a DataFrame (nothing is collected to the driver).

Jobs of one session and folder share their layer tables (see ``plans.lake``),
so asking for a Gold table after a Silver one does not rebuild Silver.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.operators.quality import with_verdict
from tutorlake.plans import bronze, evidence, features, gold, lateness, marts, model, reports, run_log, taxonomy
from tutorlake.plans.bronze import FEEDS
from tutorlake.plans.lake import Lake, lake_for
from tutorlake.plans.layers import layers
from tutorlake.plans.quality_suites import gold_suite, silver_suite
from tutorlake.plans.silver import tables
from tutorlake.schemas import PREDICTIONS
from tutorlake.sources.feeds import feed_path
from tutorlake.streaming import events as stream
from tutorlake.streaming import shared

DEFAULT_CUTOFF = datetime(2025, 12, 1, tzinfo=timezone.utc)


def _lake(spark: SparkSession, data_dir: str) -> Lake:
    return lake_for(spark, data_dir)


# -- Bronze landing -----------------------------------------------------------
def land_learner_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile versions merged insert-only into Bronze: first-landed row per (learner, version time)."""
    return bronze.landed(_lake(spark, data_dir), "learner_profiles")


def land_question_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question versions merged insert-only into Bronze: first-landed row per (question, version)."""
    return bronze.landed(_lake(spark, data_dir), "question_bank")


def land_reference_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference documents merged insert-only into Bronze: first-landed row per reference."""
    return bronze.landed(_lake(spark, data_dir), "reference_materials")


def land_learning_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch events merged insert-only into Bronze: NULL ids dropped, one first-landed row per event id."""
    return bronze.landed(_lake(spark, data_dir), "learning_events")


def land_learning_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-reports merged insert-only into Bronze, late or malformed ones included."""
    return bronze.landed(_lake(spark, data_dir), "learning_feedback")


# -- streaming ------------------------------------------------------------------
def _records(lake: Lake) -> DataFrame:
    return stream.stream_source(lake.spark, feed_path(lake.data_dir, "stream_messages") + "*")


def stream_land_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded drain of the event topic into the Bronze stream-event table."""
    lake = _lake(spark, data_dir)
    table = "bronze/stream_learning_events"

    def run() -> bool:
        stream.drain(_records(lake),
                     stream.land_batch(lake.store, table),
                     lake.store.path("_streams/land_events"), "land_events")
        return True
    lake.value("stream:land", run)
    return stream.landed_events(lake.store, table, lake.stream_records())


def stream_append_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed events appended per micro-batch, deduplicated within each batch only."""
    lake = _lake(spark, data_dir)
    table = "bronze/stream_appended_events"

    def run() -> bool:
        stream.drain(_records(lake),
                     stream.append_batch(lake.store, table),
                     lake.store.path("_streams/append_events"), "append_events")
        return True
    lake.value("stream:append", run)
    schema = stream.bronze_events(stream.first_copies(lake.stream_records()), F.current_timestamp()).select(
        *stream.BRONZE_EVENT_COLUMNS, F.lit(0).cast("long").alias("batch_id")).schema
    return stream.appended(lake.store, table, schema)


def stream_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed events split by the 48-hour rule: accepted ones to Bronze, the rest to a late table.

    Accepted events also merge into the event table that all sources share.
    """
    lake = _lake(spark, data_dir)
    accepted, late = "bronze/stream_split_events", "bronze/stream_late_events"
    split = stream.split_batch(lake.store, accepted, late)

    def sink(batch: DataFrame, batch_id: int) -> None:
        split(batch, batch_id)
        on_time = stream.late_split(stream.first_copies(batch)).where(F.col("lateness_status") == lateness.ACCEPTED)
        shared.merge(lake.store, shared.chosen_messages(batch).join(on_time.select("event_id"), "event_id", "left_semi"))

    def run() -> bool:
        stream.drain(_records(lake),
                     sink,
                     lake.store.path("_streams/late_split"), "late_split")
        return True
    lake.value("stream:split", run)
    return stream.split_events(lake.store, [accepted, late], lake.stream_records())


def stream_transport_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stream record's key, topic, partition, offset and time, with its event id and copy number."""
    return stream.lineage(_lake(spark, data_dir).stream_records())


# -- Bronze quality and reports -------------------------------------------------
def _rule_result_columns(df: DataFrame) -> DataFrame:
    return df.select("rule_name", "severity", "total_rows", "failed_rows", "status")


def bronze_event_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen Bronze rules of the landed event table, with failing-row counts; the results are logged."""
    return _rule_result_columns(run_log.results(_lake(spark, data_dir), "learning_events"))


def bronze_feedback_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty Bronze rules of the landed feedback table, with failing-row counts; the results are logged."""
    return _rule_result_columns(run_log.results(_lake(spark, data_dir), "learning_feedback"))


def bronze_quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events copied to quarantine once per failed rule (insert-only, source untouched)."""
    return bronze.quarantined(_lake(spark, data_dir), "learning_events").select(
        "quarantine_id", "detected_at", "record_id", "failed_rule", "severity", "failure_reason",
        "raw_record", "raw_payload", "quarantine_status")


def quarantine_excluded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events that fail no Bronze rule: what later layers may read."""
    return bronze.cleared(_lake(spark, data_dir), "learning_events")


def bronze_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 68 Bronze rules: one result per rule, failing rows quarantined, and the suite's verdict."""
    lake = _lake(spark, data_dir)
    return lake.table("quality/bronze_results", lambda: _bronze_suite(lake))


def _bronze_suite(lake: Lake) -> DataFrame:
    run_time = F.current_timestamp()
    parts, copies = [], []
    for feed in FEEDS:
        copies.append(bronze.quarantined(lake, feed).select(F.lit(feed).alias("table_name"), "failed_rule"))
        parts.append(run_log.results(lake, feed).withColumnRenamed("source_table", "table_name"))
    results = with_verdict(reduce(DataFrame.unionByName, parts), reduce(DataFrame.unionByName, copies))
    action = (F.when(F.col("status") == "PASS", "no_action")
              .otherwise("quarantine_audit_copy"))
    return results.select("table_name", "rule_name", "severity", "total_rows", "failed_rows",
                          "status", action.alias("action_taken"), "verdict", run_time.alias("check_time"))


def payload_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, blank and invalid JSON bodies per raw feed."""
    return bronze.payload_validity(_lake(spark, data_dir))


def duplicate_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered more than once, with copies, distinct bodies and ingestion span."""
    return bronze.duplicate_event_keys(_lake(spark, data_dir))


def bronze_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULL keys, distinct keys, exact repeats and conflicting keys per raw feed."""
    return bronze.table_profile(_lake(spark, data_dir))


def feedback_score_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each self-reported score outside 1-10, per report, field and topic position."""
    return bronze.feedback_score_violations(_lake(spark, data_dir))


def ingestion_before_business_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows ingested before their business time, with how early."""
    return bronze.ingestion_before_business_time(_lake(spark, data_dir))


# -- Silver -----------------------------------------------------------------------
def silver_learner_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, trimmed profile versions with a current-version flag."""
    return tables(_lake(spark, data_dir)).learner_profiles()


def silver_question_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed questions with normalized type, status and answer letter."""
    return tables(_lake(spark, data_dir)).question_bank()


def silver_reference_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """References with trimmed text, lower-cased reliability and a content hash."""
    return tables(_lake(spark, data_dir)).reference_materials()


def silver_learning_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """AI-interaction and practice events with normalized type, date, hour and body validity."""
    return tables(_lake(spark, data_dir)).learning_events()


def silver_practice_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer graded against its question version and numbered per learner and question."""
    return tables(_lake(spark, data_dir)).practice_attempts()


def silver_pre_practice_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time before-practice reports with their ingestion delay."""
    return tables(_lake(spark, data_dir)).pre_practice_feedback()


def silver_post_practice_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time after-practice reports with their ingestion delay."""
    return tables(_lake(spark, data_dir)).post_practice_feedback()


def silver_learner_check_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time general check-ins with overall confidence, motivation and stress."""
    return tables(_lake(spark, data_dir)).learner_check_in()


def silver_check_in_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per topic reported in an on-time check-in (first copy of a repeated topic)."""
    return tables(_lake(spark, data_dir)).check_in_topics()


def silver_ai_extracted_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pending insight per distinct concept detected in an AI interaction."""
    return tables(_lake(spark, data_dir)).ai_extracted_insights()


def validate_ai_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each insight's best reference by containment score, with match, reliability and status."""
    return layers(_lake(spark, data_dir)).validations()


# -- lateness ---------------------------------------------------------------------
def classify_feedback_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed report classified as accepted, too late or invalid against 48 hours."""
    return tables(_lake(spark, data_dir)).feedback_lateness()


def lateness_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed reports per stage and lateness status."""
    return lateness.status_counts(tables(_lake(spark, data_dir)).feedback_lateness())


def late_routing_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted reports missing from their stage table, and too-late ones present in it."""
    s = tables(_lake(spark, data_dir))
    return lateness.routing_violations(s.feedback_lateness(), {
        "before_practice": s.pre_practice_feedback(),
        "after_practice": s.post_practice_feedback(),
        "general_check_in": s.learner_check_in()})


def late_arrival_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row verdict over lateness classification and routing; it changes no data."""
    lake = _lake(spark, data_dir)
    s = tables(lake)
    return lateness.gate(bronze.landed(lake, "learning_feedback"), s.feedback_lateness(),
                         late_routing_violations(spark, data_dir))


# -- taxonomy and evidence -----------------------------------------------------------
def question_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain, topic and subtopic nodes from the question bank's normalized paths."""
    return layers(_lake(spark, data_dir)).question_taxonomy()


def classify_insight_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each concept names an existing topic, an existing subtopic, or is new."""
    return layers(_lake(spark, data_dir)).classified_concepts()


def content_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated tree plus concept nodes grown from validated insights."""
    return layers(_lake(spark, data_dir)).content_taxonomy()


def practice_subtopic_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subtopic nodes touched by each practice of a learner session."""
    return layers(_lake(spark, data_dir)).practice_bridge()


def practice_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each graded attempt as evidence on its question's subtopic node."""
    return layers(_lake(spark, data_dir)).practice_evidence()


def check_in_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each check-in topic report as evidence on every node its slug names."""
    return layers(_lake(spark, data_dir)).check_in_evidence()


def concept_evidence_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six evidence kinds in one sparse ledger keyed by node."""
    return layers(_lake(spark, data_dir)).ledger()


def evidence_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence rows per learner, node and kind, with first and last evidence time."""
    return evidence.coverage(layers(_lake(spark, data_dir)).ledger())


def taxonomy_ancestor_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node's root, depth and root-to-node path (NULL on a cycle)."""
    return taxonomy.ancestor_paths(layers(_lake(spark, data_dir)).content_taxonomy())


def taxonomy_hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes whose parent is missing or at a level that does not fit."""
    return taxonomy.hierarchy_problems(layers(_lake(spark, data_dir)).content_taxonomy())


def unmatched_check_in_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in topic reports whose slug names no node, so they give no evidence."""
    lay = layers(_lake(spark, data_dir))
    return evidence.unmatched_check_in_topics(lay.silver.check_in_topics(), lay.content_taxonomy())


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows that fail a Silver rule, copied (insert-only) for review."""
    lake = _lake(spark, data_dir)
    silver_quality_suite(spark, data_dir)
    return lake.store.read("quality/silver_quarantine")


def validation_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validations per status and matched reliability level."""
    lay = layers(_lake(spark, data_dir))
    refs = lay.silver.reference_materials().select("reference_id", "reliability_level")
    return (lay.validations().join(refs, "reference_id", "left")
            .groupBy("validation_status", "reliability_level")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.round(F.avg("semantic_match_score"), 4).alias("avg_match_score")))


def attempt_question_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded attempts whose question version is not in the question bank."""
    s = tables(_lake(spark, data_dir))
    return evidence.attempt_question_orphans(s.practice_attempts(), s.question_bank())


def question_item_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """How hard each question version proves to be, and how well it tells strong learners from weak ones."""
    s = tables(_lake(spark, data_dir))
    return evidence.item_analysis(s.question_bank(), s.practice_attempts())


def persistent_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions that a learner keeps getting wrong, with the wrong option they stick to."""
    return evidence.persistent_mistakes(tables(_lake(spark, data_dir)).practice_attempts())


def question_content_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content hashes shared by different questions, with their ids."""
    return evidence.content_hash_collisions(tables(_lake(spark, data_dir)).question_bank())


def silver_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 95 Silver rules: one result per rule, failing rows quarantined."""
    lake = _lake(spark, data_dir)
    return lake.table("quality/silver_results", lambda: silver_suite(lake))


# -- Gold ----------------------------------------------------------------------------
def dim_learner_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned learner dimension: a key per profile version, validity intervals, current flag."""
    return layers(_lake(spark, data_dir)).dim_learner()


def dim_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic dimension of active approved or pending nodes, with keys, slugs and parent keys."""
    return layers(_lake(spark, data_dir)).dim_topic()


def dim_reference_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference dimension of active references with stable keys."""
    return layers(_lake(spark, data_dir)).dim_reference_source()


def fact_learning_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept event, keyed to the learner's current dimension row."""
    return layers(_lake(spark, data_dir)).fact_interaction()


def fact_practice_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded attempts with the current learner key and their subtopic's topic key."""
    return layers(_lake(spark, data_dir)).fact_attempt()


def fact_learning_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner session: span, events, main source, attempts, hints, score, status."""
    return layers(_lake(spark, data_dir)).fact_session()


def fact_learning_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before, after and per-topic check-in reports in one fact shape."""
    return layers(_lake(spark, data_dir)).fact_feedback()


def fact_insight_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each validation with learner, topic and reference keys."""
    return layers(_lake(spark, data_dir)).fact_validation()


def stable_key_reload(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Load the learner dimension from profiles ingested before ``cutoff``, then
    reload it from all profiles, keeping every key of the first load."""
    lake = _lake(spark, data_dir)
    landed_profiles = bronze.landed(lake, "learner_profiles")
    from tutorlake.plans.silver import learner_profiles
    first_rows = landed_profiles.filter(F.col("ingestion_time") < F.lit(cutoff))
    first = lake.table("gold/dim_learner_first_load",
                       lambda: gold.dim_learner(learner_profiles(first_rows)))
    second = lake.table("gold/dim_learner_reload",
                        lambda: gold.dim_learner(learner_profiles(landed_profiles), first))
    return second.select("user_id", "profile_updated_at", "user_key", "valid_from", "valid_to",
                         "is_current")


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six integrity checks of the versioned learner dimension."""
    return gold.scd2_checks(layers(_lake(spark, data_dir)).dim_learner())


def learner_concept_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mastery, difficulty, confidence and struggle risk per learner and node."""
    return layers(_lake(spark, data_dir)).concept_state()


def concept_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each learner's concept states developed: a version per day with new evidence."""
    return layers(_lake(spark, data_dir)).concept_state_history()


def gold_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold checks over fifteen tables plus SCD2; any failure blocks."""
    lake = _lake(spark, data_dir)
    return lake.table("quality/gold_results", lambda: gold_suite(layers(lake)))


def layer_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver and Gold rules, log the results under a new run, and give each layer's verdict."""
    lake = _lake(spark, data_dir)
    columns = ["table_name", "rule_name", "severity", "total_rows", "failed_rows", "status", "verdict"]
    results = silver_quality_suite(spark, data_dir).select(F.lit("silver").alias("layer"), *columns).unionByName(
        gold_quality_suite(spark, data_dir).select(F.lit("gold").alias("layer"), *columns))

    def log() -> str:
        run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%fZ}"
        lake.store.upsert("quality/run_log", results.select(F.lit(run).alias("run_id"), "*"),
                          ["run_id", "layer", "table_name", "rule_name"])
        return run
    run = lake.value("quality:run", log)
    return lake.store.read("quality/run_log").filter(F.col("run_id") == run).groupBy("run_id", "layer", "verdict").agg(
        F.count("*").alias("rules"), F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") == "WARNING").alias("warnings"),
        F.count_if(F.col("status").isin("FAIL", "CRITICAL")).alias("failures"))


# -- marts ---------------------------------------------------------------------------
def learner_overview_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner and day: sessions, events, topics, weakness and moods."""
    return layers(_lake(spark, data_dir)).learner_overview()


def concept_weakness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner, topic and day: failure, score, hints, mistakes, difficulty, confidence, rank."""
    return layers(_lake(spark, data_dir)).concept_weakness()


def learning_progress_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner and day: mastery, practice score, attempts, successes, hints, confusion."""
    return layers(_lake(spark, data_dir)).learning_progress()


#: What the daily marts read: stored tables and the columns they must have.
MART_INPUTS = {
    "gold/fact_learning_interaction": ["user_key", "session_id", "event_date"],
    "gold/fact_practice_attempt": ["user_key", "topic_key", "attempt_time", "is_correct", "score", "hints_used"],
    "gold/fact_learning_feedback": ["user_key", "topic_key", "feedback_stage", "feedback_time", "still_confused"],
    "gold/fact_ai_insight_validation": ["user_key", "validation_time", "reliability_score"],
    "gold/fact_learner_concept_state": ["user_key", "topic_key", "valid_from", "mastery_score"],
}


def refresh_daily_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the three daily marts, and report how many rows and learners each has per day.

    Nothing is written if an input table or one of its columns is missing.
    """
    lake = _lake(spark, data_dir)
    lay = layers(lake)
    lake.prefetch(lay.fact_interaction, lay.fact_attempt, lay.fact_feedback, lay.fact_validation, lay.concept_state)
    problems = [problem for name, columns in MART_INPUTS.items()
                for df, problem in [lake.store.read_checked(name, columns)] if df is None]
    if problems:
        raise ValueError("; ".join(problems))
    return marts.mart_days({"learner_overview": lay.learner_overview(), "concept_weakness": lay.concept_weakness(),
                            "learning_progress": lay.learning_progress()})


def illusion_of_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions where confidence before practice exceeded the score achieved, per topic."""
    return layers(_lake(spark, data_dir)).illusion()


def daily_concept_weakness_from_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's practised subtopics ranked by weakness, day by day."""
    return marts.weakness_from_practice(layers(_lake(spark, data_dir)).practice_evidence())


def learner_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner and day: sessions, kept events and practised subtopics."""
    lay = layers(_lake(spark, data_dir))
    return marts.daily_activity(lay.silver.learning_events(), lay.practice_evidence())


def daily_practice_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner and day: practice score, attempts, successes, hints and confusion."""
    s = tables(_lake(spark, data_dir))
    return marts.daily_practice_progress(s.practice_attempts(), s.post_practice_feedback())


def event_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept events per normalized type, source and processing status."""
    return marts.event_status_distribution(tables(_lake(spark, data_dir)).learning_events())


def approx_daily_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: exact event count and HyperLogLog learner and session counts."""
    return marts.approx_daily_active(tables(_lake(spark, data_dir)).learning_events())


# -- features and model ----------------------------------------------------------------
def practice_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prediction anchor per learner, topic and session at its first attempt."""
    return layers(_lake(spark, data_dir)).anchors()


def trailing_practice_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Practice on the anchor's topic in the seven days before it."""
    return layers(_lake(spark, data_dir)).trailing()


def prior_session_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean confidence reported before practice earlier in the anchor's session."""
    return layers(_lake(spark, data_dir)).prior_confidence()


def past_outcomes_other_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean after-practice confidence and confusion rate from earlier, other sessions."""
    return layers(_lake(spark, data_dir)).past_outcomes()


def past_validation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean extraction confidence and reliability of earlier validations on the topic."""
    return layers(_lake(spark, data_dir)).past_validations()


def ml_difficulty_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen point-in-time difficulty features per anchor."""
    return layers(_lake(spark, data_dir)).ml_features()


def struggle_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Struggle label per anchor: mean session score on the topic at most one half."""
    return layers(_lake(spark, data_dir)).labels()


def _trained(lake: Lake) -> dict:
    """Train once per lake: guard, fit, save a new version, accumulate training rows."""
    def train() -> dict:
        lay = layers(lake)
        rows = model.training_rows(lay.labels(), lay.training_features())
        rows = lake.store.overwrite("ml/current_training_rows", rows)
        model.check_training_input(rows)
        fitted = model.pipeline().fit(rows)
        version = model.new_version()
        path = model.save_model(fitted, lake.store.path("ml/models"), version)
        history = rows.withColumn("created_at", F.current_timestamp()).withColumn(
            "updated_at", F.current_timestamp())
        lake.store.partial_upsert("ml/training_rows", history, features.ANCHOR_KEY,
                                  ["struggle_label", *features.TRAINING_FEATURES, "updated_at"])
        return {"version": version, "path": path, "rows": rows}
    value = lake.value("model", train)
    assert isinstance(value, dict)
    return value


def train_struggle_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (once per lake) and report predictions on the training anchors."""
    lake = _lake(spark, data_dir)
    trained = _trained(lake)
    from pyspark.ml import PipelineModel
    fitted = PipelineModel.load(trained["path"])
    return lake.table("ml/training_predictions", lambda: model.predict(fitted, trained["rows"]).select(
        *features.ANCHOR_KEY, "struggle_label", "prediction", "struggle_probability"))


def score_struggle_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score anchors with the saved model and upsert into the prediction history."""
    lake = _lake(spark, data_dir)
    trained = _trained(lake)
    from pyspark.ml import PipelineModel
    fitted = PipelineModel.load(trained["path"])

    def score() -> DataFrame:
        lay = layers(lake)
        feats = lay.training_features().select(
            *features.ANCHOR_KEY, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                    for c in features.TRAINING_FEATURES])
        lab = lay.labels().select(*features.ANCHOR_KEY, "struggle_label")
        rows = features.join_on_anchor(feats, lab)
        scored = model.predict(fitted, rows).select(
            *features.ANCHOR_KEY, "struggle_label", "prediction", "struggle_probability",
            F.lit(trained["version"]).alias("model_version"),
            F.current_timestamp().alias("prediction_created_at"))
        lake.store.upsert("ml/prediction_history", scored, features.ANCHOR_KEY + ["model_version"])
        return scored
    lake.value("scored", lambda: lake.store.overwrite("ml/latest_scoring", score()))
    return lake.store.read("ml/latest_scoring")


def struggle_training_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training anchors the model classifies correctly (training accuracy)."""
    return model.accuracy(train_struggle_model(spark, data_dir))


def _latest_predictions(lake: Lake) -> DataFrame:
    """From this library's own predictions and the history that came with the feeds, compared once for all reports."""
    score_struggle_predictions(lake.spark, lake.data_dir)
    lay = layers(lake)

    def newest() -> DataFrame:
        history = reports.named_predictions(lake.store.read("ml/prediction_history"), lay.dim_learner(), lay.dim_topic())
        given = feed_path(lake.data_dir, "prediction_history")
        if any("/prediction_history.parquet" in path for path in lake.files):
            history = history.unionByName(lake.spark.read.schema(PREDICTIONS).parquet(given))
        return reports.latest_predictions(history, lay.dim_learner(), lay.dim_topic())
    return lake.table("ml/latest_predictions", newest)


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored prediction per learner, topic and session."""
    return _latest_predictions(_lake(spark, data_dir))


# -- reports -------------------------------------------------------------------------------
def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row KPIs: learners, events, attempts, weak concepts, mean mastery, learners at risk."""
    lake = _lake(spark, data_dir)
    lay = layers(lake)
    return reports.kpis(lay.dim_learner(), lay.fact_interaction(), lay.fact_attempt(),
                        lay.concept_state(), _latest_predictions(lake))


def weakest_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight topics with the lowest mean current mastery."""
    lay = layers(_lake(spark, data_dir))
    return reports.weakest_concepts(lay.concept_state(), lay.dim_topic())


def progress_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: mean learner score and mastery and summed attempts, earliest thirty days."""
    return reports.progress_trend(learning_progress_daily(spark, data_dir))


def confidence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight largest confidence-versus-score gaps, labelled High, Medium or Low."""
    lay = layers(_lake(spark, data_dir))
    return reports.confidence_gaps(lay.illusion(), lay.dim_topic())


def learner_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight anchors at highest predicted risk, with level and main signal."""
    lake = _lake(spark, data_dir)
    lay = layers(lake)
    return reports.learner_risk(_latest_predictions(lake).dropna(subset=["user_key", "topic_key"]), lay.ml_features())


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass, warning and fail counts of the Bronze and Silver runs, with open quarantine rows."""
    lake = _lake(spark, data_dir)
    results = bronze_quality_suite(spark, data_dir).select(
        F.lit("bronze").alias("layer"), "status").unionByName(
        silver_quality_suite(spark, data_dir).select(F.lit("silver").alias("layer"), "status"))
    quarantine = reduce(DataFrame.unionByName, [
        bronze.quarantined(lake, feed).select("quarantine_status") for feed in FEEDS]
        + [lake.store.read("quality/silver_quarantine").select("quarantine_status")])
    return reports.quality_summary(results, quarantine)


def table_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table group, whether all tables are present and which are missing."""
    lake = _lake(spark, data_dir)
    return reports.availability(spark, lake.store)


def export_report_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dashboard dataset as a JSON folder; return what was written."""
    lake = _lake(spark, data_dir)
    datasets = {
        "kpis": dashboard_kpis(spark, data_dir),
        "weakest_concepts": weakest_concepts(spark, data_dir),
        "progress_trend": progress_trend(spark, data_dir),
        "confidence_gaps": confidence_gaps(spark, data_dir),
        "learner_risk": learner_risk(spark, data_dir),
        "quality_summary": quality_summary(spark, data_dir),
        "table_availability": table_availability(spark, data_dir),
    }
    return lake.value("export", lambda: reports.export(spark, lake.store, datasets))


def hourly_processing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages in order; stop at the first failing stage or gate."""
    stages = [
        ("bronze_quality", lambda: bronze_quality_suite(spark, data_dir)),
        ("silver_transform", lambda: _built(tables(_lake(spark, data_dir)).practice_attempts())),
        ("late_arrival_gate", lambda: late_arrival_gate(spark, data_dir).select("verdict")),
        ("silver_quality", lambda: silver_quality_suite(spark, data_dir)),
        ("gold_dimensions", lambda: _built(dim_learner_scd2(spark, data_dir), dim_topic(spark, data_dir),
                                           dim_reference_source(spark, data_dir))),
        ("gold_facts", lambda: _built(fact_learning_session(spark, data_dir),
                                      fact_learning_feedback(spark, data_dir),
                                      learner_concept_state(spark, data_dir))),
        ("gold_marts", lambda: _built(refresh_daily_marts(spark, data_dir),
                                      ml_difficulty_features(spark, data_dir),
                                      illusion_of_learning(spark, data_dir))),
        ("gold_quality", lambda: gold_quality_suite(spark, data_dir)),
        ("model", lambda: _built(score_struggle_predictions(spark, data_dir))),
    ]
    return reports.run_stages(spark, stages)


def _built(*frames: DataFrame) -> DataFrame:
    return frames[0].sparkSession.createDataFrame([("PASS",)], "verdict string")


def declare_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create every Bronze, Silver, quality and model table with its declared
    schema where it is absent.  Schemas come from the plans themselves, so they
    cannot drift from what the jobs write."""
    from tutorlake.plans import silver
    lake = _lake(spark, data_dir)
    batches = {feed: bronze.landing_batch(lake.raw(feed), feed) for feed in FEEDS}
    declared = {f"bronze/{feed}": batches[feed].schema for feed in FEEDS}
    events, feedback = batches["learning_events"], batches["learning_feedback"]
    questions = silver.question_bank(batches["question_bank"])
    declared.update({
        "silver/learner_profiles": silver.learner_profiles(batches["learner_profiles"]).schema,
        "silver/question_bank": questions.schema,
        "silver/reference_materials": silver.reference_materials(batches["reference_materials"]).schema,
        "silver/learning_events": silver.learning_events(events).schema,
        "silver/practice_attempts": silver.practice_attempts(events, questions).schema,
        "silver/pre_practice_feedback": silver.pre_practice_feedback(feedback).schema,
        "silver/post_practice_feedback": silver.post_practice_feedback(feedback).schema,
        "silver/learner_check_in": silver.learner_check_in(feedback).schema,
        "silver/learner_check_in_topics": silver.check_in_topics(feedback).schema,
        "silver/ai_extracted_insights": silver.ai_extracted_insights(events).schema,
        "quality/bronze_quarantine/learning_events": bronze.quarantine_candidates(
            lake, "learning_events", F.current_timestamp()).schema,
    })
    return reports.declare(spark, lake.store, declared)


def upsert_attempts_incremental(spark: SparkSession, data_dir: str,
                                cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Grade events ingested before ``cutoff``, then upsert a grading of all
    events on attempt_id: matches are overwritten, nothing is deleted, so ids
    re-keyed by late events linger and are marked stale."""
    from tutorlake.plans import silver
    lake = _lake(spark, data_dir)
    events = bronze.landed(lake, "learning_events")
    questions = tables(lake).question_bank()
    cols = ["attempt_id", "event_id", "user_id", "question_id", "question_version",
            "attempt_time", "is_correct", "score", "attempt_number"]

    def run() -> DataFrame:
        first = silver.practice_attempts(events.filter(F.col("ingestion_time") < F.lit(cutoff)),
                                         questions).select(*cols).withColumn("_run", F.lit(1))
        second = silver.practice_attempts(events, questions).select(*cols).withColumn("_run", F.lit(2))
        name = "silver/practice_attempts_incremental"
        lake.store.overwrite(name, first)
        return lake.store.upsert(name, second, ["attempt_id"])
    merged = lake.value("upsert_attempts", run)
    assert isinstance(merged, DataFrame)
    return merged.select(*cols, (F.col("_run") == 1).alias("stale"))
