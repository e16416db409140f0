"""Wide rows stay where they are read: only keys are shuffled, and few matches go to all rows."""

from datetime import datetime
from types import SimpleNamespace

import pytest

from tutorlake.operators import dedup, keys
from tutorlake.plans import evidence, features, gold, marts, reports, taxonomy
from tutorlake.plans.layers import Layers
from tutorlake.sources.tables import TableStore

TIME = datetime(2025, 10, 1)


@pytest.fixture
def no_guesses(spark):
    """Spark broadcasts only what it is told to, as it would with large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def joins_by_shuffle(df) -> bool:
    return "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_repeated_and_missing_keys_are_flagged_without_moving_rows(spark, no_guesses):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), ("a", 2, "z"), (None, 1, "n"), (None, 1, "m"), ("b", None, "o")],
                                 "k string, v int, body string")
    repeated = dedup.repeated_key_flag(rows, ["k", "v"], "again")
    assert {r.body: r.again for r in repeated.collect()} == {"x": True, "y": True, "z": False, "n": True, "m": True, "o": False}
    parents = spark.createDataFrame([("a", 1), ("a", 1), (None, 1)], "k string, v int")
    missing = dedup.missing_key_flag(rows, parents, ["k", "v"], "lost")
    assert sorted((r.body, r.lost) for r in missing.collect()) == [
        ("m", True), ("n", True), ("o", True), ("x", False), ("y", False), ("z", True)]
    assert not joins_by_shuffle(repeated) and not joins_by_shuffle(missing)


def test_stored_tables_are_compressed_well(spark, tmp_path):
    TableStore(spark, str(tmp_path)).overwrite("t", spark.range(3))
    assert list(tmp_path.glob("t/*/*.zstd.parquet"))


def test_the_best_reference_of_a_concept_goes_to_its_insights(spark, no_guesses):
    insights = spark.createDataFrame([(f"i{n}", f"e{n}", "u", "s", TIME, name, 1.0) for n, name in enumerate(["Heaps", "heaps", "Tries"])],
                                     "insight_id string, event_id string, user_id string, session_id string, extracted_at timestamp, "
                                     "dynamic_concept_name string, extraction_confidence double")
    references = spark.createDataFrame([("r1", "Graphs", "Trees", "Text", "official"), ("r2", "On heaps", "Trees", "Text", "official")],
                                       "reference_id string, title string, topic string, content_text string, reliability_level string")
    found = taxonomy.validate_insights(insights, references)
    assert sorted((r.insight_id, r.reference_id, r.semantic_match_score, r.event_id) for r in found.collect()) == [
        ("i0", "r2", 0.5, "e0"), ("i1", "r2", 0.5, "e1"), ("i2", "r1", 0.0, "e2")]
    assert not joins_by_shuffle(found)


def test_attempts_get_their_topic_by_question(spark, no_guesses, tmp_path):
    stored = TableStore(spark, str(tmp_path)).overwrite
    attempts = spark.createDataFrame([(f"a{n}", "e", "u", "s", "p", q, 1, TIME, "A", True, 1.0, 0, 9, 1) for n, q in enumerate(["q1", "q1", "q2", None])],
                                     "attempt_id string, event_id string, user_id string, session_id string, practice_id string, question_id string, "
                                     "question_version int, attempt_time timestamp, selected_option_letter string, is_correct boolean, score double, "
                                     "hints_used int, attempt_duration_seconds int, attempt_number int")
    nodes = attempts.where("question_id = 'q1'").selectExpr("*", "'node' as taxonomy_id")
    learners = stored("learners", spark.createDataFrame([("u", 7, True)], "user_id string, user_key int, is_current boolean"))
    topics = stored("topics", spark.createDataFrame([("node", 3)], "taxonomy_id string, topic_key int"))
    facts = gold.fact_attempt(attempts, nodes, learners, topics)
    assert sorted((r.attempt_id, r.user_key, r.topic_key) for r in facts.collect()) == [("a0", 7, 3), ("a1", 7, 3), ("a2", 7, None), ("a3", 7, None)]
    assert not joins_by_shuffle(facts)


def test_evidence_is_shuffled_by_short_keys(spark, tmp_path):
    stored = TableStore(spark, str(tmp_path)).overwrite
    learners = stored("learners", spark.createDataFrame([("u", 7, True)], "user_id string, user_key int, is_current boolean"))
    topics = stored("topics", spark.createDataFrame([("node", 3)], "taxonomy_id string, topic_key int"))
    rows = spark.createDataFrame([("e1", "u", "node", TIME, True, 1.0), ("e2", "u", "node", TIME, False, 0.0), ("e3", "x", "node", TIME, True, 1.0)],
                                 "evidence_id string, user_id string, taxonomy_id string, evidence_time timestamp, is_correct boolean, score double")
    ledger = evidence.conform(rows.selectExpr("*", "'practice_attempt' as evidence_type"), "practice_attempts", "evidence_id")
    for states in (marts.concept_state(ledger, learners, topics), marts.concept_state_history(ledger, learners, topics)):
        assert [(r.user_key, r.topic_key, r.mastery_score, r.evidence_count) for r in states.collect()] == [(7, 3, 0.5, 2)]
        plan = states._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(user_key" in plan and "hashpartitioning(user_id" not in plan


def test_scores_need_no_ids_but_those_of_practice(spark, tmp_path):
    stored = TableStore(spark, str(tmp_path)).overwrite
    learners = stored("learners", spark.createDataFrame([("u", 7, True)], "user_id string, user_key int, is_current boolean"))
    topics = stored("topics", spark.createDataFrame([("node", 3)], "taxonomy_id string, topic_key int"))
    rows = spark.createDataFrame([("e1", "practice_attempt", 0.0, None), ("e2", "practice_attempt", 1.0, None), ("e3", "pre_feedback", None, 8)],
                                 "evidence_id string, evidence_type string, score double, confidence_score int").selectExpr(
        "*", "'u' as user_id", "'node' as taxonomy_id", "timestamp'2025-10-01' as evidence_time", "score = 1 as is_correct")
    ledger = evidence.conform(rows, "any", "evidence_id")
    values = evidence.values(ledger)
    assert {r.evidence_id for r in values.collect()} == {"e1", "e2", None}
    assert not {"source_record_id", "attempt_id", "insight_id", "validation_id", "event_id"} & set(values.columns)
    for states in (marts.concept_state, marts.concept_state_history):
        assert states(values, learners, topics).collect() == states(ledger, learners, topics).collect()


def test_anchors_are_told_apart_by_their_own_key(spark):
    attempts = spark.createDataFrame([(1, 2, s, datetime(2025, 10, d), d % 2 == 0, d % 2.0, 0, 9) for s, d in (("a", 1), ("b", 2), (None, 3), (None, 3))],
                                     "user_key int, topic_key int, session_id string, attempt_time timestamp, is_correct boolean, score double, "
                                     "hints_used int, attempt_duration_seconds int")
    found = features.trailing_practice(features.anchors(attempts), attempts)
    assert {r.session_id: r.avg_score_last_7_days for r in found.collect()} == {"a": None, "b": 1.0, None: 0.5}
    assert "sha2" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_only_groups_cut_by_a_partition_are_compared(spark):
    rows = spark.range(400).selectExpr("case when id % 2 = 0 then 'hot' when id % 7 = 0 then null else cast(id as string) end as g", "id")
    numbered = keys.dense_index(rows, ["id"], "n", partitions=8, group_cols=["g"])
    places: dict = {}
    for r in sorted(numbered.collect(), key=lambda r: r.id):
        places[r.g] = places.get(r.g, 0) + 1
        assert r.n == places[r.g]
    cut = keys._cut(keys._ranged(rows, ["g", "id"], 8), ["g"])
    assert cut.select("g").distinct().count() <= 8


def layers_over(**silver) -> tuple[Layers, list[str]]:
    """Layers over given Silver tables, and the names of the tables that they store."""
    stored: list[str] = []
    lay = object.__new__(Layers)
    lay.silver = SimpleNamespace(**{name: lambda df=df: df for name, df in silver.items()})
    lay.lake = SimpleNamespace(table=lambda name, build: (stored.append(name), build())[1])
    return lay, stored


def question_bank(spark):
    return spark.sql("select 'q' as question_id, 1 as question_version, 'D' as domain, 'T' as topic, 'Heaps' as subtopic, "
                     "timestamp'2025-10-01' as created_at, true as is_active")


def test_attempts_are_not_stored_again_with_their_subtopic(spark):
    attempts = spark.sql("select 'a' as attempt_id, 'q' as question_id, 1 as question_version")
    lay, stored = layers_over(practice_attempts=attempts, question_bank=question_bank(spark))
    assert lay.attempt_nodes().count() == 1 and stored == ["silver/question_taxonomy"]


def test_insights_are_not_stored_again_with_their_class(spark):
    insights = spark.sql("select 'i' as insight_id, ' heaps' as dynamic_concept_name")
    lay, stored = layers_over(ai_extracted_insights=insights, question_bank=question_bank(spark))
    assert [r.action for r in lay.classified_concepts().collect()] == ["use_existing_subtopic"]
    assert stored == ["silver/question_taxonomy"]


def test_only_features_of_the_highest_risks_are_looked_up(spark, no_guesses):
    latest = spark.createDataFrame([(n, 1, None if n == 9 else "s", n / 10) for n in range(10)],
                                   "user_key int, topic_key int, session_id string, struggle_probability double")
    rows = latest.selectExpr("user_key", "topic_key", "session_id", "user_key / 10D as failure_rate_last_7_days", "0D as still_confused_rate",
                             "0D as illusion_gap_score", "0 as repeated_mistake_count", "0L as hints_used_last_7_days")
    found = reports.learner_risk(latest, rows)
    assert [(r.user_key, r.main_signal) for r in found.orderBy("rank").collect()] == [(n, f"Failure rate 0.{n}0") for n in range(9, 1, -1)]
    assert not joins_by_shuffle(found)


def test_days_of_learners_are_counted_without_copying_rows(spark):
    events = spark.sql("select 1 as user_key, date'2025-10-01' as event_date, s as session_id from values ('a'), ('a'), ('b'), (null) as t(s)")
    attempts = spark.sql("select 1 as user_key, timestamp'2025-10-01' as attempt_time, k as topic_key from values (2), (2), (3), (null) as t(k)")
    none = "from range(0)"
    states = spark.sql("select 1 as user_key, timestamp'2025-10-01' as valid_from, 0.5 as mastery_score, 0.5 as struggle_risk_score, "
                       f"1 as repeated_mistake_count {none}")
    validations = spark.sql(f"select 1 as user_key, timestamp'2025-10-01' as validation_time, 0.5 as reliability_score {none}")
    reports = spark.sql("select 1 as user_key, '' as feedback_stage, timestamp'2025-10-01' as feedback_time, 1 as motivation_score, "
                        f"1 as stress_score, 1 as perceived_understanding_score {none}")
    days = marts.learner_overview(events, attempts, states, validations, reports)
    assert [(r.total_learning_events, r.total_sessions, r.topics_practiced) for r in days.collect()] == [(4, 2, 2)]
    assert "Expand" not in days._jdf.queryExecution().optimizedPlan().toString()


def test_only_versions_with_new_mistakes_are_summed(spark):
    anchors = spark.sql("select 1 as user_key, 2 as topic_key, 's' as session_id, timestamp'2025-10-09' as anchor_time")
    history = spark.sql("select 1 as user_key, 2 as topic_key, make_timestamp(2025, 10, d, 0, 0, 0) as valid_from, n as new_repeated_mistakes "
                        "from values (1, 0), (2, 1), (3, 0), (4, 2), (9, 5) as t(d, n)")
    found = features.state_as_of(anchors, history)
    assert [r.repeated_mistake_count for r in found.collect()] == [3]


def test_insights_and_their_validations_are_not_stored(spark):
    at = "timestamp'2025-10-01'"
    insights = spark.sql(f"select 'i' as insight_id, 'e' as event_id, 'u' as user_id, 's' as session_id, {at} as extracted_at, "
                         "'heaps' as dynamic_concept_name, 1.0D as extraction_confidence")
    references = spark.sql("select 'r' as reference_id, 'On heaps' as title, 'Trees' as topic, 'Text' as content_text, 'official' as reliability_level")
    lay, stored = layers_over(ai_extracted_insights=insights, reference_materials=references)
    assert [r.reference_id for r in lay.validations().collect()] == ["r"] and stored == ["silver/_best_references"]


def test_predictions_are_compared_by_short_keys(spark, tmp_path):
    stored = TableStore(spark, str(tmp_path)).overwrite
    learners = stored("learners", spark.createDataFrame([("u", 7, True)], "user_id string, user_key int, is_current boolean"))
    topics = stored("topics", spark.createDataFrame([("node", 3)], "taxonomy_id string, topic_key int"))
    history = spark.sql("select u as user_id, n as taxonomy_id, 's' as session_id, make_timestamp(2025, 10, d, 0, 0, 0) as prediction_created_at, "
                        "'m' as model_version, d / 10D as struggle_probability, 0D as prediction, 0D as struggle_label from values "
                        "('u', 'node', 1), ('u', 'node', 2), ('u', 'gone', 3), ('u', 'lost', 4), ('x', 'node', 5), ('u', null, 6) as t(u, n, d)")
    latest = reports.latest_predictions(history, learners, topics)
    assert sorted(((r.user_key, r.topic_key, r.taxonomy_id, r.struggle_probability) for r in latest.collect()), key=str) == sorted([
        (7, 3, "node", 0.2), (7, None, "gone", 0.3), (7, None, "lost", 0.4), (None, 3, "node", 0.5), (7, None, None, 0.6)], key=str)
    assert "hashpartitioning(user_id" in (plan := latest._jdf.queryExecution().executedPlan().toString()) and ", taxonomy_id" not in "".join(
        line for line in plan.splitlines() if "hashpartitioning" in line)


def test_numbered_rows_stay_with_their_neighbours(spark):
    rows = spark.range(400).selectExpr("id div 100 as g", "id % 50 as h", "id")
    numbered = keys.dense_index(rows, ["id"], "n", partitions=4, group_cols=["g", "h"])
    assert "REPARTITION_BY_COL" in numbered._jdf.queryExecution().executedPlan().toString()
    assert {r.n for r in numbered.collect()} == {1, 2}
