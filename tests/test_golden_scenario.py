"""Two music students end to end, against scores worked out by hand from the rules.

All learners, questions, books and answers here are made up for the test.
"""

import datetime as dt
import json

import pytest

from tutorlake import jobs
from tutorlake.schemas import RAW_FEEDS, STREAM_RECORD

WEEK = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
QUESTIONS = {"m1": ("Harmony", "Seventh Chords", "A"), "m2": ("Harmony", "Seventh Chords", "C"),
             "m3": ("Rhythm", "Syncopation", "D"), "m4": ("Harmony", "Cadences", "B")}
BOOKS = {"b1": ("Seventh Chords Explained", "Harmony", "official", "Seventh chords stack thirds around a tritone."),
         "b2": ("On Endings", "Harmony", "approved", "Here the tritone resolves."),
         "b3": ("Syncopation Drills", "Rhythm", "external", "Accents fall off beat.")}


def moment(day, minute=0):
    return WEEK + dt.timedelta(days=day, hours=15, minutes=minute)


def event(name, user, day, minute, kind, source, **body):
    t = moment(day, minute)
    return (name, user, f"lesson-{user}", kind, t, t, source, json.dumps(body))


def report(name, user, practice, stage, day, minute, **body):
    t = moment(day, minute)
    return (name, user, f"lesson-{user}", practice, stage, t, t, json.dumps(body))


def answered(**letters):
    return [{"question_id": q, "question_version": 1, "selected_option_letter": x, "hints_used": 2,
             "attempt_duration_seconds": 45} for q, x in letters.items()]


def feeds():
    profile = json.dumps({"registration_date": "2026-08-20", "main_domain": "Music"})
    yield "learner_profiles", [(user, moment(day), moment(day), "signup", profile)
                               for user, day in (("ada", -5), ("ben", -5), ("ben", -2))]
    yield "question_bank", [(q, 1, "editor", moment(-9), moment(-9), json.dumps({
        "question_text": q, "domain": "Music", "topic": topic, "subtopic": subtopic, "correct_option_letter": right,
        "is_active": True})) for q, (topic, subtopic, right) in QUESTIONS.items()]
    yield "reference_materials", [(b, "shelf", "book", "library", b, moment(-9), moment(-9), json.dumps({
        "title": title, "domain": "Music", "topic": topic, "content_text": text, "reliability_level": level}))
        for b, (title, topic, level, text) in BOOKS.items()]
    yield "learning_events", [
        event("talk-ada", "ada", 3, 0, "ai_learning_interaction", "chat", detected_concepts=["Seventh Chords", "Tritone"]),
        event("quiz-ada", "ada", 3, 20, "practice_submitted", "practice_app", practice_id="qa",
              answers=answered(m1="A", m2="B", m4="B")),
        event("talk-ben", "ben", 4, 0, "ai_learning_interaction", "chat", detected_concepts=["Off Beat", "Polyrhythm"]),
        event("quiz-ben", "ben", 4, 20, "practice_submitted", "practice_app", practice_id="qb", answers=answered(m3="A"))]
    yield "learning_feedback", [
        report("r1", "ada", "qa", "before_practice", 3, 10, confidence_before_score=8,
               perceived_understanding_before_score=6, expected_difficulty_score=4),
        report("r2", "ada", "qa", "after_practice", 3, 30, confidence_after_score=6,
               perceived_understanding_after_score=5, perceived_difficulty_score=6, still_confused=False),
        report("r3", "ben", "qb", "before_practice", 4, 10, confidence_before_score=5,
               perceived_understanding_before_score=4, expected_difficulty_score=7),
        report("r4", "ben", "qb", "after_practice", 4, 30, confidence_after_score=3,
               perceived_understanding_after_score=3, perceived_difficulty_score=8, still_confused=True),
        report("r5", "ada", None, "general_check_in", 6, 0, overall_confidence_score=6, topics_feedback=[
            {"topic_id": "topic_syncopation", "perceived_understanding_score": 8, "confidence_score": 8,
             "still_confused": False}])]


@pytest.fixture(scope="module")
def school(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("school")
    for name, rows in feeds():
        spark.createDataFrame(rows, RAW_FEEDS[name]).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([], STREAM_RECORD).write.parquet(f"{folder}/stream_messages.parquet")
    return str(folder)


def test_row_counts(spark, school):
    expected = {"silver_learner_profiles": 3, "silver_question_bank": 4, "silver_reference_materials": 3,
                "silver_learning_events": 4, "silver_practice_attempts": 4, "silver_pre_practice_feedback": 2,
                "silver_post_practice_feedback": 2, "silver_learner_check_in": 1, "silver_check_in_topics": 1,
                "silver_ai_extracted_insights": 4, "dim_learner_scd2": 3, "dim_topic": 9,
                "fact_learning_interaction": 4, "fact_practice_attempt": 4, "fact_learning_session": 2,
                "fact_learning_feedback": 5, "fact_insight_validation": 4, "learner_concept_state": 7}
    assert {name: getattr(jobs, name)(spark, school).count() for name in expected} == expected


def test_concepts_are_held_against_the_books(spark, school):
    got = {r.dynamic_concept_name: (r.reference_id, r.semantic_match_score, r.reliability_score, r.validation_status)
           for r in jobs.validate_ai_insights(spark, school).collect()}
    assert got == {"Seventh Chords": ("b1", 0.7, 0.79, "validated"), "Tritone": ("b1", 0.2, 0.44, "no_reference"),
                   "Off Beat": ("b3", 0.2, 0.32, "no_reference"), "Polyrhythm": ("b1", 0.0, 0.3, "no_reference")}


def test_new_concepts_join_the_tree(spark, school):
    nodes = {r.taxonomy_id: r for r in jobs.content_taxonomy(spark, school).collect()}
    grown = {r.concept_name: (r.validation_status, nodes[r.parent_taxonomy_id].subtopic)
             for r in nodes.values() if r.taxonomy_level == "concept"}
    assert grown == {"Tritone": ("pending", "Seventh Chords"), "Off Beat": ("pending", "Syncopation"),
                     "Polyrhythm": ("pending", "Seventh Chords")}
    ledger = jobs.concept_evidence_ledger(spark, school).groupBy("evidence_type").count()
    assert dict(map(tuple, ledger.collect())) == {"practice_attempt": 4, "ai_insight": 4, "validated_insight": 4,
                                                  "pre_feedback": 3, "post_feedback": 3, "check_in": 1}


def test_scores_per_learner_and_concept(spark, school):
    names = jobs.dim_topic(spark, school).select("topic_key", "topic_name")
    state = jobs.learner_concept_state(spark, school).join(names, "topic_key").where("mastery_score is not null")
    assert {(r.user_id, r.topic_name): (r.mastery_score, r.difficulty_score, r.struggle_risk_score)
            for r in state.collect()} == {
        ("ada", "Seventh Chords"): (0.555, 0.4, 0.418), ("ada", "Cadences"): (0.805, 0.15, 0.168),
        ("ada", "Syncopation"): (0.8, 0.0, 0.08), ("ben", "Syncopation"): (0.185, 0.925, 0.881)}


def test_dashboard(spark, school):
    gaps = {r.concept: (r.illusion_gap_score, r.gap_level) for r in jobs.confidence_gaps(spark, school).collect()}
    assert gaps == {"Syncopation": (0.5, "High"), "Seventh Chords": (0.3, "High"), "Cadences": (-0.2, "Low")}
    weakest = [(r.concept, round(r.avg_mastery_score, 6)) for r in jobs.weakest_concepts(spark, school).collect()]
    assert weakest == [("Syncopation", 0.4925), ("Seventh Chords", 0.555), ("Cadences", 0.805)]
    kpi = jobs.dashboard_kpis(spark, school).first()
    assert (kpi.total_learners, kpi.total_events, kpi.total_attempts, kpi.weak_concepts, kpi.learners_at_risk,
            round(kpi.avg_mastery_score, 6)) == (2, 4, 4, 2, 2, 0.58625)
    trend = {r.date.day: r.avg_practice_score for r in jobs.progress_trend(spark, school).collect()
             if r.avg_practice_score is not None}
    assert trend == {4: pytest.approx(2 / 3), 5: 0.0}


def test_model(spark, school):
    # Ada asked about seventh chords before the quiz; only that tells the two topics apart beforehand.
    risk = sorted((r.learner, r.struggle_probability, r.risk_level) for r in jobs.learner_risk(spark, school).collect())
    assert risk == [("Learner 1", 0.0, "Low"), ("Learner 1", 1.0, "High"), ("Learner 3", 1.0, "High")]
    accuracy = jobs.struggle_training_accuracy(spark, school).first()
    assert (accuracy.training_rows, accuracy.training_accuracy) == (3, 1.0)
