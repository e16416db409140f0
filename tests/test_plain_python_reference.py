"""Silver tables and Bronze rule counts re-derived in plain Python from the
landed rows of the dirty sample, row by row."""

import datetime as dt
import hashlib
import json
import re

import pytest

from tests.test_payload_validity import python_valid
from tutorlake import jobs

ASCII_SPACE = re.compile(r"[ \t\n\r\f\v]+")


def sha(*parts):
    return hashlib.sha256("||".join(p for p in parts if p is not None).encode("utf-8")).hexdigest()


def trim(x):
    return x.strip(" ") if isinstance(x, str) else x


def body(row, feed):
    return json.loads(row.raw_payload) if python_valid(row.raw_payload, feed) else {}


def text(v):
    """A text field as Spark reads it: JSON text for non-string values."""
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def title_words(x):
    return " ".join(w[:1].upper() + w[1:].lower() for w in x.split(" "))


def strict_date(x):
    if not isinstance(x, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", x):
        return None
    try:
        return dt.date.fromisoformat(x)
    except ValueError:
        return None


def naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t and t.tzinfo else t


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_profiles(spark, odd):
    landed = jobs.land_learner_profiles(spark, odd).collect()
    latest = {}
    for r in landed:
        latest[r.user_id] = max(latest.get(r.user_id, r.profile_updated_at), r.profile_updated_at)
    expected = set()
    for r in landed:
        b = body(r, "learner_profiles")
        level = trim(text(b.get("declared_background_level")))
        expected.add((r.user_id, strict_date(b.get("registration_date")),
                       trim(text(b.get("preferred_language"))),
                       title_words(level) if level is not None else None,
                       trim(text(b.get("learning_goal"))), trim(text(b.get("main_domain"))),
                       r.profile_updated_at == latest[r.user_id]))
    got = {(r.user_id, r.registration_date, r.preferred_language, r.background_level,
            r.learning_goal, r.main_domain, r.is_current)
           for r in jobs.silver_learner_profiles(spark, odd).collect()}
    assert got == expected


def test_references(spark, odd):
    expected = set()
    for r in jobs.land_reference_materials(spark, odd).collect():
        b = body(r, "reference_materials")
        title, content, author = (trim(text(b.get(k))) for k in ("title", "content_text", "author_or_owner"))
        rel = text(b.get("reliability_level"))
        expected.add((r.reference_id, title, content, trim(rel).lower() if rel is not None else None,
                      sha(title, content, author)))
    got = {(r.reference_id, r.title, r.content_text, r.reliability_level, r.content_hash)
           for r in jobs.silver_reference_materials(spark, odd).collect()}
    assert got == expected


def test_questions(spark, odd):
    expected = set()
    for r in jobs.land_question_bank(spark, odd).collect():
        b = body(r, "question_bank")
        letter, qtype = text(b.get("correct_option_letter")), text(b.get("question_type"))
        expected.add((r.question_id, r.question_version, trim(text(b.get("topic"))),
                      trim(qtype).lower() if qtype is not None else None,
                      trim(letter).upper() if letter is not None else None,
                      b.get("difficulty_level"), b.get("is_active")))
    got = {(r.question_id, r.question_version, r.topic, r.question_type, r.correct_option_letter,
            r.difficulty_level, r.is_active) for r in jobs.silver_question_bank(spark, odd).collect()}
    assert got == expected


def test_events_and_insights(spark, odd):
    events, insights = set(), set()
    for r in jobs.land_learning_events(spark, odd).collect():
        t = r.event_type.strip(" ").lower() if r.event_type is not None else None
        if t not in ("ai_learning_interaction", "practice_submitted"):
            continue
        valid = python_valid(r.raw_payload, "learning_events")
        et = naive(r.event_time)
        events.add((r.event_id, t, r.source_system.strip(" ").lower() if r.source_system else None,
                    et.date() if et else None, et.hour if et else None, valid))
        if valid and t == "ai_learning_interaction":
            concepts = json.loads(r.raw_payload).get("detected_concepts") or []
            for c in {text(c) for c in concepts if c is not None}:
                insights.add((sha(r.event_id, c), r.event_id, trim(c)))
    got = {(r.event_id, r.event_type, r.source_system, r.event_date, r.event_hour, r.payload_valid)
           for r in jobs.silver_learning_events(spark, odd).collect()}
    assert got == events
    got = {(r.insight_id, r.event_id, r.dynamic_concept_name)
           for r in jobs.silver_ai_extracted_insights(spark, odd).collect()}
    assert got == insights


def _accepted(r):
    if r.feedback_time is None or r.ingestion_time is None:
        return None
    d = int(r.ingestion_time.timestamp() // 1) - int(r.feedback_time.timestamp() // 1)
    return d if 0 <= d <= 172800 else None


def test_feedback_routing_and_topics(spark, odd):
    pre, topics, violations = set(), set(), set()
    for r in jobs.land_learning_feedback(spark, odd).collect():
        d = _accepted(r)
        valid = python_valid(r.raw_payload, "learning_feedback")
        b = json.loads(r.raw_payload) if valid else {}
        if valid:
            scores = ["confidence_before_score", "perceived_understanding_before_score",
                      "expected_difficulty_score", "confidence_after_score",
                      "perceived_understanding_after_score", "perceived_difficulty_score",
                      "overall_confidence_score", "overall_motivation_score", "overall_stress_score"]
            for f in scores:
                v = b.get(f)
                if v is not None and not 1 <= v <= 10:
                    violations.add((r.feedback_id, f, 0, v))
            for i, item in enumerate(b.get("topics_feedback") or [], start=1):
                for f in ("perceived_understanding_score", "confidence_score"):
                    v = item.get(f)
                    if v is not None and not 1 <= v <= 10:
                        violations.add((r.feedback_id, f"topics_feedback.{f}", i, v))
        if d is None:
            continue
        minutes = int((d + 30) // 60)
        if r.feedback_stage == "before_practice":
            pre.add((r.feedback_id, minutes, b.get("confidence_before_score"), trim(text(b.get("free_text_before")))))
        if r.feedback_stage == "general_check_in" and valid:
            seen = set()
            for item in b.get("topics_feedback") or []:
                tid = text(item.get("topic_id"))
                if tid is None or tid in seen:
                    continue
                seen.add(tid)
                topics.add((r.feedback_id, tid, item.get("perceived_understanding_score"),
                            item.get("confidence_score"), item.get("still_confused")))
    got = {(r.feedback_id, r.delay_minutes, r.confidence_before_score, r.free_text_before)
           for r in jobs.silver_pre_practice_feedback(spark, odd).collect()}
    assert got == pre
    got = {(r.feedback_id, r.topic_id, r.perceived_understanding_score, r.topic_confidence_score,
            r.still_confused) for r in jobs.silver_check_in_topics(spark, odd).collect()}
    assert got == topics
    got = {(r.feedback_id, r.field_name, r.item_position, r.value)
           for r in jobs.feedback_score_violations(spark, odd).collect()}
    assert got == violations


def test_bronze_event_rule_counts(spark, odd):
    rows = jobs.land_learning_events(spark, odd).collect()
    counts = {}

    def hit(name, cond):
        counts[name] = counts.get(name, 0) + (1 if cond is True else 0)

    for r in rows:
        blank = r.raw_payload is None or r.raw_payload.strip(" ") == ""
        hit("payload_not_blank", blank)
        hit("payload_parses", (not blank) and not python_valid(r.raw_payload, "learning_events"))
        hit("event_id_unique", False)
        hit("ingestion_not_before_event", None if r.ingestion_time is None or r.event_time is None
            else r.ingestion_time < r.event_time)
        for c in ["event_id", "user_id", "session_id", "event_type", "event_time", "ingestion_time",
                  "source_system"]:
            hit(f"not_null_{c}", getattr(r, c) is None)
        t, s = r.event_type, r.source_system
        hit("event_type_allowed", None if t is None else t not in ("ai_learning_interaction", "practice_submitted"))
        hit("source_matches_type", (t == "practice_submitted" and s is not None and s != "practice_app")
            or (t == "ai_learning_interaction" and s is not None and s != "chat"))
    got = {r.rule_name: r.failed_rows for r in jobs.bronze_event_rules(spark, odd).collect()}
    assert got == counts
