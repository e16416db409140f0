"""The log of rule runs, and the life of quarantine entries."""

import datetime as dt
import json

import pytest

from tutorlake import jobs, quality_jobs
from tutorlake.operators.quality import evaluate_rules
from tutorlake.plans import review
from tutorlake.plans.bronze import bronze_rules, rule_input
from tutorlake.plans.lake import lake_for
from tutorlake.schemas import RAW_FEEDS

NOW = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
GOOD = {"question_text": "?", "correct_option_letter": "A", "difficulty_level": 3, "title": "t", "content_text": "c",
        **{f"option_{x}_text": x for x in "abcd"}}


@pytest.mark.parametrize("feed, rule, field, bad", [
    ("question_bank", "letter_allowed", "correct_option_letter", "a"), ("question_bank", "text_present", "question_text", " "),
    ("question_bank", "difficulty_allowed", "difficulty_level", 6), ("question_bank", "options_present", "option_d_text", None),
    ("reference_materials", "content_present", "content_text", ""), ("reference_materials", "title_present", "title", " ")])
def test_a_missing_value_fails_like_a_wrong_one(spark, feed, rule, field, bad):
    """Made-up bodies: a good one, one with a wrong value, one without a value, and one that is no JSON."""
    bodies = [json.dumps(GOOD), json.dumps(GOOD | {field: bad}), json.dumps(GOOD | {field: None}), "{"]
    kinds = {"string": "x", "int": 1, "timestamp": NOW}
    rows = [[body if f.name == "raw_payload" else f"{i}" if f.name == RAW_FEEDS[feed].names[0] else kinds[f.dataType.simpleString()]
             for f in RAW_FEEDS[feed]] for i, body in enumerate(bodies)]
    results = evaluate_rules(rule_input(spark.createDataFrame(rows, RAW_FEEDS[feed]), feed), bronze_rules(feed))
    failed = {r.rule_name: r.failed_rows for r in results.collect()}
    assert failed.pop(rule) == 3 and failed.pop("payload_parses") == 1
    assert all(n <= 1 for n in failed.values())  # the body that is no JSON fails the other fields' rules too


def test_a_review_releases_records_that_only_warn(spark, data_root):
    data_dir = f"{data_root}/odd"
    first = {tuple(r) for r in quality_jobs.review_quarantine(spark, data_dir).collect()}
    assert first == {tuple(r) for r in quality_jobs.review_quarantine(spark, data_dir).collect()}
    assert {released for *_, released in first} == {True, False}
    lake = lake_for(spark, data_dir)
    for feed, failing in (("learning_events", jobs.bronze_event_rules), ("learning_feedback", jobs.bronze_feedback_rules)):
        own = [r for r in first if r[0] == feed]
        assert sum(r[2] for r in own) == sum(r.failed_rows for r in failing(spark, data_dir).collect())
        landed = lake.store.read(f"bronze/{feed}").count()
        assert review.readable(lake, feed).count() == landed - sum(not r[4] for r in own)
