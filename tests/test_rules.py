"""Rule evaluation: TRUE fails, NULL passes, one quarantine row per failed rule."""

from pyspark.sql import functions as F

from tutorlake.operators.quality import (Rule, evaluate_rules, passing_rows,
                                         quarantine_rows, record_id_expr, with_verdict)
from tutorlake.plans.bronze import bronze_rules, rule_input


def _events(spark):
    # Made-up landed events: one clean row, then one row per failure kind, then NULLs.
    rows = [
        ("e1", "u", "s", "practice_submitted", "2025-09-01 10:00:00", "2025-09-01 10:00:05", "practice_app", '{"answers": []}'),
        ("e2", "u", "s", "practice_submitted", "2025-09-01 10:00:00", "2025-09-01 10:00:05", "web", '{"answers": []}'),
        ("e3", "u", "s", "hint_requested", "2025-09-01 10:00:00", "2025-09-01 09:00:00", "web", "  "),
        ("e4", None, None, None, None, None, None, '{"hints_used": "two", "answers": [{"hints_used": "two"}]}'),
        ("e5", "u", "s", "ai_learning_interaction", "2025-09-01 10:00:00", "2025-09-01 10:00:01", "chat", '{"detected_concepts": ["x"]'),
    ]
    return spark.createDataFrame(rows, "event_id string, user_id string, session_id string, event_type string, "
                                       "event_time string, ingestion_time string, source_system string, "
                                       "raw_payload string").select(
        "event_id", "user_id", "session_id", "event_type", F.to_timestamp("event_time").alias("event_time"),
        F.to_timestamp("ingestion_time").alias("ingestion_time"), "source_system", "raw_payload")


def test_event_rules_fail_only_on_true(spark):
    df = rule_input(_events(spark), "learning_events")
    got = {r.rule_name: (r.failed_rows, r.status) for r in evaluate_rules(df, bronze_rules("learning_events")).collect()}
    assert got["payload_not_blank"] == (1, "FAIL")
    assert got["payload_parses"] == (2, "FAIL")
    assert got["event_id_unique"] == (0, "PASS")
    assert got["ingestion_not_before_event"] == (1, "FAIL")
    assert got["not_null_user_id"] == (1, "FAIL")
    assert got["event_type_allowed"] == (1, "FAIL")  # the NULL type passes
    assert got["source_matches_type"] == (1, "WARNING")
    assert len(got) == 13


def test_quarantine_and_passing_rows(spark):
    df = rule_input(_events(spark), "learning_events")
    rules = bronze_rules("learning_events")
    q = quarantine_rows(df, rules, "learning_events", record_id_expr(["event_id"]),
                        _events(spark).columns, F.current_timestamp())
    per_row = {r.record_id: r["count"] for r in q.groupBy("record_id").count().collect()}
    assert "e1" not in per_row and per_row["e2"] == 1 and per_row["e3"] == 3
    assert q.select("quarantine_id").distinct().count() == q.count()
    again = quarantine_rows(df, rules, "learning_events", record_id_expr(["event_id"]),
                            _events(spark).columns, F.current_timestamp())
    assert sorted(r.quarantine_id for r in q.collect()) == sorted(r.quarantine_id for r in again.collect())
    assert [r.event_id for r in passing_rows(df, rules).collect()] == ["e1"]


def test_a_failed_rule_blocks_unless_its_rows_are_quarantined(spark):
    df = spark.createDataFrame([(1,), (None,), (5,)], "v int")
    results = evaluate_rules(df, [Rule("small", "WARNING", F.col("v") > 3), Rule("set", "FAIL", F.col("v").isNull())]
                             ).withColumn("table_name", F.lit("t"))
    assert {r.verdict for r in with_verdict(results).collect()} == {"FAIL"}
    copies = spark.createDataFrame([("t", "set"), ("t", "set")], "table_name string, failed_rule string")
    assert [r.verdict for r in with_verdict(results, copies).collect()] == ["PASS", "PASS"]
    elsewhere = copies.withColumn("table_name", F.lit("u"))
    assert {r.verdict for r in with_verdict(results, elsewhere).collect()} == {"FAIL"}
