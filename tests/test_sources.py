"""Raw JSON feeds and checked table reads."""

import json

from pyspark.sql import functions as F

from tutorlake.plans.bronze import landing_batch
from tutorlake.sources.feeds import read_json_feed
from tutorlake.sources.tables import TableStore


def test_json_array_feed_lands_with_body_as_text(spark, tmp_path):
    # Made-up batch file: one JSON array, nested bodies, a repeated key and a bad timestamp.
    records = [
        {"event_id": "e1", "user_id": "u1", "session_id": "s1", "event_type": "practice_submitted",
         "event_time": "2026-07-20T10:10:00Z", "ingestion_time": "2026-07-20T10:11:00Z",
         "source_system": "practice_app", "raw_payload": {"practice_id": "p1", "answers": []}},
        {"event_id": "e1", "user_id": "u1", "session_id": "s1", "event_type": "practice_submitted",
         "event_time": "2026-07-20T10:10:00Z", "ingestion_time": "2026-07-20T10:12:00Z",
         "source_system": "practice_app", "raw_payload": {"practice_id": "p1", "answers": [1]}},
        {"event_id": "e2", "user_id": "u2", "session_id": "s2", "event_type": "ai_learning_interaction",
         "event_time": "not a time", "ingestion_time": "2026-07-20T10:12:00Z",
         "source_system": "chat", "raw_payload": {"detected_concepts": ["Recursion"]}},
    ]
    path = tmp_path / "events.json"
    path.write_text(json.dumps(records, indent=2))
    df = read_json_feed(spark, str(path), "learning_events")
    landed = {r.event_id: r for r in landing_batch(df, "learning_events").collect()}
    assert set(landed) == {"e1", "e2"}
    assert json.loads(landed["e1"].raw_payload) == {"practice_id": "p1", "answers": []}
    assert landed["e2"].event_time is None
    assert landed["e2"].ingestion_time is not None


def test_checked_read_reports_missing_tables_and_columns(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read_checked("t", ["a"]) == (None, "table t is missing")
    store.overwrite("t", spark.range(3).withColumn("a", F.lit(1)))
    df, why = store.read_checked("t", ["a", "b"])
    assert df is None and why == "table t lacks b"
    df, why = store.read_checked("t", ["a"])
    assert why == "ok" and df.count() == 3


def test_json_lines_feed_gives_every_record(spark, tmp_path):
    # Made-up batch file with one record in each line.
    path = tmp_path / "events.jsonl"
    path.write_text("".join(json.dumps({"event_id": f"e{i}", "raw_payload": {"n": i}}) + "\n" for i in range(3)))
    rows = read_json_feed(spark, str(path), "learning_events").collect()
    assert {(r.event_id, r.raw_payload) for r in rows} == {(f"e{i}", f'{{"n": {i}}}') for i in range(3)}


def test_merges_match_null_key_parts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.createDataFrame([("u", None, 1), ("u", "s", 2)], "user string, session string, v int")
    for merge in (store.upsert, store.insert_only, lambda *a: store.partial_upsert(*a, ["v"])):
        merge("t", rows, ["user", "session"])
        assert merge("t", rows, ["user", "session"]).count() == 2
