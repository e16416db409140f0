"""The event table of all sources, and practice graded as it arrives, against plain Python and over stops and orders."""

import datetime as dt
import json
import shutil

import pyarrow.parquet as pq
import pytest

from tests.helpers import rows_of
from tutorlake import jobs, live_jobs
from tutorlake.schemas import RAW_FEEDS, STREAM_RECORD
from tutorlake.sources.tables import TableStore
from tutorlake.streaming import shared
from tutorlake.streaming.events import drain, stream_source

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def records(spark, topic, *messages):
    """Made-up records of a topic; the offset is also the minute of arrival."""
    return spark.createDataFrame([
        (None, None if m is None else bytearray(m if isinstance(m, str) else json.dumps(m), "utf8"), topic, 0, offset,
         START + dt.timedelta(minutes=offset), 0) for offset, m in messages], STREAM_RECORD)


def decoded(data):
    """A message's body, or None unless it is one JSON object."""
    try:
        body = json.loads(bytes(data).decode())
    except (TypeError, ValueError):
        return None
    return body if isinstance(body, dict) else None


def chosen(data_dir, *feeds):
    """The earliest message of each event id."""
    found = {}
    for feed in feeds:
        for r in pq.read_table(f"{data_dir}/{feed}.parquet").to_pylist():
            body = decoded(r["value"])
            if body and body.get("event_id") is not None:
                place = (r["timestamp"], r["topic"], r["partition"], r["offset"])
                found[body["event_id"]] = min(found.get(body["event_id"], (place, None, None)), (place, body, r["value"]),
                                              key=lambda x: (x[0], x[1] is None))
    return {e: (body, bytes(value).decode()) for e, (_, body, value) in found.items()}


def test_every_event_is_there_once(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = {r.event_id: r for r in live_jobs.bronze_events_all_sources(spark, data_dir).collect()}
    landed = {r.event_id: r for r in jobs.land_learning_events(spark, data_dir).collect()}
    messages = chosen(data_dir, "stream_messages", "practice_messages")
    assert set(got) == set(landed) | set(messages)
    for event, row in got.items():
        if event in landed:
            assert row == landed[event]
        else:
            body, text = messages[event]
            assert (row.user_id, row.session_id, row.event_type, row.raw_payload) == (
                body.get("user_id"), body.get("session_id"), body.get("event_type"), text)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 1, 0, 2, 0)])
def test_the_order_of_sources_does_not_matter(spark, tmp_path, order):
    store = TableStore(spark, f"{tmp_path}/tables")
    batch = spark.createDataFrame([("a", "batch", None, "t", START, START, "web", "{}")], RAW_FEEDS["learning_events"])
    first = records(spark, "x", (5, {"event_id": "a", "user_id": "x"}), (6, {"event_id": "b", "user_id": "x6"}), (7, None))
    second = records(spark, "y", (4, {"event_id": "b", "user_id": "y4"}), (9, {"event_id": "c", "user_id": "y9"}))
    loads = [lambda: shared.merge(store, shared.batch_rows(batch)),
             lambda: shared.topic_sink(store)(first, 0), lambda: shared.topic_sink(store)(second, 0)]
    for i in order:
        loads[i]()
    assert {r.event_id: (r.user_id, r.streamed) for r in shared.merged_events(store).collect()} == {
        "a": ("batch", False), "b": ("y4", True), "c": ("y9", True)}
    written = store.read(shared.TABLE).count()
    for i in order:
        loads[i]()
    assert store.read(shared.TABLE).count() == written


def test_streamed_answers_get_the_grades_of_batch_answers(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = live_jobs.grade_streamed_practice(spark, data_dir)
    assert got.count() == got.dropDuplicates(["event_id", "answer_position"]).count() > 0
    letters = {(q.question_id, q.question_version): q.correct_option_letter
               for q in jobs.silver_question_bank(spark, data_dir).collect()}
    messages = chosen(data_dir, "practice_messages")
    seen = set()
    for r in got.collect():
        body = messages[r.event_id][0]
        answer = body["answers"][r.answer_position - 1]
        known = (r.question_id, r.question_version) in letters
        right = letters.get((r.question_id, r.question_version))
        picked = answer.get("selected_option_letter")
        correct = None if not known or right is None or picked is None else picked == right
        assert (r.selected_option_letter, r.is_correct, r.score) == (picked, correct, 1.0 if correct else 0.0)
        seen.add(r.event_id)
    graded = {e for e, (b, _) in messages.items() if str(b.get("event_type")).strip(" ").lower() == "practice_submitted"
              and isinstance(b.get("answers"), list) and b["answers"]}
    assert seen <= graded and len(seen) > 0.9 * len(graded)


def test_without_messages_no_practice_is_live(spark, data_root, tmp_path):
    for feed in ("learning_events", "question_bank"):
        shutil.copy(f"{data_root}/odd/{feed}.parquet", f"{tmp_path}/{feed}.parquet")
    for feed in live_jobs.TOPICS:
        spark.createDataFrame([], STREAM_RECORD).write.parquet(f"{tmp_path}/{feed}.parquet")
    rows = live_jobs.topic_practice_all_sources(spark, str(tmp_path)).collect()
    assert rows and not any(r.streamed_attempts for r in rows)
    evidence = jobs.practice_evidence(spark, str(tmp_path)).where("user_id is not null").groupBy("user_id", "taxonomy_id").count()
    assert rows_of(evidence) == sorted((r.user_id, r.taxonomy_id, r.attempts) for r in rows)
