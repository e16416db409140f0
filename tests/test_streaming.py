"""Landing of event records that come in several files, runs and orders."""

import datetime as dt
import json

from tutorlake import jobs
from tutorlake.schemas import STREAM_RECORD
from tutorlake.sources.tables import TableStore
from tutorlake.streaming import events as stream


def records(spark, *rows):
    """Made-up records: event id, user, offset; the offset is also the minute of arrival."""
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([
        (None, bytearray(json.dumps({"event_id": e, "user_id": u}), "utf8"), "t", 0, offset,
         start + dt.timedelta(minutes=offset), 0) for e, u, offset in rows], STREAM_RECORD)


def test_feed_in_a_folder_and_arrivals_after_the_first_call(spark, tmp_path):
    feed = f"{tmp_path}/stream_messages.parquet"
    records(spark, ("a", "u1", 5), ("b", "u1", 6)).repartition(2).write.parquet(feed)
    for job in (jobs.stream_land_events, jobs.stream_late_split, jobs.stream_append_events):
        assert {r.event_id for r in job(spark, str(tmp_path)).collect()} == {"a", "b"}
    records(spark, ("c", "u2", 7), ("a", "u0", 1)).write.mode("append").parquet(feed)
    for job in (jobs.stream_land_events, jobs.stream_late_split):
        assert {(r.event_id, r.user_id) for r in job(spark, str(tmp_path)).collect()} == {
            ("a", "u0"), ("b", "u1"), ("c", "u2")}
    assert jobs.stream_append_events(spark, str(tmp_path)).count() == 4


def test_replaced_files_leave_no_old_rows(spark, tmp_path):
    feed = f"{tmp_path}/stream_messages.parquet"
    records(spark, ("a", "u1", 5)).write.parquet(feed)
    assert jobs.stream_land_events(spark, str(tmp_path)).count() == 1
    records(spark, ("b", "u1", 5)).write.mode("overwrite").parquet(feed)
    assert [r.event_id for r in jobs.stream_land_events(spark, str(tmp_path)).collect()] == ["b"]


def test_a_new_checkpoint_appends_beside_earlier_batches(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/tables")
    for run, event in enumerate("ab"):
        records(spark, (event, "u", 1)).write.parquet(f"{tmp_path}/feed{run}")
        stream.drain(stream.stream_source(spark, f"{tmp_path}/feed{run}"), stream.append_batch(store, "t"),
                     f"{tmp_path}/checkpoint{run}", f"append{run}")
    rows = stream.appended(store, "t", spark.read.parquet(f"{store.path('t')}/query-*/batch-*").schema)
    assert sorted(r.event_id for r in rows.collect()) == ["a", "b"]
