"""Surrogate keys and table writes: density, stability, idempotent merges."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tutorlake.operators.dedup import landed_first
from tutorlake.operators.keys import dense_index, stable_keys
from tutorlake.sources.tables import TableStore


def test_dense_index_equals_global_rank(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 1000).cast("string").alias("k")).distinct()
    got = dense_index(df, ["k"], "key").collect()
    expected = df.withColumn("key", F.row_number().over(Window.orderBy("k"))).collect()
    assert sorted((r.k, r.key) for r in got) == sorted((r.k, r.key) for r in expected)


def test_stable_keys_keep_old_and_number_new_after_max(spark):
    old = spark.createDataFrame([("b", 1), ("d", 2)], "k string, key int")
    src = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "k string")
    got = {r.k: r.key for r in stable_keys(src, old, ["k"], "key").collect()}
    assert got == {"b": 1, "d": 2, "a": 3, "c": 4}


def test_insert_only_replay_changes_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    # Made-up rows: a repeated key with two bodies and a NULL key.
    raw = spark.createDataFrame([
        ("e1", "2025-01-01 00:00:02", '{"b": 1}'), ("e1", "2025-01-01 00:00:01", '{"z": 1}'),
        ("e2", None, '{}'), ("e2", "2025-01-01 00:00:05", '{}'), (None, "2025-01-01", '{}')],
        "event_id string, ingestion_time string, raw_payload string").withColumn(
        "ingestion_time", F.to_timestamp("ingestion_time"))
    batch = landed_first(raw, ["event_id"])
    first = sorted(store.insert_only("t", batch, ["event_id"]).collect())
    again = sorted(store.insert_only("t", batch, ["event_id"]).collect())
    part = sorted(store.insert_only("t", batch.limit(1), ["event_id"]).collect())
    assert first == again == part
    assert {r.event_id: r.raw_payload for r in first} == {"e1": '{"z": 1}', "e2": "{}"}


def test_upsert_and_partial_upsert(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.overwrite("u", spark.createDataFrame([(1, "a", "t0"), (2, "b", "t0")], "id int, v string, c string"))
    out = store.upsert("u", spark.createDataFrame([(2, None, "t1"), (3, "c", "t1")], "id int, v string, c string"), ["id"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", "t0"), (2, None, "t1"), (3, "c", "t1")]
    out = store.partial_upsert("u", spark.createDataFrame([(2, "B", "t2"), (4, "d", "t2")],
                                                           "id int, v string, c string"), ["id"], ["v"])
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, "a", "t0"), (2, "B", "t1"), (3, "c", "t1"), (4, "d", "t2")]


def test_update_only_append_delete_and_new_columns(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.insert_only("t", spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"), ["id"])
    out = store.update_only("t", spark.createDataFrame([(2, "B"), (9, "z")], "id int, v string"),
                            ["id"], ["v"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "B")]
    out = store.append("t", spark.createDataFrame([(1, "a")], "id int, v string"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (1, "a"), (2, "B")]
    out = store.insert_only("t", spark.createDataFrame([(3, "c"), (2, "x")], "id int, v string"), ["id"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (1, "a"), (2, "B"), (3, "c")]
    out = store.delete_where("t", F.col("v") == "a")
    assert sorted(tuple(r) for r in out.collect()) == [(2, "B"), (3, "c")]
    out = store.add_missing_columns("t", spark.createDataFrame([], "id int, w double").schema)
    assert out.columns == ["id", "v", "w"] and out.filter("w IS NOT NULL").count() == 0
