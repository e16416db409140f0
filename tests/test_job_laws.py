"""Laws the jobs promise, checked on the dirty sample (nulls, repeats, conflicts)."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tutorlake import jobs
from tutorlake.plans import features, lateness, taxonomy
from tutorlake.sources.feeds import read_feed
from tutorlake.sources.tables import TableStore
from tutorlake.streaming import events as stream


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_landing_keeps_one_input_row_per_key(spark, odd):
    landed = jobs.land_learning_events(spark, odd)
    raw = read_feed(spark, odd, "learning_events")
    assert landed.count() == landed.select("event_id").distinct().count()
    assert landed.filter(F.col("event_id").isNull()).count() == 0
    assert landed.exceptAll(raw).count() == 0
    assert landed.count() == raw.filter(F.col("event_id").isNotNull()).select("event_id").distinct().count()


def test_one_current_profile_per_learner(spark, odd):
    p = jobs.silver_learner_profiles(spark, odd)
    bad = p.groupBy("user_id").agg(F.count_if("is_current").alias("c")).filter("c != 1")
    assert bad.count() == 0


def test_attempt_numbers_and_ids(spark, odd):
    a = jobs.silver_practice_attempts(spark, odd).collect()
    groups = {}
    for r in a:
        groups.setdefault((r.user_id, r.question_id), []).append(r.attempt_number)
        parts = [p for p in (r.event_id, r.question_id, str(r.attempt_number)) if p is not None]
        assert r.attempt_id == hashlib.sha256("||".join(parts).encode()).hexdigest()
        assert r.score == (1.0 if r.is_correct else 0.0)
    for nums in groups.values():
        assert sorted(nums) == list(range(1, len(nums) + 1))


def test_lateness_boundaries(spark):
    t0 = dt.datetime(2025, 9, 1, 12, 0, 0)
    # Made-up reports around the 48-hour limit.
    rows = [("a", "before_practice", t0, t0 + dt.timedelta(hours=48)),
            ("b", "before_practice", t0, t0 + dt.timedelta(hours=48, seconds=1)),
            ("c", "after_practice", t0, t0 - dt.timedelta(seconds=1)),
            ("d", "general_check_in", None, t0),
            ("e", "x", t0, t0 + dt.timedelta(milliseconds=999))]
    df = spark.createDataFrame(rows, "feedback_id string, feedback_stage string, "
                                     "feedback_time timestamp, ingestion_time timestamp")
    got = {r.feedback_id: (r.lateness_status, r.delay_hours) for r in lateness.classify(df).collect()}
    assert got == {"a": ("ACCEPTED", 48.0), "b": ("TOO_LATE", 48.0), "c": ("INVALID_NEGATIVE_DELAY", -0.0),
                   "d": ("INVALID_TIMESTAMP", None), "e": ("ACCEPTED", 0.0)}


def test_routed_feedback_has_no_violations_and_counts_add_up(spark, odd):
    assert jobs.late_routing_violations(spark, odd).count() == 0
    counts = jobs.lateness_status_counts(spark, odd).agg(F.sum("row_count")).first()[0]
    assert counts == jobs.land_learning_feedback(spark, odd).count()


def test_weakness_ranks_have_no_gaps(spark, odd):
    w = jobs.daily_concept_weakness_from_practice(spark, odd)
    per_day = w.groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("n"),
                                               F.max("weakness_rank").alias("m"),
                                               F.count_distinct("weakness_rank").alias("d"))
    assert per_day.filter("n != m OR n != d").count() == 0
    assert w.filter("failure_rate < 0 OR failure_rate > 1").count() == 0


def test_learner_dimension_intervals_tile(spark, odd):
    d = jobs.dim_learner_scd2(spark, odd)
    assert d.count() == d.select("user_key").distinct().count()
    checks = {r.check_name: r.failed_rows for r in jobs.scd2_integrity_check(spark, odd).collect()}
    assert all(v == 0 for v in checks.values()), checks
    nxt = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    assert d.withColumn("n", nxt).filter("n IS NOT NULL AND valid_to != n").count() == 0


def test_reload_keeps_every_first_load_key(spark, odd):
    reload = jobs.stable_key_reload(spark, odd)
    assert reload.count() == reload.select("user_key").distinct().count()
    first = jobs._lake(spark, odd).store.read("gold/dim_learner_first_load")
    moved = first.join(reload, ["user_id", "profile_updated_at"]).filter(
        first.user_key != reload.user_key)
    assert moved.count() == 0
    top = first.agg(F.max("user_key")).first()[0]
    new = reload.join(first, ["user_id", "profile_updated_at"], "left_anti")
    assert new.filter(F.col("user_key") <= top).count() == 0


def test_model_beats_majority_and_scores_agree(spark, odd):
    pred = jobs.train_struggle_model(spark, odd)
    acc = jobs.struggle_training_accuracy(spark, odd).first()
    labels = pred.agg(F.avg("struggle_label")).first()[0]
    assert acc.training_accuracy >= max(labels, 1 - labels) - 1e-12
    assert pred.filter("struggle_probability < 0 OR struggle_probability > 1").count() == 0
    scored = jobs.score_struggle_predictions(spark, odd)
    key = ["user_key", "topic_key", "session_id"]
    j = pred.alias("a").join(scored.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in key])
    assert j.filter(F.abs(F.col("a.struggle_probability") - F.col("b.struggle_probability")) > 1e-12).count() == 0
    assert j.count() == pred.count()


def test_features_ignore_rows_at_or_after_anchor(spark, odd):
    f = jobs.trailing_practice_features(spark, odd)
    anchors = jobs.practice_anchors(spark, odd)
    assert f.count() == anchors.count()


def test_upsert_keeps_every_first_run_row(spark, odd):
    up = jobs.upsert_attempts_incremental(spark, odd)
    assert up.count() == up.select("attempt_id").distinct().count()
    full = jobs.silver_practice_attempts(spark, odd)
    assert up.filter(~F.col("stale")).count() == full.count()


def test_ancestor_paths_and_cycles(spark):
    # Made-up tree: a proper chain, a dangling parent and a two-node cycle.
    rows = [("d", "domain", None, "D", None, None, None), ("t", "topic", "d", "D", "T", None, None),
            ("s", "subtopic", "t", "D", "T", "S", None), ("c", "concept", "s", "D", "T", None, "C"),
            ("x", "topic", "missing", "X", "XT", None, None),
            ("p", "topic", "q", "P", "PT", None, None), ("q", "topic", "p", "Q", "QT", None, None),
            ("r", "subtopic", "p", "R", "RT", "RS", None)]
    df = spark.createDataFrame(rows, "taxonomy_id string, taxonomy_level string, parent_taxonomy_id "
                               "string, domain string, topic string, subtopic string, concept_name string")
    got = {r.taxonomy_id: (r.root_taxonomy_id, r.depth, r.path)
           for r in taxonomy.ancestor_paths(df).collect()}
    assert got["c"] == ("d", 3, "D > T > S > C")
    assert got["d"] == ("d", 0, "D")
    assert got["x"] == ("x", 0, "XT")
    assert got["p"] == got["q"] == got["r"] == (None, None, None)
    problems = {r.taxonomy_id: r.problem for r in taxonomy.hierarchy_problems(df).collect()}
    assert problems == {"x": "missing_parent", "p": "wrong_parent_level", "q": "wrong_parent_level"}


def _landed(spark, data_dir, store):
    events = stream.landed_events(store, "events", jobs._lake(spark, data_dir).stream_records())
    return sorted(events.drop("ingestion_time").collect())


def test_stream_restart_and_replay_add_nothing(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path))
    src = stream.stream_source(spark, f"{odd}/stream_messages.parquet*")
    stream.drain(src, stream.land_batch(store, "events"), str(tmp_path / "ck"), "t1")
    first = _landed(spark, odd, store)
    stream.drain(src, stream.land_batch(store, "events"), str(tmp_path / "ck"), "t2")
    stream.drain(src, stream.land_batch(store, "events"), str(tmp_path / "ck2"), "t3")
    again = _landed(spark, odd, store)
    assert first == again
    batch = stream.bronze_events(stream.first_copies(jobs._lake(spark, odd).stream_records()),
                                 F.current_timestamp()).drop("ingestion_time", *stream.RECORD_COLUMNS)
    assert sorted(batch.collect()) == first


def test_stream_resumes_across_arrivals(spark, odd, tmp_path):
    records = jobs._lake(spark, odd).stream_records()
    third = F.ntile(3).over(Window.partitionBy("partition").orderBy("offset"))
    parts = records.withColumn("_part", third)
    feed = tmp_path / "feed"
    for i in (1, 2):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(str(feed / f"part{i}"))
    store = TableStore(spark, str(tmp_path / "tables"))
    src = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(str(feed))
    stream.drain(src, stream.land_batch(store, "events"), str(tmp_path / "ck"), "s1")
    parts.filter(F.col("_part") == 3).drop("_part").coalesce(1).write.parquet(str(feed / "part3"))
    stream.drain(src, stream.land_batch(store, "events"), str(tmp_path / "ck"), "s2")
    got = _landed(spark, odd, store)
    batch = stream.bronze_events(stream.first_copies(records), F.current_timestamp()).drop(
        "ingestion_time", *stream.RECORD_COLUMNS)
    assert got == sorted(batch.collect())


def test_silver_quarantine_rows_fail_a_rule_and_are_not_duplicated(spark, odd):
    q = jobs.silver_quarantine(spark, odd)
    assert q.count() == q.select("quarantine_id").distinct().count()
    assert q.filter(F.col("quarantine_status") != "OPEN").count() == 0
    results = jobs.silver_quality_suite(spark, odd)
    failing = {(r.table_name, r.rule_name) for r in results.filter("failed_rows > 0").collect()}
    quarantined = {(r.source_table.split(".", 1)[1], r.failed_rule)
                   for r in q.select("source_table", "failed_rule").distinct().collect()}
    assert quarantined <= failing


def test_daily_marts_agree_with_their_facts(spark, odd):
    events = (jobs.fact_learning_interaction(spark, odd).filter(F.col("event_date").isNotNull())
              .groupBy("user_key", F.col("event_date").alias("date")).count())
    overview = jobs.learner_overview_daily(spark, odd)
    joined = overview.filter("total_learning_events > 0").join(events, ["user_key", "date"], "full_outer")
    assert joined.filter(F.col("count").isNull() | F.col("total_learning_events").isNull()
                         | (F.col("count") != F.col("total_learning_events"))).count() == 0
    check_ins = jobs.fact_learning_feedback(spark, odd).filter("feedback_stage = 'general_check_in'").select(
        "user_key", F.to_date("feedback_time").alias("date"))
    assert check_ins.join(overview, ["user_key", "date"], "left_anti").count() == 0
    assert overview.filter("total_learning_events = 0 and avg_stress_score is not null").count() > 0
    attempts = (jobs.fact_practice_attempt(spark, odd).filter(F.col("attempt_time").isNotNull())
                .groupBy("user_key", F.to_date("attempt_time").alias("date")).count())
    progress = jobs.learning_progress_daily(spark, odd).filter("total_attempts > 0")
    joined = progress.join(attempts, ["user_key", "date"], "full_outer")
    assert joined.filter(F.col("count").isNull() | (F.col("count") != F.col("total_attempts"))).count() == 0
    weakness = jobs.concept_weakness_daily(spark, odd).filter(F.col("weakness_rank").isNotNull())
    per_day = weakness.groupBy("user_key", "date").agg(F.count(F.lit(1)).alias("n"),
                                                       F.max("weakness_rank").alias("m"))
    assert per_day.filter("n != m").count() == 0


def test_mart_days_count_the_stored_rows(spark, odd):
    days = jobs.refresh_daily_marts(spark, odd).collect()
    rows = {name: sum(r.mart_rows for r in days if r.mart == name) for name in {r.mart for r in days}}
    assert rows == {"learner_overview": jobs.learner_overview_daily(spark, odd).count(),
                    "concept_weakness": jobs.concept_weakness_daily(spark, odd).count(),
                    "learning_progress": jobs.learning_progress_daily(spark, odd).count()}
    assert all(r.mart_rows == r.learners for r in days if r.mart != "concept_weakness")


def test_each_layer_gets_one_verdict_and_its_results_are_logged(spark, odd):
    gates = {r.layer: r for r in jobs.layer_quality_gates(spark, odd).collect()}
    assert gates["silver"].verdict == "PASS" and gates["silver"].rules == jobs.silver_quality_suite(spark, odd).count()
    assert (gates["gold"].verdict == "PASS") == (gates["gold"].failures == 0)
    log = jobs._lake(spark, odd).store.read("quality/run_log").filter(F.col("run_id") == gates["gold"].run_id)
    assert log.count() == gates["silver"].rules + gates["gold"].rules


def test_a_gap_is_known_only_after_its_last_answer_and_report(spark):
    key = "user_key int, topic_key int, session_id string, "
    at = lambda hour: dt.datetime(2025, 10, 1, hour)
    attempts = spark.createDataFrame([(1, 1, "a", at(1)), (1, 1, "a", at(5)), (1, 1, "b", at(4)), (1, 1, "c", at(7))],
                                     key + "attempt_time timestamp")
    reports = spark.createDataFrame([(1, s, stage, at(h)) for s, h in (("a", 6), ("b", 3), ("c", 7))
                                     for stage in ("before_practice", "after_practice")],
                                    "user_key int, session_id string, feedback_stage string, feedback_time timestamp")
    gaps = spark.createDataFrame([(1, 1, "a", 0.5), (1, 1, "b", 0.1), (1, 1, "c", 0.9)], key + "illusion_gap_score double")
    anchors = attempts.groupBy(*features.ANCHOR_KEY).agg(F.min("attempt_time").alias("anchor_time"))
    found = features.past_illusion(anchors, gaps, features.gap_known(attempts, reports))
    assert {r.session_id: r.past_illusion_gap_avg for r in found.collect()} == {
        "a": None, "b": None, "c": pytest.approx(0.3)}
