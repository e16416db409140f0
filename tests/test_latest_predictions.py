"""The newest prediction of each learner, node and session, over ties, missing times and a tree that grows."""

import datetime as dt

from tutorlake import jobs
from tutorlake.plans.reports import latest_predictions
from tutorlake.schemas import PREDICTIONS


def test_the_newest_prediction_counts(spark):
    """Made-up predictions: a newer one, a tie on time, and one without a time."""
    day = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2)]
    rows = [("u", "n", "s", 0.0, 0.0, 0.2, "v1", day[0]), ("u", "n", "s", 0.0, 1.0, 0.8, "v2", day[1]),
            ("u", "n", "t", 0.0, 0.0, 0.3, "v2", day[0]), ("u", "n", "t", 0.0, 0.0, 0.4, "v3", day[0]), ("u", "n", "t", 0.0, 0.0, 0.9, "v9", None),
            ("u", "gone", None, None, None, None, None, None)]
    dim = spark.createDataFrame([("u", 5, True), ("u", 4, False)], "user_id string, user_key int, is_current boolean")
    for key in (7, 8):  # the node's key changes, the result stays
        topics = spark.createDataFrame([("n", key)], "taxonomy_id string, topic_key int")
        found = latest_predictions(spark.createDataFrame(rows, PREDICTIONS), dim, topics).collect()
        assert {(r.user_key, r.topic_key, r.session_id, r.struggle_probability) for r in found} == {
            (5, key, "s", 0.8), (5, key, "t", 0.4), (5, None, None, None)}


def test_given_history_is_read(spark, data_root):
    data_dir = f"{data_root}/odd"
    given = spark.read.schema(PREDICTIONS).parquet(f"{data_dir}/prediction_history.parquet")
    keys = ["user_id", "taxonomy_id", "session_id"]
    found = jobs.latest_predictions(spark, data_dir)
    assert found.count() == found.select(*keys).distinct().count() > given.select(*keys).distinct().count()
    assert jobs.learner_risk(spark, data_dir).count() == 8 and jobs.dashboard_kpis(spark, data_dir).count() == 1
