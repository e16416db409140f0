"""Point-in-time prefix and trailing sums against a naive inequality join."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tutorlake.operators.temporal import DAY_MICROS, prefix_sums, trailing_sums

BASE = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def _history(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        key = rnd.choice(["a", "b", "c"])
        # Clustered times: equal stamps, bucket edges and long gaps all occur.
        t = BASE + dt.timedelta(days=rnd.choice([0, 1, 1, 2, 7, 8, 14]),
                                seconds=rnd.choice([0, 0, 59, 3600, 86399]))
        value = rnd.choice([None, 0.0, 1.0, 0.5])
        rows.append((key, t, value))
    return spark.createDataFrame(rows, "k string, t timestamp, v double")


def _queries(spark):
    rows = []
    for i, key in enumerate(["a", "b", "c", "z"]):
        for d in [0, 1, 2, 8, 9, 15, 22]:
            for s in [0, 59, 86399]:
                rows.append((f"{key}-{d}-{s}", key, BASE + dt.timedelta(days=d, seconds=s)))
    return spark.createDataFrame(rows, "qid string, k string, qt timestamp").withColumn(
        "_qt", F.unix_micros("qt"))


def _naive(history, queries, lower_us=None):
    cond = (history.k == queries.k) & (F.unix_micros(history.t) < queries._qt)
    if lower_us is not None:
        cond = cond & (F.unix_micros(history.t) >= queries._qt - F.lit(lower_us))
    j = queries.join(history, cond, "left")
    return {r.qid: (r.s or 0.0, r.n or 0) for r in j.groupBy("qid").agg(
        F.sum("v").alias("s"), F.count("v").alias("n")).collect()}


def test_prefix_sums_equal_inequality_join(spark):
    h, q = _history(spark), _queries(spark)
    got = prefix_sums(h, q, ["k"], F.unix_micros("t"),
                      {"s": F.col("v"), "n": F.col("v").isNotNull().cast("int")}, "qid")
    expected = _naive(h, q)
    for r in got.collect():
        assert (round(r.s, 9), int(r.n)) == (round(expected[r.qid][0], 9), expected[r.qid][1]), r.qid


def test_trailing_week_equals_range_join(spark):
    h, q = _history(spark), _queries(spark)
    week = 7 * DAY_MICROS
    got = trailing_sums(h, q, ["k"], F.unix_micros("t"),
                        {"s": F.col("v"), "n": F.col("v").isNotNull().cast("int")}, week, "qid")
    expected = _naive(h, q, week)
    for r in got.collect():
        assert (round(r.s, 9), int(r.n)) == (round(expected[r.qid][0], 9), expected[r.qid][1]), r.qid


def test_rows_at_or_after_t_never_count(spark):
    h, q = _history(spark), _queries(spark)
    later = h.withColumn("t", F.col("t") + F.expr("INTERVAL 30 DAYS"))
    sums = {"s": F.col("v"), "n": F.col("v").isNotNull().cast("int")}
    base = {r.qid: (r.s, r.n) for r in prefix_sums(h, q, ["k"], F.unix_micros("t"), sums, "qid").collect()}
    # Future copies of every row add nothing to queries before day 30.
    more = prefix_sums(h.unionByName(later), q, ["k"], F.unix_micros("t"), sums, "qid").collect()
    assert {r.qid: (r.s, r.n) for r in more} == base
