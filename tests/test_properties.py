"""Property tests: dedup and keys ignore partitioning and input order."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tutorlake.operators.dedup import landed_first

T0 = dt.datetime(2025, 9, 1)

row = st.tuples(
    st.sampled_from(["e1", "e2", "e3", None]),
    st.one_of(st.none(), st.integers(0, 3).map(lambda s: T0 + dt.timedelta(seconds=s))),
    st.one_of(st.none(), st.sampled_from(["", "{}", '{"a":1}', '{"b":2}', "é", "Z"])),
    st.sampled_from(["u1", "u2", None]))


def expected_first(rows):
    best = {}
    for key, ing, body, user in rows:
        if key is None:
            continue
        rank = (ing is None, ing or T0, body is None, (body or "").encode(), user is not None, user or "")
        if key not in best or rank < best[key][0]:
            best[key] = (rank, (key, ing, body, user))
    return sorted((v[1] for v in best.values()), key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=30), st.integers(1, 5))
def test_first_landed_row_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "event_id string, ingestion_time timestamp, raw_payload string, "
                                     "user_id string").repartition(parts)
    got = sorted((tuple(r) for r in landed_first(df, ["event_id"]).collect()), key=repr)
    assert got == expected_first(rows)
