"""Ids that follow from other columns are computed where they are read, and few values are compared to find repeats."""

from tutorlake.operators.dedup import distinct_count

AT = "timestamp'2025-10-01'"


def test_different_values_are_counted_exactly(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,), ("c",)], "k string")
    assert distinct_count(rows, "k", "n").first().n == 3
    assert distinct_count(rows.limit(0), "k", "n").first().n == 0
