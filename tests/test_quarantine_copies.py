"""Quarantine copies are told apart where they are made, unless their record's key repeats."""

from pyspark.sql import functions as F

from tutorlake.operators.quality import Rule, distinct_copies, quarantine_rows, record_id_expr


def test_only_copies_of_repeated_records_are_compared(spark):
    rows = spark.createDataFrame([("a", 1, True), ("a", 1, True), ("a", 2, True), ("b", 1, False)], "k string, v int, _repeated boolean")
    found = distinct_copies(rows, lambda part: quarantine_rows(
        part, [Rule("bad", "FAIL", F.col("v") > 0)], "any", record_id_expr(["k"]), ["k", "v"], F.current_timestamp()))
    assert sorted((r.record_id, r.raw_record) for r in found.collect()) == [
        ("a", '{"k":"a","v":1}'), ("a", '{"k":"a","v":2}'), ("b", '{"k":"b","v":1}')]
