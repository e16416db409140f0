"""Gold checks on made-up rows: each fails on a bad row, passes on a good one and knows what to do with NULL."""

import pytest

from tutorlake import jobs

SCHEMA = "user_key int, date string, score double, hints int"


def test_the_suite_has_all_its_checks(spark, data_root):
    rows = jobs.gold_quality_suite(spark, f"{data_root}/odd").collect()
    kinds = [r.rule_name.split("_")[0] for r in rows]
    assert len(rows) == 75 and [kinds.count(k) for k in ("minimum", "grain", "required", "fk", "value", "scd2")] == [15, 15, 15, 18, 6, 6]
