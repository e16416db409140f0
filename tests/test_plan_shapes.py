"""Physical plans of every job: no row-at-a-time Python, no cartesian product,
nested-loop joins only against one-row aggregates, and windows without a
partition only over an already limited top-k."""

import inspect
import re

import pytest

from tutorlake import jobs

JOBS = sorted(name for name, fn in vars(jobs).items()
              if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
              and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])

# Jobs that cross-join one-row aggregates (counts, verdicts, the lowest reference id).
ONE_ROW_CROSS_JOINS = {"bronze_table_profile", "late_arrival_gate", "dashboard_kpis", "quality_summary",
                       "validate_ai_insights"}


def _unlimited_global_windows(plan: str) -> list[str]:
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        m = re.search(r"Window \[.*\](, \[.*\]){1,2}$", line.strip())
        if m and line.strip().count("], [") == 1:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "TakeOrderedAndProject" not in child:
                bad.append(line.strip()[:120])
    return bad


def test_jobs_are_discovered():
    assert len(JOBS) >= 85


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    if name not in ONE_ROW_CROSS_JOINS:
        assert "BroadcastNestedLoopJoin" not in plan
    assert _unlimited_global_windows(plan) == []


def test_window_check_flags_a_global_window():
    plan = ("+- Window [row_number() windowspecdefinition(x#1 ASC) AS r#2], [x#1 ASC]\n"
            "   +- Exchange SinglePartition")
    assert len(_unlimited_global_windows(plan)) == 1
    plan = ("+- Window [row_number() windowspecdefinition(k#0, x#1 ASC) AS r#2], [k#0], [x#1 ASC]\n"
            "   +- Sort")
    assert _unlimited_global_windows(plan) == []
