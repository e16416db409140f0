"""Silver rules against plain counts: a missing value fails where a rule asks for certain values."""

from collections import Counter

from tutorlake import jobs

LETTERS = set("ABCD")


def test_the_suite_has_all_its_rules_and_counts_missing_values(spark, data_root):
    data_dir = f"{data_root}/odd"
    results = jobs.silver_quality_suite(spark, data_dir).collect()
    assert len(results) == 95 and len({r.table_name for r in results}) == 13
    failed = {(r.table_name, r.rule_name): r.failed_rows for r in results}

    attempts = jobs.silver_practice_attempts(spark, data_dir).collect()
    needed = ["attempt_id", "event_id", "user_id", "practice_id", "question_id", "question_version", "selected_option_letter",
              "is_correct", "score", "hints_used", "attempt_duration_seconds", "attempt_number", "attempt_time"]
    plain = Counter()
    for a in attempts:
        plain["required_fields"] += any(a[c] is None or str(a[c]).strip(" ") == "" for c in needed)
        plain["letter_allowed"] += a.selected_option_letter not in LETTERS
        plain["hints_non_negative"] += a.hints_used is None or a.hints_used < 0
        plain["number_positive"] += a.attempt_number is None or a.attempt_number <= 0
    for q in jobs.silver_question_bank(spark, data_dir).collect():
        plain["question letter"] += q.correct_option_letter not in LETTERS
        plain["difficulty"] += q.difficulty_level not in range(1, 6)
    for r in jobs.silver_pre_practice_feedback(spark, data_dir).collect():
        plain["scores"] += any(r[c] not in range(1, 11) for c in (
            "confidence_before_score", "perceived_understanding_before_score", "expected_difficulty_score"))
    where = {"question letter": ("question_bank", "letter_allowed"), "difficulty": ("question_bank", "difficulty_range"),
             "scores": ("pre_practice_feedback", "scores_in_range")}
    assert sum(n > 0 for n in plain.values()) >= 6
    assert {k: failed[where.get(k, ("practice_attempts", k))] for k in plain} == dict(plain)
    tree = {rule: n for (table, rule), n in failed.items() if table == "content_taxonomy"}
    assert tree["parent_exists"] == tree["parent_level_fits"] == tree["level_allowed"] == 0
