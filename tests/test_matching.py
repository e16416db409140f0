"""Containment over rare pieces against a plain substring scan."""

from tutorlake.operators.matching import containment_hits


def test_hits_equal_substring_scan(spark):
    # Made-up texts and needles, including overlaps, repeats and an empty needle.
    texts = [("r1", "page fault handling", None), ("r2", "virtual memory", "page faults happen"),
             ("r3", "", "aaa"), ("r4", "recursion base case", "base case and recursion")]
    needles = ["page fault", "fault", "a", "aa", "", "recursion", "base case", "zzz", "memory"]
    t = spark.createDataFrame(texts, "text_id string, title string, content string")
    n = spark.createDataFrame([(x,) for x in needles], "needle string")
    got = sorted(tuple(r) for r in containment_hits(n, t, ["title", "content"]).collect())
    expected = sorted((nd, tid, f) for nd in needles if nd for tid, title, content in texts
                      for f, text in (("title", title), ("content", content))
                      if text and nd in text)
    assert got == expected
