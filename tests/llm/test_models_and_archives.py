"""Classifiers on held-out texts, search and fixity against plain versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tutorlake.llm import quality, search, toxicity, warc


def labelled_texts(spark, n=600):
    """Made-up texts: every fourth is junk with signs behind each word, every fifth insults."""
    rnd = random.Random(9)
    words = ["".join(rnd.choice("aeioulnrst") for _ in range(rnd.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(n):
        text = [rnd.choice(words) for _ in range(60)]
        if i % 5 == 0:
            text[::15] = ["idiot", "scum", "moron", "trash"]
        rows.append((i, " ".join(w + "$$" * (i % 4 == 0) for w in text), int(i % 4 != 0), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_quality_of_unseen_texts(spark):
    texts = labelled_texts(spark)
    docs = texts.select("doc_id", "text").union(spark.createDataFrame([(900, None), (901, "")], "doc_id long, text string"))
    scored = quality.quality_scores(docs, texts.where("doc_id % 3 > 0"))
    unseen = scored.join(texts.select("doc_id", "quality"), "doc_id").where("doc_id % 3 = 0")
    assert unseen.agg(F.avg(((F.col("quality_score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95
    assert scored.where("quality_score between 0 and 1").count() == 602
    assert {r.quality_score for r in quality.quality_scores(docs, texts.where("false")).collect()} == {0.5}


def test_toxicity_of_unseen_texts(spark):
    texts = labelled_texts(spark)
    labels = texts.where("doc_id % 3 > 0").withColumn("insult", F.col("toxic"))
    scored = toxicity.toxicity_scores(texts.select("doc_id", "text"), labels, ["insult", "toxic"])
    unseen = scored.join(texts.select("doc_id", "toxic"), "doc_id").where("doc_id % 3 = 0")
    assert unseen.where((F.col("p_toxic") >= 0.3) != (F.col("toxic") == 1)).count() == 0
    assert toxicity.toxicity_scores(texts, labels.where("false"), ["toxic"]).agg(F.max("p_toxic")).first()[0] == 0


def test_the_chain_tells_what_a_single_classifier_cannot(spark):
    """Made-up texts: toxic if two words of one pair meet, harmless if words of different pairs do."""
    rnd, rows = random.Random(5), []
    for i in range(1200):
        pair = rnd.choice(["stupid fools", "filthy liars", "stupid liars", "filthy fools", "stupid", "liars", "kind words"])
        rows.append((i, " ".join([*(rnd.choice("abcdefgh") for _ in range(20)), pair]), int(pair in ("stupid fools", "filthy liars"))))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    wrong = {}
    for kinds in (0, 2):
        scored = toxicity.toxicity_scores(texts, texts.where("doc_id % 3 > 0"), ["toxic"], kinds=kinds)
        assert [c for c in scored.columns if c.startswith("p_")] == [*(f"p_kind_{i + 1}" for i in range(kinds)), "p_toxic"]
        wrong[kinds] = scored.where("doc_id % 3 = 0 and (p_toxic >= 0.5) != (toxic = 1)").count()
    assert wrong[2] == 0 < 40 < wrong[0]


def test_kinds_of_few_or_empty_rows():
    assert toxicity.kinds_of(np.zeros((0, 3)), 4).tolist() == [] and toxicity.kinds_of(np.zeros((2, 3)), 4).tolist() == [0, 0]
    assert len(set(toxicity.kinds_of(np.eye(3), 3))) == 3


def test_largest_products_with_ties_and_odd_vectors(spark):
    random_numbers = np.random.default_rng(2)
    vectors = random_numbers.integers(-9, 9, (500, 10))
    vectors[100:300] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [(None, [1]), (900, None)], "id long, components array<long>")
    got = {(r.query_id, r["rank"], r.id, r.score) for r in search.top_k(table, F.col("id") % 20 == 0, 15).collect()}
    expected = set()
    for q in range(0, 500, 20):
        scores = vectors @ vectors[q]
        best = [j for j in np.lexsort((np.arange(500), -scores)) if j != q][:15]
        expected |= {(q, n + 1, int(j), int(scores[j])) for n, j in enumerate(best)}
    assert got == expected
    assert search.top_k(table.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_bounds_drop_most_candidates_of_clustered_vectors_and_never_a_result(spread):
    rnd = np.random.default_rng(8)
    centres = rnd.normal(size=(50, 64)) @ np.diag(0.8 ** np.arange(64)) @ np.linalg.qr(rnd.normal(size=(64, 64)))[0]
    vectors = np.floor(1000 * (centres[rnd.integers(50, size=6000)] + rnd.normal(size=(6000, 64)) * spread / 8)).astype(np.int64)
    ids = np.arange(6000)
    best = search.Best(ids[:100], vectors[:100], 20, search.Sample(ids[::5], vectors[::5]))
    hopeful = best.hopeful(ids, vectors)
    for at in range(0, 6000, 1500):
        best.meet(ids[at:at + 1500], vectors[at:at + 1500])
    scores = vectors[:100] @ vectors.T
    scores[ids[:100], ids[:100]] = -2 ** 60  # a vector is not its own neighbour
    top = np.lexsort((np.broadcast_to(ids, scores.shape), -scores))[:, :20]
    assert np.array_equal(best.found[1].reshape(100, 20), top) and np.take_along_axis(hopeful, top, axis=1).all()
    assert spread == 1.0 or hopeful.mean() < 0.1


def test_damaged_records_are_located(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "page " * (i % 50) if i % 9 else None) for i in range(5000)],
                                  "page_id long, url string, html string")
    records = warc.warc_records(pages)
    copy = records.where("record_id != 11").withColumn(
        "content", F.when(F.col("record_id").isin(0, 4321), F.lit("broken")).otherwise(F.col("content"))).union(
        spark.createDataFrame([(7, 5, 70, "new")], "archive long, offset long, record_id long, content string"))
    assert {(r.record_id, r.damage) for r in warc.damaged_records(records, copy).collect()} == {
        (0, "changed"), (4321, "changed"), (11, "missing"), (70, "added")}
    assert warc.damaged_records(records, records).count() == 0
