"""Stages of corpus preparation decide on each row, whatever its id."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def prose(seed):
    rnd = random.Random(seed)
    return " ".join(f"word{rnd.randrange(10_000)}" for _ in range(60))


def rows(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c, d, e = map(prose, range(5))
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (None, c), (None, c), (None, d), (4, d), (5, e), (5, e)], SCHEMA)
    assert rows(corpus_pipeline.distinct_documents(spark, docs, "")) == sorted(
        [(1, a), (2, b), (None, c), (4, d), (5, e)], key=str)


def test_only_rows_with_benchmark_passages_go(spark, tmp_path):
    item, a, b = map(prose, range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, item), (1, a), (None, f"so {item}"), (None, b)], SCHEMA)
    assert rows(corpus_pipeline.clean_documents(spark, docs, str(tmp_path))) == sorted([(1, a), (None, b)], key=str)


def test_a_documents_own_columns_stay_whatever_they_are_called(spark, tmp_path):
    item, a, b = map(prose, range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    names = ["n_words", "n_removed", "begins", "ends", "whole", "text_id", "row", "owner", "digest", "fingerprint"]
    docs = spark.createDataFrame([(1, a, *names), (2, f"{b} {a}", *names)], f"{SCHEMA}, " + ", ".join(f"{n} string" for n in names))
    for stage, kept in ((corpus_pipeline.distinct_documents, [a, f"{b} {a}"]), (corpus_pipeline.fresh_text, [a, b]),
                        (corpus_pipeline.clean_documents, [a, f"{b} {a}"])):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        assert sorted(map(tuple, out.collect())) == [(i, t, *names) for i, t in enumerate(kept, 1)]


def test_a_run_keeps_only_its_result(spark, data_root):
    from pathlib import Path

    from tutorlake.session import checkpoint_dir

    def written():
        return set(Path(checkpoint_dir(spark).removeprefix("file:")).glob("corpus-*/*"))

    before = written()
    tokens = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert tokens.columns == ["doc_id", "ids", "n_tokens"] and 0 < tokens.count() < 1000
    assert [p.name for p in written() - before] == ["4"]
