"""Operators on texts against plain versions that look at everything."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tutorlake.llm import decontamination, license_rules, licenses, pieces, simhash, substrings, token_counts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_pieces_are_those_of_the_library(docs, model):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    coded = pieces.decode(pieces.encode(docs, model), model)
    assert coded.columns == ["doc_id", "text", "digest", "ids", "decoded"]
    for r in coded.collect():
        assert list(r.ids) == library.encode(r.text or "") and r.decoded == library.decode(list(r.ids))


def test_any_mix_of_signs_is_cut_like_the_library_does(model):
    from sentencepiece import SentencePieceProcessor

    library, own, rnd = SentencePieceProcessor(model_proto=model), pieces.PieceModel(model), random.Random(3)
    signs = ["a", "the", "ing", " ", "   ", " " * 17, "é", "▁", "\n", "\t", "中", "𝄞", "\x00", "<s>", "----", "."]
    for _ in range(3000):
        text = "".join(rnd.choice(signs) for _ in range(rnd.randint(0, 12)))
        assert own.encode(text).tolist() == library.encode(text), text


def test_piece_counts_are_those_of_greedy_cutting():
    def greedy(word, first, later):
        at = n = 0
        while at < len(word):
            end = next((e for e in range(len(word), at, -1) if word[at:e] in (later if at else first)), None)
            if end is None:
                return -1
            at, n = end, n + 1
        return n

    rnd = random.Random(4)
    for _ in range(200):
        first, later = ({"".join(rnd.choice("abc") for _ in range(rnd.randint(1, 5))) for _ in range(rnd.randint(0, 8))}
                        for _ in range(2))
        counter = token_counts.PieceCounter(sorted(first), sorted(later))
        for _ in range(40):
            word = "".join(rnd.choice("abc") for _ in range(rnd.randint(1, 12)))
            assert counter.count(word) == greedy(word, first, later)


def test_token_counts_of_odd_texts(docs, model):
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.token_counts(docs, model).collect()}
    assert got[300] == got[301] == got[302] == (0, 0) and got[303] == (1, 1) and got[304][0] == 500


@pytest.mark.parametrize("distance", [0, 4])
def test_near_duplicates_are_all_that_links_reach(docs, distance):
    def expected_print(text):
        w = lowered(text).encode().split()
        grams = [b" ".join(w[i:i + 4]) for i in range(len(w) - 3)] or ([b" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: expected_print(t) for i, t in texts(docs).items()}
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= distance) for i in prints}
    got = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id)
           for r in simhash.near_duplicates(docs, distance=distance).collect()}
    assert got == {i: (prints[i], root[i]) for i in prints}


def test_partitions_never_miss_a_pair():
    rnd = np.random.default_rng(1)
    both = np.full((64, 64), 2500.0) + np.diag(np.full(64, 2500.0))
    for n in (10, 10 ** 5, 10 ** 9):
        parts = simhash.partitions(n, both * n / 10 ** 4, 4)
        assert sum(p.threshold + 1 for p in parts) == 5 and sorted(b for p in parts for b in p.bits) == list(range(64))
        for _ in range(200):
            flipped = set(rnd.choice(64, 4, replace=False))
            assert any(len(flipped & set(p.bits)) <= p.threshold for p in parts)


def test_repeated_passages_go(docs):
    seen, expected = set(), {}
    for i, text in sorted(texts(docs).items()):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    found = substrings.without_repeats(docs)
    assert found.columns == ["doc_id", "text", "digest", "n_words", "n_removed", "begins", "ends"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found.collect()} == expected


def test_a_repeated_row_does_not_repeat_itself(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(1, text), (1, text), (2, f"{text} end"), (2, f"{text} end")]
    found = substrings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted((r.doc_id, r.n_removed, r.text) for r in found.collect()) == [(1, 0, text)] * 2 + [(2, 50, "end")] * 2


def test_keys_may_be_texts(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [("b", f"{text} end"), ("a", text), (None, text), ("é", f"start {text}")]
    found = substrings.without_repeats(spark.createDataFrame(rows, "doc_id string, text string"))
    assert found.columns == ["doc_id", "text", "n_words", "n_removed", "begins", "ends"]
    assert {r.doc_id: (r.n_removed, r.text) for r in found.collect()} == {
        "a": (0, text), "b": (50, "end"), "é": (50, "start"), None: (0, text)}


def test_a_very_common_window_fills_no_bucket(spark, monkeypatch):
    def small(chosen):
        def run(hashes, *rest):
            assert len(hashes) < 1000
            return chosen(hashes, *rest)
        return run

    for name in ("_anchored", "_repeated"):
        monkeypatch.setattr(substrings, name, small(getattr(substrings, name)))
    docs = spark.createDataFrame([(i, "same " * 1000) for i in range(40)], "doc_id long, text string")
    found = substrings.without_repeats(docs).collect()
    assert {r.doc_id: r.n_removed for r in found} == {i: 1000 if i else 999 for i in range(40)}


def test_equal_windows_of_a_unit_are_answered_together(docs):
    """Whether texts share a unit or not, the same passages go."""
    together, apart = ({(r.doc_id, r.n_removed, r.text) for r in substrings.without_repeats(d).collect()}
                       for d in (docs.coalesce(1), docs.repartition(40)))
    assert together == apart


def test_benchmark_passages_are_found_whole(spark, docs):
    known = texts(docs)
    items = [(1, " ".join(WORD.findall(lowered(known[3]))[5:40])), (2, "not in any text at all"), (3, None), (4, ""),
             (5, " ".join(WORD.findall(lowered(known[7]))[2:14])), (6, "all rights reserved license version x")]
    windows = {}
    for item, text in items:
        words = WORD.findall(lowered(text))
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at:at + size]), set()).add(item)
    expected = {}
    for i, text in known.items():
        words, hit, of = WORD.findall(lowered(text)), set(), set()
        for at in range(len(words)):
            for size in {len(w) for w in windows}:
                if found := windows.get(tuple(words[at:at + size])):
                    hit |= set(range(at, at + size))
                    of |= found
        expected[i] = (len(words), len(hit), of)
    got = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in got} == expected
    assert sum(bool(of) for _, _, of in expected.values()) >= 2


def test_benchmark_passages_are_found_in_texts_without_an_id(spark):
    item = " ".join(f"word{i}" for i in range(12))
    docs = spark.createDataFrame([(None, f"so {item}"), (None, "nothing"), (1, item)], "doc_id long, text string")
    got = decontamination.contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, *r["items"]) for r in got} == {(None, 13, 12, 7), (None, 1, 0), (1, 12, 12, 7)}


def test_one_repeated_word_is_compared_few_times(spark):
    """All of its places look alike but for those near the ends."""
    docs = spark.createDataFrame([(1, "same " * 20000), (2, "same " * 9), (3, "other " + "same " * 10)], "doc_id long, text string")
    items = spark.createDataFrame([(i, "same " * (2000 + i)) for i in range(50)], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, len(r["items"])) for r in decontamination.contamination(docs, items).collect()}
    assert got == {1: (20000, 20000, 50), 2: (9, 0, 0), 3: (11, 10, 50)}


def test_a_large_benchmark_is_not_broadcast(spark, docs, tmp_path, capfd):
    """Its file is small, as its words repeat, but not the table of its chosen places."""
    items = spark.range(600).select(F.col("id").alias("item_id"), F.array_join(
        F.transform(F.sequence(F.lit(1), F.lit(1500)), lambda i: F.concat(F.lit("w"), F.pmod(F.xxhash64("id", i), F.lit(90)))),
        " ").alias("text"))
    items.write.parquet(f"{tmp_path}/items")
    found = decontamination.contamination(docs, spark.read.parquet(f"{tmp_path}/items"))
    found.explain()
    plan = capfd.readouterr().out
    assert "item_near" in plan and "BroadcastExchange" not in plan
    assert found.agg(F.sum("n_hit")).first()[0] == 0


def test_licences_and_what_they_hide(spark, docs):
    rows = [(1, "Released under the MIT License"), (2, "the general public license, version 3"), (3, "cc by, CC BY-SA 4.0"),
            (4, "a limit on mittens"), (5, None)]
    got = {r.doc_id: [(d.label, d.is_base, d.begin, d.end) for d in r.detections]
           for r in licenses.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == [("mit", False, 0, 4)] and got[4] == got[5] == []
    assert ("gpl", True, 1, 3) in got[2] and ("gpl-3.0", False, 1, 5) in got[2]
    assert [d[:3] for d in got[3] if d[1]] == [("cc-by", True, 0), ("cc-by", True, 2)]
    labels = {r.doc_id: {d.label for d in r.detections} for r in licenses.licences(docs).collect()}
    assert labels[306] == {"apache-2.0", "reserved"} and not labels[0]


def wordings(pattern):
    """Every text that a pattern of groups, choices and optional parts matches, with one sign for each class."""
    def texts(parts):
        return ["".join(x) for x in itertools.product(*map(one, parts))]

    def one(part):
        match str(part[0]), part[1]:
            case "LITERAL", sign:
                return [chr(sign)]
            case "IN", [first, *_]:
                return one(first) if str(first[0]) == "LITERAL" else ["1"]
            case "SUBPATTERN", (*_, inner):
                return texts(inner)
            case "BRANCH", (_, choices):
                return [t for c in choices for t in texts(c)]
            case "MAX_REPEAT", (0, 1, inner):
                return ["", *texts(inner)]
        raise ValueError(part)

    return texts(re._parser.parse(pattern))


def test_every_wording_of_a_licence_passes_its_gate(spark):
    missed = [(gate, text) for _, gate, pattern in (*license_rules.NAMES, *license_rules.NOTICES)
              for text in wordings(pattern) if gate not in text]
    assert not missed
    rows = [(1, "Berkeley Software Distribution License"), (2, "Zero Clause BSD License")]
    got = licenses.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [d.label for d in r.detections] for r in got} == {1: ["bsd"], 2: ["0bsd"]}


def test_operators_take_empty_tables(spark, docs, model):
    none, items = docs.where("false"), spark.createDataFrame([], "item_id long, text string")
    for found in (pieces.encode(none, model), token_counts.token_counts(none, model), simhash.near_duplicates(none),
                  substrings.without_repeats(none), decontamination.contamination(none, items), licenses.licences(none)):
        assert found.count() == 0
    assert decontamination.contamination(docs, items).agg(F.sum("n_hit")).first()[0] == 0
