"""The functions that read a stored corpus: their columns and digests, worked out the plain way."""

import hashlib
import os
import re

import pytest
import xxhash

from tutorlake.llm import decontamination, licenses, pieces, search, simhash, substrings

PASSAGE = " ".join(f"Word{i}" for i in range(30))
TEXTS = {0: f"{PASSAGE} first", 1: f"second {PASSAGE}", 2: None, 3: "", 4: "CC BY and the General Public License\tall rights reserved",
         5: f"{PASSAGE} first", 6: "naïve 中文 text  with   spaces"}
ITEMS = {"b": " ".join(f"word{i}" for i in range(5, 20)), "a": "中文 text", "c": None, "10": "never seen"}
VECTORS = {0: [0.5, -0.26], 1: [0.5, 0.1], 2: [0.5, 0.1], 3: None, 4: [float("nan"), 1.0], 5: [None, 1.0], 20: [-1.0, 0.9]}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for name, rows, schema in (("documents", TEXTS, "doc_id long, text string"), ("benchmark", ITEMS, "item_id string, text string"),
                               ("embeddings", VECTORS, "vec_id long, embedding array<double>")):
        spark.createDataFrame(list(rows.items()), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_encoded_documents(spark, corpus):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    ids = {i: library.encode(t or "") for i, t in TEXTS.items()}
    assert rows(pieces.encoded_documents(spark, corpus), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == [
        (i, len(x), sha(",".join(map(str, x))), sha(library.decode(x))) for i, x in ids.items()]


def test_contaminated_documents(spark, corpus):
    expected = []
    for i, text in TEXTS.items():
        words, hit, items = plain_words(text), set(), set()
        for item, item_text in ITEMS.items():
            known = plain_words(item_text)
            size = min(10, len(known))
            windows = {tuple(known[a:a + size]) for a in range(len(known) - size + 1)} if known else set()
            for at in range(len(words)):
                if tuple(words[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    items.add(item)
        expected.append((i, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    assert rows(decontamination.contaminated_documents(spark, corpus), "doc_id", "n_words", "n_hit", "n_items",
                "items_sha256", "contaminated") == expected


def test_nearest_embeddings(spark, corpus):
    steps = {0: (32, -17), 1: (32, 6), 2: (32, 6), 20: (-64, 57)}
    expected = []
    for q in (0, 20):
        scores = sorted((-sum(a * b for a, b in zip(steps[q], v)), i) for i, v in steps.items() if i != q)
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert rows(search.nearest_embeddings(spark, corpus), "query_id", "rank", "vec_id", "score") == expected


def test_licensed_documents(spark, corpus):
    found = {r.doc_id: r for r in licenses.licensed_documents(spark, corpus).collect()}
    r = found.pop(4)
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (10, 3, 0, 7, "cc-by,gpl,reserved")
    assert set(r.labels.split(",")) >= {"cc-by", "gpl", "reserved"} and 0 < r.score <= 1
    assert {(r.n_words, r.n_base, r.first_word, r.base_labels) for r in found.values()} == {
        (len(plain_words(TEXTS[i])), 0, None, "") for i in found}


def test_near_duplicate_documents(spark, corpus):
    def fingerprint(text):
        w = re.sub(b"[A-Z]", lambda m: m[0].lower(), (text or "").encode()).split()
        grams = [b" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in TEXTS.items()}
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert rows(simhash.near_duplicate_documents(spark, corpus), "doc_id", "fingerprint", "component_id") == [
        (i, f"{p:016x}", root[i]) for i, p in prints.items()]


def test_deduplicated_documents(spark, corpus):
    left = {i: " ".join((t or "").split()) for i, t in TEXTS.items()} | {1: "second", 5: ""}
    assert rows(substrings.deduplicated_documents(spark, corpus), "doc_id", "n_words", "n_removed", "kept_sha256") == [
        (i, len((t or "").split()), len((t or "").split()) - len(left[i].split()), sha(left[i])) for i, t in TEXTS.items()]
