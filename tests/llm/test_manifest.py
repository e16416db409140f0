"""Merkle proofs against a tree that is built run by run in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tutorlake.llm.manifest import folded, leaf_digest, siblings, with_proofs

SCHEMA = "doc_id long, lang string, text string, root string"


def h(text):
    return sha256(text.encode()).hexdigest()


def climbed(nodes):
    """The last node over ``nodes``, and the siblings of each on the way to it."""
    at, proofs = list(range(len(nodes))), ["" for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        proofs = [p + "".join(runs[a // 8][:a % 8] + runs[a // 8][a % 8 + 1:]) for p, a in zip(proofs, at)]
        nodes, at = [h("".join(r)) for r in runs], [a // 8 for a in at]
    return nodes[0], proofs


def plain(rows):
    groups = {}
    for doc_id, lang, text, _ in rows:
        fields = ["-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, lang, text)]
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, h("".join(fields))))
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    within = [climbed([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    root, above = climbed([subroot for subroot, _ in within])
    return sorted((leaf, subroot, root, p + over) for g, (subroot, proofs), over in zip(order, within, above)
                  for (*_, leaf), p in zip(sorted(groups[g]), proofs))


def made_up(sizes):
    return [(i, lang, f"Text {i} é", "own") for lang, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("rows", [
    made_up({"en": 700, "de": 65, None: 9, "": 8, "é": 1}),
    made_up({f"{i}": 1 + i % 3 for i in range(70)}),
    made_up({"en": 20}) + [(None, "en", None, None), (3, "en", "again", ""), (3, "en", "again", ""), (None, "en", "", "")],
    made_up({"en": 1}), made_up({"en": 1, "de": 1}), []])
def test_proofs_are_those_of_the_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    out = with_proofs(docs.select("doc_id", "lang", "root", leaf_digest("doc_id", "lang", "text").alias("leaf")))
    assert out.columns == ["doc_id", "lang", "leaf", "subroot", "root", "proof"]
    found = out.select("leaf", "subroot", "root", siblings(F.col("proof")).alias("s"),
                       folded(F.col("leaf"), F.col("proof")).alias("f"), folded(F.lit("0" * 64), F.col("proof")).alias("g")).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.s) for r in found) == (plain(rows) if rows else [])
    assert all(r.f == r.root != r.g for r in found)
