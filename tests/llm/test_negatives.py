"""Hard negatives against a plain look at all products."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tutorlake.llm import negatives

SCHEMA = "id long, label long, components array<long>"


def plain(rows, positives=5, wrong=3):
    out = []
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    for a, label, own in rows:
        if a % 10:
            continue
        scored = sorted((-product(own, v), i, lab) for i, lab, v in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            fitting = [(t, i) for t, i, lab in scored if lab != label and 50 * -s <= 100 * -t <= 95 * -s][:wrong]
            out += [(a, p, rank, i, -s, -t) for rank, (t, i) in enumerate(fitting, 1)]
    return sorted(out)


def clustered(n, seed, width=24, spread=9, centres=8):
    """Made-up vectors around a few centres; labels are mostly those of the centre."""
    rnd = random.Random(seed)
    middles = [[rnd.randint(-200, 200) for _ in range(width)] for _ in range(centres)]
    rows = []
    for i in range(n):
        c = rnd.randrange(centres)
        rows.append((i, c % 4 if rnd.random() < 0.8 else rnd.randrange(4),
                     [x + rnd.randint(-spread, spread) for x in middles[c]]))
    return rows


@pytest.mark.parametrize("rows", [
    clustered(900, 1), clustered(400, 2, width=3, spread=300),
    [(i, i % 2, [5, 5]) for i in range(300)],  # all alike
    [(0, 1, [3]), (1, 1, [2, 7]), (2, 2, []), (3, 2, [1]), (10, 3, [0]), (20, 1, [-4])], [(0, 1, [1])]])
def test_negatives_are_those_of_all_products(spark, monkeypatch, rows):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 64)
    monkeypatch.setattr(negatives, "PACK_ROWS", 16)
    monkeypatch.setattr(negatives, "SAMPLE_ROWS", 50)
    out = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0)
    assert out.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, out.collect())) == plain(rows)


def test_rows_with_nulls_take_no_part(spark):
    rows = clustered(60, 3)
    odd = [(None, 1, [1] * 24), (61, None, [1] * 24), (62, 1, None)]
    both = [negatives.hard_negatives(spark.createDataFrame(x, SCHEMA), F.col("id") % 10 == 0) for x in (rows, rows + odd)]
    assert sorted(map(tuple, both[0].collect())) == sorted(map(tuple, both[1].collect()))
    assert negatives.hard_negatives(spark.createDataFrame(odd, SCHEMA), F.lit(True)).count() == 0


def test_vectors_with_odd_components_are_left_out(spark):
    rows = [(1, [0.5, -0.001], 3), (2, [0.5, math.nan], 3), (3, [math.inf], 3), (4, [None], 3), (5, None, 3), (6, [1.0], None)]
    out = negatives.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert [tuple(r) for r in out.collect()] == [(1, 3, [128, -1]), (6, None, [256])]


def test_zone_maps_spare_most_blocks(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 64)
    monkeypatch.setattr(negatives, "PACK_ROWS", 1)
    vectors = spark.createDataFrame(clustered(4000, 4, centres=40), SCHEMA)
    guide = negatives._guide(vectors)
    blocks = negatives.candidate_blocks(vectors, guide)
    anchors = vectors.where("id % 50 = 0").select("*", F.array(F.lit(negatives.LEAST)).alias("least"),
                                                  F.array(F.lit(negatives.MOST)).alias("most"))
    packs = negatives._packs(anchors, guide, 5, True)
    read = negatives.blocks_to_read(packs, blocks, guide, True).count()
    assert 0 < read < 0.1 * packs.count() * blocks.count()


def test_the_curve_visits_each_cell_once_and_steps_to_a_neighbour():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    places = negatives.hilbert_places(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()
