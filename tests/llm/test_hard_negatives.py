"""Hard negatives against all pairs in plain integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldrank.llm import hard_negatives
from coldrank.session import ship_package

ROWS = "id long, label int, vector array<float>, block_n string"


def all_pairs(rows):
    """The expected rows of hard_negatives with every tenth id as anchor."""
    use = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows
           if None not in (i, label) and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in use:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in use if j != i)
        for positive, p, _ in [x for x in scored if x[2] == label][:5]:
            near = [(j, s) for s, j, other in scored if other != label and 80 * -positive <= 100 * -s <= 100 * -positive][:5]
            out += [(i, p, rank, j, -positive, -s) for rank, (j, s) in enumerate(near, 1)]
    return sorted(out)


def made_up(n: int, width: int, scale: float, labels: int = 3):
    draw = random.Random(n)
    centre = [draw.gauss(0, 1) for _ in range(width)]
    return [(i, draw.randrange(labels), [scale * (c + draw.gauss(0, 0.4)) for c in centre], "clash") for i in range(n)]


@pytest.mark.parametrize("scale", [0.1, 300.0, 1e6])  # one wide number holds two candidates, one, or needs unbounded integers
def test_equal_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 5)
    rows = made_up(150, 6, scale)
    copies = rows[20][2]
    rows += [(None, 1, copies, ""), (500, None, copies, ""), (501, 1, None, ""), (502, 1, [1.0, None], ""), (503, 1, [math.nan] * 6, ""),
             (504, 1, [math.inf] * 6, ""), (505, 2, copies[:3], ""), (506, 0, [], ""), (510, 9, copies, ""), (511, 8, copies, ""), (512, 7, copies, "")]
    ship_package(spark)
    table = spark.createDataFrame(rows, ROWS).repartition(3)
    got = sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("id") % 10 == 0).collect()))
    assert got == all_pairs(rows) and len(got) > 100


def test_repeated_ids_and_empty_tables(spark):
    ship_package(spark)
    rows = [(10, 1, [1.0, 0.0], ""), (10, 1, [1.0, 0.0], ""), (11, 1, [1.0, 0.0], ""), (12, 2, [0.9, 0.0], "")]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("id") == 10).collect()
    assert [(r.anchor_id, r.positive_id, r.negative_id) for r in got] == [(10, 11, 12)] * 2
    assert hard_negatives.hard_negatives(spark.createDataFrame([], ROWS), F.col("id") == 10).count() == 0


def test_packed_scores_are_exact():
    draw = np.random.default_rng(1)
    candidates, anchors = draw.integers(-120, 120, (9, 64)).astype(float), draw.integers(-120, 120, (4, 64)).astype(float)
    packed = hard_negatives.Packed(candidates, -120, 119)
    assert packed.fields == 2 and packed.wide.shape == (64, 5)
    assert (packed.scores(anchors) == anchors.astype(int) @ candidates.astype(int).T).all()
