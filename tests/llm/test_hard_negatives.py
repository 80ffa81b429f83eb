"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives
from tessera.session import read_table

SCHEMA = "vec_id long, embedding array<double>, label int, id string, score int, slice int, positives string"


def expected(rows):
    """All pairs, one by one; of rows that share an id, the smallest counts."""
    kept = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or any(v is None or not math.isfinite(v) for v in vector):
            continue
        row = (label, [math.floor(256 * v) for v in vector])
        kept[vec_id] = min(row, kept.get(vec_id, row))
    out = set()
    for anchor in (i for i in kept if i % 5 == 0):
        label, vector = kept[anchor]
        close = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i) for i, (_, v) in kept.items() if i != anchor)
        for score, positive in [c for c in close if kept[c[1]][0] == label][:5]:
            fitting = [c for c in close if kept[c[1]][0] != label and 50 * -score <= 100 * -c[0] <= 95 * -score]
            out |= {(anchor, positive, r, i, -score, -s) for r, (s, i) in enumerate(fitting[:3], 1)}
    return out


def mine(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1, 2, "y") for r in rows], SCHEMA)
    return [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("id") % 5 == 0).collect()]


@pytest.mark.parametrize("size", [0.3, 1e5])
def test_equals_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "SLICE", 60)
    monkeypatch.setattr(hard_negatives, "GROUP", 9)
    monkeypatch.setattr(hard_negatives, "STEP", 3)
    draw = random.Random(8)
    centres = [[draw.gauss(0, size) for _ in range(12)] for _ in range(3)]
    rows = [(i, [c + draw.gauss(0, size) for c in centres[i % 3]], draw.choice([i % 3, 7])) for i in range(150)]
    rows += [(200 + i, rows[0][1], i % 2) for i in range(40)] + rows[:20] + [(3, rows[4][1], 0)]
    inf, nan = math.inf, math.nan
    rows += [(300, None, 1), (305, [1.0, None], 1), (310, [inf], 1), (315, [nan], 1), (None, [1.0], 1), (320, [1.0], None)]
    rows += [(325, [], 1), (330, [size, size], 1), (335, [0.0] * 12, 2)]
    found = mine(spark, rows)
    assert len(found) == len(set(found)) and set(found) == expected(rows)
    assert len(found) > 100


def test_odd_tables(spark):
    assert mine(spark, []) == []
    assert mine(spark, [(5, [1.0], 1), (6, [1.0], 1), (7, [1e300], 2)]) == []
    assert mine(spark, [(5, [1.0], 1), (6, [1.0], 1), (7, [0.9], 2)]) == [(5, 6, 1, 7, 65536, 58880)]


def test_bounds_rule_out_most_rows(spark, sf001):
    """Rows that are dropped need not be read to the end, but none that counts is lost."""
    rows = np.array([r.embedding for r in read_table(spark, sf001, "embeddings").collect()]).T
    for query in rows.T[:20]:
        scores = query @ rows
        found, own = hard_negatives.best_in_windows(query, rows, [(0.2, 0.5), (-np.inf, np.inf)], 3)
        assert len(found) < 60 and np.allclose(own, scores[found])
        within = np.flatnonzero((scores >= 0.2) & (scores <= 0.5))
        assert set(within[np.argsort(-scores[within])[:3]]) | set(np.argsort(-scores)[:3]) <= set(found)
