"""Hard negatives against a full comparison, on made-up vectors with odd rows among them."""

import numpy as np
from pyspark.sql import functions as F

from cubewright.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<float>, label int, score string, id string, vector string"


def _expected(rows, every=10):
    sound = [(i, label, np.floor(256 * np.pad(np.array(v, float), (0, 12 - len(v)))).astype(object)) for i, v, label in rows
             if i is not None and label is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all()]
    out = []
    for anchor, label, vector in sound:
        if anchor % every:
            continue
        scored = sorted((-int(v @ vector), i, other) for i, other, v in sound if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out += [(anchor, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(fits)]
    return sorted(out)


def _rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + rng.normal(size=12) * 0.4).astype(np.float32).tolist(), int(rng.integers(3))) for i in range(400)]
    rows += [(i, rows[30][1], i % 3) for i in range(400, 470)]                      # copies, and ties with them
    rows += [(500, None, 1), (510, [0.0] * 12, 1), (511, [1.0, None], 1), (512, [float("nan")], 2), (513, [float("inf")], 2),
             (514, [2.0, 1.0], 1), (515, [], 0), (520, [1.0] * 12, None), (None, [1.0] * 12, 1)]
    return rows


def _mine(spark, rows):
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    return sorted(map(tuple, hard.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))


def test_equal_full_comparison_in_any_blocks(spark, monkeypatch):
    rows = _rows()
    want = _expected(rows)
    assert len(want) > 100 and _mine(spark, rows) == want
    monkeypatch.setattr(hard, "ANCHOR_BLOCK", 20)
    assert _mine(spark, rows) == want


def test_repeated_ids_large_components_and_no_rows(spark):
    rows = [(0, [3e9, 1.0], 1), (1, [3e9, 2.0], 1), (2, [2e9, 1.0], 0), (1, [3e9, 2.0], 1), (1, [9e9, 2.0], 2)]
    big = (256 * 256 * 9 * 10**18 + 2 * 65536, 256 * 256 * 6 * 10**18 + 65536)
    assert min(big) > hard.LONG  # scores stop at the ends of a long, where no negative is 5 % below
    assert _mine(spark, rows) == []
    assert _mine(spark, []) == []


def test_bounds_spare_scores_of_near_anchors():
    rng = np.random.default_rng(1)
    anchors = np.floor(256 * (rng.normal(size=16) + rng.normal(size=(50, 16)) * 0.01))
    others = np.floor(256 * rng.normal(size=(3000, 16)))
    ids, labels = np.arange(100, 3100), np.zeros(3000, int)
    asked = [[hard._Best(-hard.LONG, hard.LONG, 3)] for _ in anchors]
    scored = hard.search_block(anchors, np.arange(50), labels[:50], asked, others, ids, labels, True)
    assert scored < 0.3 * 50 * 3000
    for anchor, (best,) in zip(anchors, asked):
        assert best.scores.tolist() == sorted((others @ anchor).astype(int).tolist(), reverse=True)[:3]
