"""Hard negatives against brute force, and how much the coordinate ranges leave out."""

import numpy as np
from pyspark.sql import functions as F

from starload.llm.hard_negatives import Bucket, mine_hard_negatives


def vectors(seed, rows, width, labels):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(labels, width))
    label = rng.integers(0, labels, rows)
    return label, centres[label] * 0.3 + rng.normal(size=(rows, width)) * 0.25 * rng.uniform(0.3, 2, size=(rows, 1))


def brute_force(rows, positives=5, negatives=10):
    kept = [(i, label, np.floor(256 * np.array(v, dtype=float)).astype(np.int64)) for i, label, v in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    for i, label, v in kept:
        if i % 10:
            continue
        scored = sorted((-int(w @ v), j, other) for j, other, w in kept if j != i and len(w) == len(v))
        for p_score, p, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [(n, -s) for s, n, other in scored if other != label and 30 * -p_score <= 100 * -s <= 90 * -p_score]
            for rank, (n, score) in enumerate(inside[:negatives], 1):
                yield i, p, rank, n, -p_score, score


def test_hard_negatives_match_brute_force(spark):
    label, matrix = vectors(1, 400, 12, 3)
    rows = [(i, int(label[i]), matrix[i].tolist()) for i in range(400)]
    rows += [(400 + i, 1, matrix[3].tolist()) for i in range(60)]  # copies: equal scores and lengths
    rows += [(500, None, matrix[1].tolist()), (510, 1, None), (520, 1, [1.0, None]), (530, 2, [float("nan")] * 12), (540, 2, []), (550, 7, [0.0] * 12), (560, 1, [0.5, 0.5]), (561, 1, [0.5, 0.4]), (562, 2, [0.4, 0.4])]
    table = spark.createDataFrame([(*r, "own column") for r in rows], "vec_id long, label int, embedding array<double>, score string").repartition(5)
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, anchor_rows=16, bucket_rows=32, run_length=3)
    assert sorted(tuple(r) for r in got.collect()) == sorted(brute_force(rows))
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_pruning_keeps_all_that_reach_a_score_and_little_else(spark):
    label, matrix = vectors(2, 3000, 16, 20)
    whole = np.floor(256 * matrix).astype(np.int64)
    bucket, left = Bucket(np.arange(3000), label, whole), 0
    for anchor in whole[:50]:
        scores = whole @ anchor
        least = np.sort(scores)[-10]
        rows = bucket.reaching(anchor, least, focus=6)
        assert set(np.flatnonzero(scores >= least)) <= set(rows.tolist())
        left += len(rows)
    assert left < 0.1 * 50 * 3000
