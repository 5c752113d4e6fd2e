"""Hard-negative mining against a full comparison of all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from hammerprice.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, label string, vector array<double>, score double, shard string"


def plain_mining(rows, is_anchor):
    rows = {i: min((la, v) for j, la, v in rows if j == i and la is not None and v is not None)
            for i in {i for i, la, v in rows if i is not None and la is not None and v is not None}}
    product = lambda u, v: sum(int(a) * int(b) for a, b in zip(u, v))
    result = set()
    for a, (label, vector) in rows.items():
        if not is_anchor(a):
            continue
        others = sorted((-product(vector, v), i, la) for i, (la, v) in rows.items() if i != a and len(v) == len(vector))
        for p, positive, _ in [x for x in others if x[2] == label][:5]:
            good = [(s, i) for s, i, la in others if la != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            result |= {(a, positive, k, i, -p, -s) for k, (s, i) in enumerate(good, 1)}
    return result


@pytest.mark.parametrize("scale", [20, 2 ** 28])
def test_mining_matches_a_full_comparison(spark, monkeypatch, scale):
    rng = np.random.default_rng(scale)
    centres = rng.normal(size=(4, 12))
    rows = [(i, "abcd"[i % 4], np.floor(scale * (centres[i % 3] + rng.normal(size=12))).tolist()) for i in range(300)]
    rows += [(300, "a", None), (301, None, rows[0][2]), (None, "a", rows[0][2]), (302, "b", [1.0, 2.0]), (303, "b", [2.0, 1.0]), (304, "c", [1.0, 1.0])]
    rows += [rows[10], (11, "d", rows[12][2]), (305, "a", rows[0][2]), (306, "b", [0.0] * 12), (307, "lonely", rows[1][2]), (308, "e", []), (309, "e", [])]
    monkeypatch.setattr(mining, "STEP", 3)
    frame = spark.createDataFrame([(*r, 0.0, "x") for r in rows], SCHEMA).repartition(3)
    found = mining.hard_negatives(frame, "vec_id % 5 = 0 OR vec_id > 300").collect()
    expected = plain_mining(rows, lambda i: i % 5 == 0 or i > 300)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 500


def test_no_vectors(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), "true").collect() == []


def test_far_clusters_are_never_paired(spark, monkeypatch):
    """Blocks go only to the shards whose bounds reach their wanted scores."""
    monkeypatch.setattr(mining, "SHARD_ROWS", 50)
    rng = np.random.default_rng(1)
    # Two groups of labels in opposite directions.
    rows = [(i, i % 8, np.floor((100 if i % 8 < 4 else -100) + 10 * rng.normal(size=8)).tolist()) for i in range(800)]
    frame = spark.createDataFrame(rows, "vec_id bigint, label int, vector array<double>")
    shards = mining._pack(frame, 50, "shards")
    ranges = frame.where("vec_id % 40 = 0").selectExpr("*", "array(1L) AS positive_ids", "array(80000L) AS positive_scores")
    blocks = mining._pack(ranges, 10, "blocks", (30, 90))
    pairs = mining.needed_pairs(blocks, shards).count()
    assert 0 < pairs <= 0.7 * blocks.count() * shards.count()


def test_scan_leaves_out_hopeless_rows_early():
    rng = np.random.default_rng(2)
    x = rng.integers(-50, 50, (500, 40)).astype(float)
    query = np.r_[1000.0, rng.integers(-3, 3, 39)]
    rows, scores = mining.scan(np.ascontiguousarray(x.T), x.min(0), x.max(0), query, np.arange(500), [(-np.inf, np.inf)], 5)
    best = np.sort(x @ query)[-5:]
    assert len(rows) < 50 and set(best) <= set(scores)
