"""Boosting of many models at once: splits by definition, both ways of growing, and the model that Spark scores."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from hammerprice.operators import boosting

GROUP = (2, 3)  # start and width of the one-hot group in the vectors below
SHAPES = [(0.3, 2), (0.1, 4)]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    data = []
    for part in (0, 1):
        for _ in range(400):
            a, b, slot = rng.integers(0, 40), rng.normal(), rng.integers(0, 4)  # slot 3: a value without a slot
            label = 100 * (a > 17) + 20 * b + 60 * (slot == 1) + rng.normal()
            data.append((part, Vectors.dense([float(a), b, *(float(slot == i) for i in range(3))]), float(label), bool(rng.random() < 0.2)))
    frame = spark.createDataFrame(data, ["part", "features", "label", "held"])
    return frame.withColumn("part", F.col("part").cast("int")).repartition(3).cache()


@pytest.fixture(scope="module")
def layouts(rows):
    return {k: boosting.make_layout(rows.where((F.col("part") == k) & ~F.col("held")), [GROUP], 5) for k in (0, 1)}


def test_best_split_is_the_best_of_all():
    rng = np.random.default_rng(1)
    codes, y = rng.integers(0, 6, (200, 3)).astype(np.int32), rng.normal(size=200)
    y[codes[:, 2] == 4] += 1
    is_group = np.array([False, False, True])
    column, code, gain, left, right = (x[..., 0] for x in boosting.best_splits(
        boosting.sum_codes(codes, y, np.zeros(200, int), 1, 6), is_group))
    error = lambda v: ((v - v.mean()) ** 2).sum()
    best = {}
    for c in range(3):
        for k in range(6):
            side = codes[:, c] == k if is_group[c] else codes[:, c] > k
            if min(side.sum(), (~side).sum()) >= boosting.LEAF_ROWS and not (is_group[c] and k == 0):
                best[c, k] = error(y) - error(y[side]) - error(y[~side])
    assert (column, code) == max(best, key=best.get) == (2, 4)
    assert gain == pytest.approx(max(best.values())) and left[1] + right[1] == 200


def test_a_deep_tree_of_many_rows_grows_in_little_memory():
    rng = np.random.default_rng(2)
    codes = np.stack([rng.integers(0, n, 100_000) for n in (32, 32, 32, 32, 32, 32, 3, 4, 61)], 1).astype(np.uint8)
    y, is_group = rng.normal(size=len(codes)) + codes[:, 0], np.arange(9) > 5
    node = rng.integers(0, 50, len(codes))
    for one, all_columns in zip(boosting.splits_by_column(codes, y, node, 50, is_group),
                                boosting.best_splits(boosting.sum_codes(codes, y, node, 50, 61), is_group)):
        assert np.array_equal(one, all_columns)
    tracemalloc.start()
    tree = boosting.grow(codes, y, 14, is_group)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10e6
    leaves = tree.place(codes, is_group)
    assert (tree.column[leaves] == -1).all() and np.array_equal(np.bincount(leaves, minlength=len(tree.rows))[tree.column < 0], tree.rows[tree.column < 0])


def test_large_nodes_grow_the_same_trees_as_small_ones(rows, layouts, monkeypatch):
    small = boosting.boost(rows, layouts, SHAPES, 10)
    monkeypatch.setattr(boosting, "NODE_ROWS", 60)
    large = boosting.boost(rows, layouts, SHAPES, 10)
    assert small.keys() == {(p, i) for p in (0, 1) for i in (0, 1)}
    for key, model in small.items():
        assert large[key].errors == pytest.approx(model.errors, rel=1e-9)
        assert [len(t.column) for t in large[key].trees] == [len(t.column) for t in model.trees]
        assert len(model.errors) == 11 and model.errors[10] < 0.5 * model.errors[0]


def test_python_gets_one_block_of_rows_at_a_time(rows, layouts, monkeypatch):
    class Watched(boosting._Pass):
        def read(self, batches):
            def single(batch):
                assert batch.num_rows == 1
                return batch
            return super().read(map(single, batches))

    monkeypatch.setattr(boosting, "_Pass", Watched)
    assert len(boosting.boost(rows, layouts, SHAPES, 1)[0, 0].errors) == 2


def test_models_do_not_depend_on_each_other(rows, layouts):
    together = boosting.boost(rows, layouts, SHAPES, 3)
    alone = boosting.boost(rows.where("part = 1"), layouts, SHAPES[1:], 3)
    assert alone[1, 0].errors == pytest.approx(together[1, 1].errors)


def test_spark_scores_the_same_model(spark, rows, layouts):
    model = boosting.boost(rows, layouts, SHAPES, 4)[0, 1]
    fitted = boosting.spark_model(spark, model, layouts[0], 0.1, 4, 5, "label")
    held = fitted.transform(rows.where("part = 0 AND held"))
    assert held.agg(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).first()[0] == pytest.approx(model.errors[-1])
    assert fitted.getNumTrees == 5 and fitted.numFeatures == 5
    importance = fitted.featureImportances.toArray()
    assert importance.argmax() == 0 and importance.sum() == pytest.approx(1)
    model.trees = []
    mean = boosting.spark_model(spark, model, layouts[0], 0.1, 4, 5, "label").transform(rows).select("prediction").distinct().collect()
    assert [r[0] for r in mean] == [pytest.approx(model.base)]


def test_a_model_is_written_without_python_on_the_executors(spark, rows, layouts, monkeypatch):
    model = boosting.boost(rows, layouts, SHAPES[:1], 1)[0, 0]
    # Rows that are handed over as Python objects are pickled again by workers on the executors.
    monkeypatch.setattr(type(spark.sparkContext), "parallelize", lambda *_: pytest.fail("needs Python workers"))
    assert boosting.spark_model(spark, model, layouts[0], 0.3, 2, 5, "label").getNumTrees == 2
