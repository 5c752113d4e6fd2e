"""The cross-validated search against a brute-force search over whole pipelines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from hammerprice.operators import training
from hammerprice.operators.dataset import feature_columns

# Small bounds keep each fit to a few shallow trees.
BOUNDS = {"lr_bounds": (0.05, 0.3), "depth_bounds": (2, 4), "tree_bounds": (3, 6)}


def _rows(spark, n=240):
    rng = np.random.default_rng(3)
    makes = ["Altava", "Borell", "Cruz & Co", "Ödin"]
    rows = []
    for i in range(1, n + 1):
        make = makes[i % 4] if i != 7 else "Zephyr"  # one rare make
        mileage = float(rng.integers(1_000, 150_000))
        year = float(rng.integers(1985, 2026))
        price = 5_000 + 400 * (year - 1985) - 0.05 * mileage + 3_000 * (make == "Altava") + rng.normal(0, 500)
        rows.append((i, make, f"M{i % 6}", ["V8", "I4", "Flat-6"][i % 3], "Clean" if i % 9 else "Salvage",
                     "AWD" if i % 2 else "RWD", "Manual" if i % 5 == 0 else "Automatic",
                     ["Sedan", "Coupe", "Wagon"][i % 3], "No Reserve" if i % 4 else "Reserve", mileage, year,
                     round(price, 2)))
    cols = feature_columns("without_market")
    schema = "id long, " + ", ".join(
        f"{c} {'double' if c in ('mileage', 'year', 'price') else 'string'}" for c in cols)
    return spark.createDataFrame(rows, schema)


def _brute_force(train, variant, seed, draws, folds):
    scores = {}
    for params in dict.fromkeys(training.draw_grid(seed, draws, **BOUNDS)):
        per_fold = []
        for k in range(folds):
            model = training.fit_price_model(train.where(F.col("fold") != k), variant, params, seed, validate=False)
            per_fold.append(training.evaluate_rmse(model.transform(train.where(F.col("fold") == k))))
        scores[params] = float(np.mean(per_fold))
    return scores


def test_search_matches_brute_force(spark):
    split = training.train_test_split(_rows(spark), seed=11, folds=2)
    train = split.where(F.col("split") == "train").cache()
    results, final = training.tune_price_model(train, "without_market", 11, draws=2, folds=2, **BOUNDS)
    expected = _brute_force(train, "without_market", 11, 2, 2)
    assert len(results) == 8
    for params, score in results:
        assert abs(score - expected[params]) < 1e-6 * max(1.0, expected[params])
    ranked = training.rank_results(results)
    best = [p for p, _, r in ranked if r == 1][0]
    assert best == min(expected, key=lambda p: (expected[p], p.num_trees, p.max_depth, p.learning_rate))
    booster = final.stages[-1]
    # The first tree is the mean.
    assert (booster.getMaxDepth(), booster.getNumTrees) == (best.max_depth, best.num_trees + 1)


def test_split_is_independent_of_partitioning(spark):
    rows = _rows(spark)
    one = training.train_test_split(rows.coalesce(1), 5).select("id", "split", "fold").collect()
    many = training.train_test_split(rows.repartition(7), 5).select("id", "split", "fold").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    share = sum(r["split"] == "test" for r in one) / len(one)
    assert 0.1 < share < 0.3


def test_split_shares_on_training_rows(spark, medium):
    import math

    from hammerprice.jobs import models

    rows = models.train_test_split(spark, medium, "with_market", seed=7, folds=5).cache()
    n = rows.count()
    test = rows.where(F.col("split") == "test").count()
    assert abs(test / n - 0.2) <= 3 * math.sqrt(0.16 / n)
    m = n - test
    bound = 3 * math.sqrt(0.2 * 0.8 / m)
    for r in rows.where(F.col("split") == "train").groupBy("fold").count().collect():
        assert 0 <= r["fold"] < 5 and abs(r["count"] / m - 0.2) <= bound
    assert rows.where((F.col("split") == "test") & F.col("fold").isNotNull()).count() == 0
    other = models.train_test_split(spark, medium, "with_market", seed=8, folds=5)
    assert other.join(rows, ["id", "split"], "left_anti").count() > 0
