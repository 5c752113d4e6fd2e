"""Backtests, price ranges and price drivers keep to what they may know, and add up."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hammerprice.jobs import models
from hammerprice.operators import training

QUICK = training.BoostParams(learning_rate=0.3, max_depth=3, num_trees=5)


@pytest.fixture(scope="module")
def rows(spark, medium):
    return models.split_rows(spark, medium).cache()


def test_backtest_equals_separate_fits_and_ignores_the_future(rows):
    dated = rows.withColumn("sold_year", (F.col("id") % 4 + 2000).cast("int"))
    found = training.backtest_price_model(dated, "with_market", QUICK)
    assert [r[0] for r in found] == [2001, 2002, 2003]
    for year, n_train, n_test, rmse, mean_rmse in found:
        earlier, test = dated.where(F.col("sold_year") < year), dated.where(F.col("sold_year") == year)
        assert (n_train, n_test) == (earlier.count(), test.count())
        mean = earlier.agg(F.avg("price")).first()[0]
        assert mean_rmse == pytest.approx(math.sqrt(test.agg(F.avg(F.pow(F.col("price") - mean, 2))).first()[0]))
        if year == 2002:
            alone = training.fit_price_model(earlier, "with_market", QUICK, 7, validate=False)
            assert rmse == pytest.approx(training.evaluate_rmse(alone.transform(test)), rel=1e-6)
    changed = dated.withColumn("price", F.when(F.col("sold_year") == 2003, F.col("price") * 10).otherwise(F.col("price")))
    again = training.backtest_price_model(changed, "with_market", QUICK)
    assert [r[3] for r in again[:2]] == pytest.approx([r[3] for r in found[:2]])
    assert training.backtest_price_model(dated.where("sold_year = 2000"), "with_market", QUICK) == []


def test_ranges_cover_their_share_and_know_no_test_price(rows):
    ranges = {r.id: r for r in training.price_ranges(rows, "with_market", models.RANGE_FIT, 7, 0.8).collect()}
    assert len(ranges) == rows.where("split = 'test'").count() >= 300
    assert all(r.low <= r.prediction <= r.high for r in ranges.values())
    assert abs(sum(r.low <= r.price <= r.high for r in ranges.values()) / len(ranges) - 0.8) < 0.1
    changed = rows.withColumn("price", F.when(F.col("split") == "test", F.lit(1.0)).otherwise(F.col("price")))
    for r in training.price_ranges(changed, "with_market", models.RANGE_FIT, 7, 0.8).collect():
        assert (r.low, r.high) == pytest.approx((ranges[r.id].low, ranges[r.id].high))


def test_drivers_add_up_to_the_mean_prediction(spark, medium):
    drivers = {r.feature: r for r in models.price_drivers(spark, medium, "without_market", params=QUICK).collect()}
    mean = models.fit_price_model(spark, medium, "without_market", params=QUICK).agg(F.avg("prediction")).first()[0]
    assert sum(r.mean_dollars for r in drivers.values()) == pytest.approx(mean, rel=1e-6)
    assert drivers["Market"].mean_size == 0 and drivers["Base"].rank is None
    assert sorted(r.rank for r in drivers.values() if r.rank) == list(range(1, 12))
    assert all(r.mean_size >= abs(r.mean_dollars) - 1e-9 for r in drivers.values())
