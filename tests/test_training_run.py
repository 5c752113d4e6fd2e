"""A whole training run: tuned fit, held-out RMSE, saved model and background, then the registry row."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hammerprice.jobs import models
from hammerprice.operators.dataset import check_variant
from hammerprice.session import scratch_path
from hammerprice.sources.tables import read_table

# Small bounds keep the search to shallow, short ensembles.
BOUNDS = {"depth_bounds": (2, 4), "tree_bounds": (5, 9)}
AS_OF = dt.date(2026, 12, 31)


def test_train_save_register_and_reload(spark, medium):
    root = scratch_path(spark, "training-run")
    run = models.train_and_register(spark, medium, "with_market", seed=3, as_of=AS_OF, root=root, draws=2,
                                    folds=2, **BOUNDS)
    row = run.registry_row.collect()
    assert len(row) == 1
    stored_max = read_table(spark, medium, "model_scores").agg(F.max("id")).first()[0]
    assert row[0]["id"] == stored_max + 1
    assert (row[0]["path"], row[0]["environment"]) == ("12-31-2026", "with_market")
    assert float(row[0]["test_score"]) == pytest.approx(run.rmse)
    assert run.rmse < run.baseline_rmse
    assert len(run.results) == 8

    _, store = models.stores(spark, medium, root)
    resolved = store.resolved().where(F.col("version") == "12-31-2026").collect()
    assert [(r["variant"], r["registry_id"]) for r in resolved] == [("with_market", row[0]["id"])]
    assert 0 < store.background(resolved[0]["artifact"]).count() <= 100
    rows = models.training_set(spark, medium, "with_market")
    before = run.model.transform(rows).select("id", F.col("prediction").alias("a"))
    after = store.load(resolved[0]["artifact"]).transform(rows).select("id", F.col("prediction").alias("b"))
    assert before.join(after, "id").where(F.abs(F.col("a") - F.col("b")) > 1e-9).count() == 0

    again = models.train_and_register(spark, medium, "with_market", seed=3, as_of=AS_OF, root=root, draws=1,
                                      folds=2, **BOUNDS)
    second = again.registry_row.first()
    assert second["id"] == row[0]["id"] + 1
    latest = store.resolved().where(F.col("version") == "12-31-2026").first()
    assert latest["registry_id"] == second["id"] and latest["artifact"] != resolved[0]["artifact"]


def test_unknown_variant_is_refused():
    with pytest.raises(ValueError):
        check_variant("with_markets")


def test_persisted_model_takes_the_next_registry_id(spark, medium):
    saved = models.persist_model(spark, medium).first()
    assert saved["registry_id"] == read_table(spark, medium, "model_scores").agg(F.max("id")).first()[0] + 1
    assert saved["rows_compared"] > 0 and saved["max_abs_diff"] < 1e-9 and 0 < saved["background_rows"] <= 100
