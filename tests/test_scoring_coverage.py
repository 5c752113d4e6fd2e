"""Every request body is either scored or rejected with a reason."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hammerprice.jobs import models
from hammerprice.operators import training
from hammerprice.session import materialize, scratch_path
from hammerprice.sources.store import TableStore
from hammerprice.sources.tables import read_table


@pytest.fixture(scope="module")
def saved(spark, medium):
    """One quick model per variant, saved under all registered versions."""
    tables, store = models.stores(spark, medium, scratch_path(spark, "coverage"))
    registry = tables.read("model_scores")
    for variant in ("with_market", "without_market"):
        rows = materialize(models.split_rows(spark, medium, variant), "rows")
        model = training.fit_price_model(rows, variant, training.BoostParams(0.1, 3, 3), 7)
        artifact = store.save(model, rows.limit(5), "first", variant, 0)
        store.link_all(registry.where(F.col("environment") == variant).select(
            F.col("id").alias("registry_id"), F.col("path").alias("version"), F.lit(variant).alias("variant"), F.lit(artifact).alias("artifact")))
    return store, registry


def test_report_stores_its_rejects(spark, medium, saved):
    store, _ = saved
    root = store.root.removesuffix("/models")
    reported = models.explained_price_report(spark, medium, root).select(F.col("request_id").cast("string"))
    rejects = TableStore(spark, f"{root}/tables").read("ingest_rejects")
    assert rejects.where("stage = 'validation' AND reason = 'year out_of_range'").count() > 0
    every = reported.union(rejects.select("item")).distinct()
    assert every.count() == read_table(spark, medium, "request_bodies").select("request_id").distinct().count()
    assert reported.join(rejects, reported.request_id == rejects.item).count() == 0
