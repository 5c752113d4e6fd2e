"""Appending jobs run again and again on one store: nothing is lost and nothing comes twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hammerprice import session
from hammerprice.jobs import ingestion, models
from hammerprice.sources.store import TableStore
from hammerprice.sources.tables import read_table


def test_later_valuation_replies_are_appended(spark, small):
    root = session.scratch_path(spark, "store")
    landed = session.scratch_path(spark, "landed")
    replies = read_table(spark, small, "valuation_responses")
    for name in ("valuations",):
        read_table(spark, small, name).write.parquet(os.path.join(landed, f"{name}.parquet"))
    appended = []
    for part in range(3):
        replies.where(F.col("seq") % 3 == part).write.mode("append").parquet(os.path.join(landed, "valuation_responses.parquet"))
        appended.append(ingestion.append_valuations(spark, landed, root).count())
    assert min(appended) > 0 and ingestion.append_valuations(spark, landed, root).count() == 0
    stored = TableStore(spark, root, landed).read("valuations")
    assert sum(appended) == ingestion.append_valuations(spark, small).count()
    assert stored.count() == sum(appended) + read_table(spark, small, "valuations").count() == stored.select("id").distinct().count()


def test_same_day_scores_get_new_ids(spark, small):
    root = session.scratch_path(spark, "store")
    ids = [models.append_model_score(spark, small, rmse=100.0 + i, root=root).first().id for i in range(3)]
    stored = models.stores(spark, small, root)[0].read("model_scores")
    assert ids == list(range(ids[0], ids[0] + 3))
    assert stored.where(F.col("id").isin(ids)).count() == 3


@pytest.mark.parametrize("master, local", [("local", True), ("local[4]", True), ("local-cluster[2,1,512]", False), ("yarn", False), ("spark://host:7077", False)])
def test_only_local_runs_get_a_folder_of_their_own(master, local):
    assert session.is_local(master) == local


def test_cluster_without_shared_folder_is_refused():
    class Context:
        master = "yarn"
        getConf = staticmethod(dict)
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(Session)


def test_stores_keep_their_books_without_python_on_the_executors(spark, small, monkeypatch):
    root = session.scratch_path(spark, "store")
    monkeypatch.setattr(type(spark.sparkContext), "parallelize", lambda *_: pytest.fail("needs Python workers"))
    tables, saved = models.stores(spark, small, root)
    tables.write_batch("model_scores", "first", tables.read("model_scores").limit(2))
    tables.commit("first")
    saved.link("a", "with_market", 1, "somewhere")
    assert tables.batch("model_scores", "first").count() == 2 and tables.is_committed("first")
    assert saved.resolved().first().artifact == "somewhere"
