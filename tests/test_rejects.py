"""Landed rows that a job can't use are stored with the reason."""

from __future__ import annotations

import pytest

from hammerprice.jobs import extraction, ingestion, models
from hammerprice.session import scratch_path
from hammerprice.sources.store import TableStore
from hammerprice.sources.tables import read_table


@pytest.mark.parametrize("job, table, stage, reason", [
    (ingestion.load_requests, "request_bodies", "request", "bad_json"),
    (ingestion.load_valuations, "valuation_responses", "valuation", "null_count"),
    (extraction.listings_from_pages, "listing_pages", "page", "details"),
])
def test_rejects_are_stored(spark, medium, job, table, stage, reason):
    root = scratch_path(spark, "rejects")
    kept = job(spark, medium, root).count()
    rejects = TableStore(spark, root).read("ingest_rejects")
    assert kept + rejects.count() == read_table(spark, medium, table).count()
    assert rejects.where((rejects.stage == stage) & (rejects.reason == reason)).count() > 0
    # A second run finds the same rows and stores none again.
    first = rejects.count()
    job(spark, medium, root)
    assert TableStore(spark, root).read("ingest_rejects").count() == first


def test_scoring_stores_its_rejects(spark, small):
    # No model is saved here, so each request is a reject.
    for job in (models.score_requests, models.score_with_version):
        root = scratch_path(spark, "unscored")
        assert job(spark, small, root).count() == 0
        rejects = TableStore(spark, f"{root}/tables").read("ingest_rejects")
        assert rejects.select("item").distinct().count() == read_table(spark, small, "request_bodies").count()
