"""The nightly ingest: new ids follow the stored ones, and a rerun of a crawl appends nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from hammerprice.jobs import ingestion
from hammerprice.session import scratch_path
from hammerprice.sources.tables import read_table


def test_rerun_appends_nothing_and_ids_are_consecutive(spark, small):
    root = scratch_path(spark, "ingest-test")
    first = ingestion.run_nightly(spark, small, store_root=root)
    listings = first.listings.collect()
    assert listings, "the latest crawl offers unseen auctions"
    stored_max = read_table(spark, small, "listings").agg(F.max("id")).first()[0]
    by_url = sorted(listings, key=lambda r: r["url"].encode())
    assert [r["id"] for r in by_url] == list(range(stored_max + 1, stored_max + 1 + len(listings)))
    stored_urls = {r["url"] for r in read_table(spark, small, "listings", ["url"]).collect()}
    assert not stored_urls & {r["url"] for r in listings}
    valuation_ids = [r["id"] for r in first.valuations.collect()]
    assert len(set(valuation_ids)) == len(valuation_ids)
    rejected = {r["item"] for r in first.rejects.where(F.col("stage") == "page").collect()}
    assert not rejected & {r["url"] for r in listings}

    again = ingestion.run_nightly(spark, small, store_root=root)
    assert again.listings.count() == 0
    assert again.valuations.count() == 0
