"""Stored corrections, and stored URLs that a filter of the candidates lets through."""

from __future__ import annotations

from pyspark.sql import functions as F

from hammerprice.jobs import ingestion
from hammerprice.operators import ingest
from hammerprice.session import scratch_path
from hammerprice.sources.store import TableStore
from hammerprice.sources.tables import read_table


def test_repaired_listings_replace_the_old_rows(spark, medium):
    root = scratch_path(spark, "repair")
    repaired = ingestion.repair_listings(spark, medium, root).cache()
    assert repaired.count() > 0
    stored = TableStore(spark, root, medium).read("listings")
    old = read_table(spark, medium, "listings")
    assert stored.count() == old.count() and stored.select("id").distinct().count() == old.select("id").distinct().count()
    assert stored.join(repaired.select("id"), "id", "left_semi").exceptAll(repaired).count() == 0
    assert stored.exceptAll(repaired).exceptAll(old).count() == 0
    assert ingestion.repair_listings(spark, medium, root).count() == 0


def test_filter_keeps_matching_urls_and_few_others(spark):
    url = lambda n: F.concat(F.lit("https://a.example/"), n.cast("string")).alias("url")
    stored = spark.range(100_000).select(url(F.col("id")))
    candidates = spark.range(99_900, 100_400).select(url(F.col("id")), F.lit(1).alias("page_id"))
    matches = ingest.stored_matches(candidates, stored)
    found = {r.url for r in matches.collect()}
    assert {f"https://a.example/{n}" for n in range(99_900, 100_000)} <= found and len(found) < 3_000
    new = ingest.new_listing_urls(candidates.unionByName(candidates), stored)
    assert new.count() == 800 and new.distinct().count() == 400
    # The filter stands below the exchange of the stored URLs.
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "bit_get" in plan or "subquery" in plan.lower()
    assert ingest.new_listing_urls(candidates.limit(0), stored).count() == 0
