"""Comparable sales on ties, and the jobs that store what they find only once."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hammerprice.jobs import extraction, ingestion
from hammerprice.operators import deals
from hammerprice.session import scratch_path
from hammerprice.sources.store import TableStore
from hammerprice.sources.tables import read_table


def test_comparable_sales_equal_a_full_comparison(spark):
    # One model holds nearly all sales, with few years and mileages, so that ties are common.
    rng = random.Random(5)
    sales = [(i, "Audi", "A4" if rng.random() < 0.9 else "A6", str(rng.randint(2000, 2005)), str(100 * rng.randint(0, 12)),
              str(rng.randint(1, 99)), "Sold For", f"u{i}") for i in range(400)]
    listings = spark.createDataFrame(sales, "id long, make string, model string, year string, mileage string, price string, sold_type string, url string")
    asked = [(r, "Audi", rng.choice(["A4", "A6", "A8"]), float(rng.randint(1998, 2008)), 50.0 * rng.randint(0, 30)) for r in range(60)]
    requests = spark.createDataFrame([*asked, (99, None, "A4", 2001.0, 1.0)], "request_id long, make string, model string, year double, mileage double")
    for k in (1, 7, 1000):
        expected = set()
        for r, _, model, year, mileage in asked:
            near = sorted((abs(float(s[3]) - year), abs(float(s[4]) - mileage), -s[0]) for s in sales if s[2] == model)
            expected |= {(r, n, -i, y, m) for n, (y, m, i) in enumerate(near[:k], 1)}
        got = deals.comparable_sales(requests, listings, k).collect()
        assert {(x.request_id, x.rank, x.id, x.year_gap, x.mileage_gap) for x in got} == expected and len(got) == len(expected)


def test_resale_gains_follow_each_vehicle(spark):
    sale = lambda i, vin, price, date, mileage, kind="Sold For", url=None: (i, vin, price, date, mileage, kind, url or f"u{i}")
    rows = [sale(1, "A", "100", "1-2-2020", "10"), sale(2, "A", "150", "1-12-2020", "None"), sale(3, "A", "120", "1-12-2020", "50"),
            sale(4, "A", "900", "2-1-2020", "60", "Bid To"), sale(5, "a", "1", "1-1-2021", "1"), sale(6, "A", "100", "1-2-2020", "10", url="u1"),
            sale(7, "None", "5", "1-1-2020", "1"), sale(8, "None", "6", "1-2-2020", "1"), sale(9, None, "6", "1-2-2020", "1"), sale(10, "A", "7", "2-30-2020", "1")]
    listings = spark.createDataFrame(rows, "id long, vin string, price string, date string, mileage string, sold_type string, url string")
    assert [tuple(r) for r in deals.resale_gains(listings).orderBy("id").collect()] == [
        (2, 1, "A", 10, 150.0, 50.0, 0.5, None), (3, 2, "A", 0, 120.0, -30.0, -0.2, None)]


def test_health_counts_every_fetch_once_per_field(spark, medium):
    health = extraction.extraction_health(spark, medium).groupBy("field").agg(F.sum("pages").alias("pages")).collect()
    fetches = read_table(spark, medium, "listing_fragments").select("fetch_id").distinct().count()
    assert len(health) == 18 and {r.pages for r in health} == {fetches}


def test_retried_valuations_are_appended_once(spark, medium):
    root = scratch_path(spark, "retry")
    before = ingestion.waiting_lookups(spark, medium, root).select("vin").distinct().count()
    added = ingestion.retry_valuations(spark, medium, root).cache()
    assert added.count() > 0
    assert ingestion.retry_valuations(spark, medium, root).count() == 0
    after = ingestion.waiting_lookups(spark, medium, root)
    assert after.join(added, "vin", "left_semi").count() == 0 and after.select("vin").distinct().count() < before


def test_rejected_records_are_stored_once(spark, medium):
    root = scratch_path(spark, "records")
    first = ingestion.rejected_records(spark, medium, root).cache()
    assert ingestion.rejected_records(spark, medium, root).exceptAll(first).count() == 0
    assert TableStore(spark, root).read("rejected_records").count() == first.count() == first.select("source", "record").distinct().count()
    rejected = {r.source: r["count"] for r in first.groupBy("source").count().collect()}
    usable = {"valuation_responses": ingestion.load_valuations(spark, medium).count(),
              "listing_pages": extraction.listings_from_pages(spark, medium).count()}
    for source, n in usable.items():
        assert n + rejected[source] == read_table(spark, medium, source).count()
    reasons = {r.reason for r in first.where("source = 'request_bodies'").select("reason").distinct().collect()}
    assert reasons == {"bad_json", "no_valuation", "missing_number"}
