"""Landed records that can't be used, each with the first reason that applies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.operators import requests, valuation
from hammerprice.operators.fragments import extract_page_fragments, first_missing_fragment


def unusable_requests(bodies: DataFrame, responses: DataFrame) -> DataFrame:
    """(request_id, reason) of requests that can't be priced: no JSON object, no valuation of their VIN, or no number."""
    parsed = requests.prepared_requests(requests.parse_request_bodies(bodies))
    looked = valuation.lookup_valuations(parsed, responses).select(
        "request_id", "found", (F.col("market_value_mean").isNull() | F.col("market_value_std").isNull()).alias("no_value"))
    reason = (F.when(~F.col("is_object"), "bad_json").when(~F.col("found"), "no_valuation")
              .when(F.col("mileage").isNull() | F.col("year").isNull() | F.col("no_value"), "missing_number"))
    return parsed.join(looked, "request_id", "left").select("request_id", reason.alias("reason")).where("reason IS NOT NULL")


def rejected_records(responses: DataFrame, pages: DataFrame, bodies: DataFrame) -> DataFrame:
    """(source, record, reason) of unusable valuation replies, auction pages and scoring requests.

    A page's reason is its first missing fragment.
    """
    cut = extract_page_fragments(pages).select("fetch_id", first_missing_fragment().alias("reason")).where("reason IS NOT NULL")
    found = [("valuation_responses", "seq", valuation.valuation_rejects(responses)), ("listing_pages", "fetch_id", cut),
             ("request_bodies", "request_id", unusable_requests(bodies, responses))]
    parts = [rows.select(F.lit(source).alias("source"), F.col(key).alias("record"), "reason") for source, key, rows in found]
    # Repeated deliveries of a record are one record.
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()
