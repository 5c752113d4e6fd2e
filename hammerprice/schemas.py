"""Declared schemas of the stored and landed tables.

Stored tables keep every value but the integer key as text, in the column order
their rows are appended in.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

LISTING_FIELDS = [
    "make", "model", "mileage", "vin", "title_status", "location", "engine", "drivetrain",
    "transmission", "body_style", "exterior_color", "interior_color", "price", "sold_type",
    "num_bids", "y_n_reserve", "year", "date",
]
LISTING_COLUMNS = ["id", *LISTING_FIELDS, "url"]

LISTINGS = T.StructType(
    [T.StructField("id", T.LongType())] + [T.StructField(c, S) for c in LISTING_FIELDS + ["url"]]
)

VALUATION_COLUMNS = ["id", "vin", "market_value_mean", "market_value_std", "count", "count_over_days"]
VALUATIONS = T.StructType(
    [T.StructField("id", T.LongType())] + [T.StructField(c, S) for c in VALUATION_COLUMNS[1:]]
)

MODEL_SCORE_COLUMNS = ["id", "path", "test_score", "environment"]
MODEL_SCORES = T.StructType(
    [T.StructField("id", T.LongType())] + [T.StructField(c, S) for c in MODEL_SCORE_COLUMNS[1:]]
)

VALUATION_RESPONSES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("vin", S),
    T.StructField("mileage", S),
    T.StructField("num_days", T.IntegerType()),
    T.StructField("body", S),
    T.StructField("landed_at", T.TimestampType()),
])

FRAGMENT_COLUMNS = ["details", "price_html", "notes_html", "title_html", "date_text"]
LISTING_FRAGMENTS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", S),
        T.StructField("fetched_at", T.TimestampType()),
    ]
    + [T.StructField(c, S) for c in FRAGMENT_COLUMNS]
)

LISTING_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", S),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", S),
])

INDEX_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page_number", T.IntegerType()),
    T.StructField("crawled_at", T.TimestampType()),
    T.StructField("html", S),
])

REQUEST_BODIES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", S),
])

MARKET_PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
MARKET_QUOTES = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in MARKET_PRICE_COLUMNS]
    + [T.StructField("volume", T.LongType())]
)

INGEST_REJECTS = T.StructType([
    T.StructField("stage", S),
    T.StructField("item", S),
    T.StructField("reason", S),
])

# Unusable landed records: table, value of its first column, first reason.
REJECTED_RECORDS = T.StructType([
    T.StructField("source", S),
    T.StructField("record", T.LongType()),
    T.StructField("reason", S),
])

TABLES = {
    "listings": LISTINGS,
    "valuations": VALUATIONS,
    "model_scores": MODEL_SCORES,
    "valuation_responses": VALUATION_RESPONSES,
    "listing_fragments": LISTING_FRAGMENTS,
    "listing_pages": LISTING_PAGES,
    "index_pages": INDEX_PAGES,
    "request_bodies": REQUEST_BODIES,
    "market_quotes": MARKET_QUOTES,
    "ingest_rejects": INGEST_REJECTS,
    "rejected_records": REJECTED_RECORDS,
}

# Which valuation reply became which stored valuation.
APPENDED_REPLIES = T.StructType([T.StructField("seq", T.LongType()), *VALUATIONS.fields])
