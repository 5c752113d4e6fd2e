"""Jobs over the stored tables: typed view, facets, registry, market series, training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.operators import dataset, deals, facets, market, registry, requests
from hammerprice.sources.tables import read_table, typed_listings as typed_view


def _quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "market_quotes")


def typed_listings(spark: SparkSession, folder: str) -> DataFrame:
    return typed_view(read_table(spark, folder, "listings"))


def listing_facets(spark: SparkSession, folder: str) -> DataFrame:
    return facets.listing_facets(read_table(spark, folder, "listings"))


def model_versions(spark: SparkSession, folder: str) -> DataFrame:
    return registry.model_versions(read_table(spark, folder, "model_scores", ["path"]))


def best_model_per_variant(spark: SparkSession, folder: str) -> DataFrame:
    return registry.best_model_per_variant(read_table(spark, folder, "model_scores"))


def load_market_index(spark: SparkSession, folder: str, start=market.DEFAULT_START,
                      as_of=market.DEFAULT_AS_OF) -> DataFrame:
    return market.load_market_index(_quotes(spark, folder), start, as_of)


def market_first_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return market.market_first_per_day(_quotes(spark, folder))


def market_calendar(spark: SparkSession, folder: str, start=market.DEFAULT_START,
                    as_of=market.DEFAULT_AS_OF) -> DataFrame:
    return market.market_calendar(spark, _quotes(spark, folder), start, as_of)


def market_seed_first_day(spark: SparkSession, folder: str, start=market.DEFAULT_START,
                          as_of=market.DEFAULT_AS_OF) -> DataFrame:
    return market.market_seed_first_day(market.market_calendar(spark, _quotes(spark, folder), start, as_of))


def market_forward_fill(spark: SparkSession, folder: str, start=market.DEFAULT_START,
                        as_of=market.DEFAULT_AS_OF) -> DataFrame:
    seeded = market.market_seed_first_day(market.market_calendar(spark, _quotes(spark, folder), start, as_of))
    return market.market_forward_fill(seeded)


def daily_market_index(spark: SparkSession, folder: str, start=market.DEFAULT_START,
                       as_of=market.DEFAULT_AS_OF) -> DataFrame:
    return market.daily_market_index(spark, _quotes(spark, folder), start, as_of)


def join_market_by_date(spark: SparkSession, folder: str, start=market.DEFAULT_START,
                        as_of=market.DEFAULT_AS_OF) -> DataFrame:
    daily = market.daily_market_index(spark, _quotes(spark, folder), start, as_of)
    return market.join_market_by_date(read_table(spark, folder, "listings", ["id", "date"]), daily, start, as_of)


def join_valuations(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.join_valuations(read_table(spark, folder, "listings"), read_table(spark, folder, "valuations"))


def dedup_by_vin(spark: SparkSession, folder: str, joined: bool = True) -> DataFrame:
    return dataset.dedup_by_vin(read_table(spark, folder, "listings"), read_table(spark, folder, "valuations"),
                                joined)


def training_set(spark: SparkSession, folder: str, variant: str, as_of=market.DEFAULT_AS_OF) -> DataFrame:
    return dataset.training_set(spark, read_table(spark, folder, "listings"),
                                read_table(spark, folder, "valuations"), _quotes(spark, folder), variant,
                                as_of=as_of)


def training_set_with_market(spark: SparkSession, folder: str) -> DataFrame:
    return training_set(spark, folder, "with_market")


def training_set_without_market(spark: SparkSession, folder: str) -> DataFrame:
    return training_set(spark, folder, "without_market")


def clean_feature_rows(spark: SparkSession, folder: str, variant: str = "with_market") -> DataFrame:
    """Feature rows of a variant, tagged with the variant name."""
    rows = training_set(spark, folder, variant)
    return rows.select("id", F.lit(variant).alias("variant"))


def good_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Auctions that sold below their vehicle's market value."""
    return deals.good_deals(read_table(spark, folder, "listings"), read_table(spark, folder, "valuations"))


def make_price_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Auctions, share sold and median price of each make by month."""
    return deals.make_price_trends(read_table(spark, folder, "listings"))


def training_rows_per_vin_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many stored rows stand behind each vehicle's one training row."""
    return deals.training_rows_per_vin(
        read_table(spark, folder, "listings"), read_table(spark, folder, "valuations"), training_set_with_market(spark, folder))


def resale_gains(spark: SparkSession, folder: str) -> DataFrame:
    """What each resale of a vehicle gained or lost since its last sale."""
    return deals.resale_gains(read_table(spark, folder, "listings"))


def comparable_sales(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The past sales that are nearest to the car of each scoring request."""
    asked = requests.prepared_requests(requests.load_requests(read_table(spark, folder, "request_bodies")))
    return deals.comparable_sales(asked, read_table(spark, folder, "listings"), k)
