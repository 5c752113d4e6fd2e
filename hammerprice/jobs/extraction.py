"""Listing extraction jobs over landed fragments and whole pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hammerprice.operators import extract
from hammerprice.operators import fragments as page_fragments
from hammerprice.sources.store import store_rejects
from hammerprice.sources.tables import read_table


def _fragments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_fragments")


def parse_listings(spark: SparkSession, folder: str, legacy: bool = False) -> DataFrame:
    return extract.parse_listings(_fragments(spark, folder), legacy)


def parse_listings_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows as the old extraction wrote them: no colours, and the first five digits as postal code."""
    return parse_listings(spark, folder, legacy=True)


def extract_location_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return extract_location(spark, folder, legacy=True)


def extract_detail_fields(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_detail_fields(_fragments(spark, folder))


def extract_make(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_make(_fragments(spark, folder))


def extract_model(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_model(_fragments(spark, folder))


def extract_mileage(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_mileage(_fragments(spark, folder))


def extract_location(spark: SparkSession, folder: str, legacy: bool = False) -> DataFrame:
    return extract.extract_location(_fragments(spark, folder), legacy)


def normalize_title_status(spark: SparkSession, folder: str) -> DataFrame:
    return extract.normalize_title_status(_fragments(spark, folder))


def normalize_engine(spark: SparkSession, folder: str) -> DataFrame:
    return extract.normalize_engine(_fragments(spark, folder))


def normalize_transmission(spark: SparkSession, folder: str) -> DataFrame:
    return extract.normalize_transmission(_fragments(spark, folder))


def extract_colors(spark: SparkSession, folder: str, legacy: bool = False) -> DataFrame:
    return extract.extract_colors(_fragments(spark, folder), legacy)


def extract_sale_result(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_sale_result(_fragments(spark, folder))


def extract_num_bids(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_num_bids(_fragments(spark, folder))


def flag_reserve(spark: SparkSession, folder: str) -> DataFrame:
    return extract.flag_reserve(_fragments(spark, folder))


def extract_model_year(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_model_year(_fragments(spark, folder))


def extract_auction_date(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_auction_date(_fragments(spark, folder))


def extraction_health(spark: SparkSession, folder: str) -> DataFrame:
    """How many pages of each month lack each field, to notice when the site's pages change."""
    return extract.extraction_health(_fragments(spark, folder))


def extract_page_fragments(spark: SparkSession, folder: str) -> DataFrame:
    return page_fragments.extract_page_fragments(read_table(spark, folder, "listing_pages"))


def listings_from_pages(spark: SparkSession, folder: str, rejects_root: str | None = None) -> DataFrame:
    """Listing rows of complete pages; the others are stored as rejects that name the missing fragment."""
    accepted, rejected = page_fragments.listings_from_pages(read_table(spark, folder, "listing_pages"), write_once=True)
    store_rejects(spark, rejected, rejects_root)
    return accepted
