"""Training sets: join valuations, pick one row per vehicle, clean and type features.

Picking the first (listing, valuation) pair per VIN never materialises the
many-to-many join: the lowest listing id and the lowest valuation id of a VIN
are each found by a partial (map-side) aggregation, so a VIN that holds a
large share of all rows costs no more than any other, and only the picked
rows are joined back by their unique ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.operators.market import DEFAULT_AS_OF, DEFAULT_START, daily_market_index, with_market_level

VARIANTS = ("with_market", "without_market")
VALUATION_VALUES = ["market_value_mean", "market_value_std", "count", "count_over_days"]
MARKET_FEATURES = ["market_value_mean", "market_value_std", "count_over_days", "adj_close"]
TEXT_FEATURES = ["make", "model", "engine", "title_status", "drivetrain", "transmission", "body_style", "y_n_reserve"]
BASE_NUMERIC = ["mileage", "year"]


def check_variant(variant: str) -> str:
    if variant not in VARIANTS:
        raise ValueError(f"unknown model variant {variant!r}; expected one of {VARIANTS}")
    return variant


def numeric_features(variant: str) -> list[str]:
    check_variant(variant)
    return BASE_NUMERIC + (MARKET_FEATURES if variant == "with_market" else [])


def feature_columns(variant: str) -> list[str]:
    """Output columns of a variant's training set, in order (after id)."""
    return TEXT_FEATURES + numeric_features(variant) + ["price"]


def join_valuations(listings: DataFrame, valuations: DataFrame) -> DataFrame:
    """Every (listing, valuation) pair of the same VIN; NULL VINs never match."""
    vals = valuations.select(F.col("id").alias("valuation_id"), "vin", *VALUATION_VALUES)
    return listings.select("id", "vin").join(vals, "vin", "inner").select(
        "id", "valuation_id", "vin", *VALUATION_VALUES)


def dedup_by_vin(listings: DataFrame, valuations: DataFrame | None = None, joined: bool = True) -> DataFrame:
    """The listing (and valuation) that stands for each VIN.

    joined: the pair with the lowest listing id, then the lowest valuation id,
    among VINs present in both tables. Not joined: the lowest listing id per
    VIN value, with all NULL VINs forming one group.
    """
    first_listing = listings.groupBy("vin").agg(F.min("id").alias("id"))
    if not joined:
        return first_listing.select("vin", "id", F.lit(None).cast("bigint").alias("valuation_id"))
    first_valuation = valuations.where(F.col("vin").isNotNull()).groupBy("vin").agg(
        F.min("id").alias("valuation_id"))
    return first_listing.where(F.col("vin").isNotNull()).join(first_valuation, "vin", "inner").select(
        "vin", "id", "valuation_id")


def _clean(rows: DataFrame, variant: str) -> DataFrame:
    """'None' text to NULL, drop incomplete rows, then type the numbers and drop failed casts."""
    numeric = numeric_features(variant) + ["price"]
    text_cols = [c for c in TEXT_FEATURES + numeric if dict(rows.dtypes)[c] == "string"]
    nulled = rows.select("id", *[
        (F.nullif(F.col(c), F.lit("None")) if c in text_cols else F.col(c)).alias(c)
        for c in TEXT_FEATURES + numeric
    ]).dropna("any")
    typed = nulled.select("id", *TEXT_FEATURES, *[F.col(c).try_cast("double").alias(c) for c in numeric])
    return typed.dropna("any").select("id", *feature_columns(variant))


def clean_feature_rows(spark, listings: DataFrame, valuations: DataFrame, quotes: DataFrame, variant: str,
                       start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A variant's training rows: one per vehicle, cleaned and typed."""
    check_variant(variant)
    cols = ["id", *TEXT_FEATURES, "mileage", "year", "price"]
    if variant == "without_market":
        picked = dedup_by_vin(listings, joined=False).select("id")
        rows = picked.join(listings.select(*cols), "id")
        return _clean(rows, variant)
    picked = dedup_by_vin(listings, valuations, joined=True)
    vals = valuations.select(F.col("id").alias("valuation_id"), "market_value_mean", "market_value_std",
                             "count_over_days")
    rows = picked.select("id", "valuation_id").join(listings.select(*cols, "date"), "id").join(vals, "valuation_id")
    daily = daily_market_index(spark, quotes, start, as_of)
    return _clean(with_market_level(rows, daily, start, as_of), variant)


def training_set(spark, listings: DataFrame, valuations: DataFrame, quotes: DataFrame, variant: str,
                 start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Flagship: the training rows of one model variant."""
    return clean_feature_rows(spark, listings, valuations, quotes, variant, start, as_of)
