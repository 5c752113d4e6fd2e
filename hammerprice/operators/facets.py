"""Choices offered by the pricing form: sorted distinct values of listing fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FACETS = ["make", "model", "engine", "title_status", "drivetrain", "transmission", "body_style", "y_n_reserve"]


def listing_facets(listings: DataFrame) -> DataFrame:
    """One row per facet and distinct value (NULL included, last), numbered in code-point order.

    One scan feeds all facets; the distinct is a partial aggregation, so only
    distinct values are shuffled, and the numbering window is partitioned by facet
    over those few values.
    """
    values = listings.select(*FACETS).unpivot([], FACETS, "facet", "value").distinct()
    # Spark orders strings by UTF-8 bytes, which is the same as code-point order.
    order = Window.partitionBy("facet").orderBy(F.col("value").asc_nulls_last())
    return values.select("facet", "value", F.row_number().over(order).alias("position"))
