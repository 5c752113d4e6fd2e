"""Readers for the stored and landed tables, and the typed listing view."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice import schemas
from hammerprice.functions.dates import parse_sale_date
from hammerprice.functions.numbers import to_decimal_double, to_integer


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``: a Parquet file or folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one table with its declared schema, optionally only some columns.

    The schema is declared rather than inferred, and the projection is applied
    directly on the scan so Parquet reads only those columns.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def typed_listings(listings: DataFrame) -> DataFrame:
    """Stored listings, all text, as a typed table.

    mileage and price become doubles when they read as decimal numbers,
    num_bids and year integers, date a real calendar date read as M-d-yyyy.
    Anything else becomes NULL; other columns pass through verbatim.
    """
    return listings.select(
        "id", "make", "model",
        to_decimal_double(F.col("mileage")).alias("mileage"),
        "vin", "title_status", "location", "engine", "drivetrain", "transmission", "body_style",
        "exterior_color", "interior_color",
        to_decimal_double(F.col("price")).alias("price"),
        "sold_type",
        to_integer(F.col("num_bids")).alias("num_bids"),
        "y_n_reserve",
        to_integer(F.col("year")).alias("year"),
        parse_sale_date(F.col("date")).alias("date"),
        "url",
    )
