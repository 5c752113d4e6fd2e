"""Daily stock index series: load, collapse overlaps, calendar, seed and forward fill.

The filled series has one row per calendar day between two dates, so its size
is known before any data is read (about 365 rows a year). The windows that
seed and carry values forward therefore run over a bounded, day-sized table,
and joins against it broadcast that table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hammerprice.functions.dates import parse_sale_date
from hammerprice.schemas import MARKET_PRICE_COLUMNS

DEFAULT_START = dt.date(2019, 1, 1)
DEFAULT_AS_OF = dt.date(2026, 12, 31)
LEGACY_SNAPSHOT_START = dt.date(2023, 2, 1)
VALUE_COLUMNS = [*MARKET_PRICE_COLUMNS, "volume"]


def _date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def calendar_days(start: dt.date | str, as_of: dt.date | str) -> int:
    """Number of rows of the daily calendar from start to as_of, both included."""
    return (_date(as_of) - _date(start)).days + 1


def load_market_index(quotes: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quote rows with start <= date < as_of, repeats and NULLs kept."""
    return quotes.where((F.col("date") >= F.lit(_date(start))) & (F.col("date") < F.lit(_date(as_of))))


def _first_non_null(column: str) -> Column:
    # The struct is NULL when the value is NULL, so min skips those rows.
    return F.min(F.when(F.col(column).isNotNull(), F.struct(F.col("seq"), F.col(column))))[column]


def market_first_per_day(quotes: DataFrame) -> DataFrame:
    """One row per date; each column from the lowest seq where it is not NULL."""
    return quotes.groupBy("date").agg(*[_first_non_null(c).alias(c) for c in VALUE_COLUMNS])


def calendar(spark: SparkSession, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per calendar day, both ends included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(_date(start)), F.lit(_date(as_of)))).alias("date")
    )


def market_calendar(spark: SparkSession, quotes: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every day of the period with its collapsed quote; zeros where there is none."""
    start, as_of = _date(start), _date(as_of)
    in_range = quotes.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(as_of)))
    firsts = market_first_per_day(in_range).withColumn("_quoted", F.lit(True))
    days = calendar(spark, start, as_of)
    joined = days.join(firsts, "date", "left")
    return joined.select(
        "date",
        *[F.when(F.col("_quoted"), F.col(c)).otherwise(F.lit(0.0)).alias(c) for c in MARKET_PRICE_COLUMNS],
        F.when(F.col("_quoted"), F.col("volume")).otherwise(F.lit(0).cast("bigint")).alias("volume"),
    )


def _is_gap(adj_close: Column) -> Column:
    return adj_close.isNull() | (adj_close == 0)


def market_seed_first_day(daily: DataFrame) -> DataFrame:
    """Give a gap on the first day the open and volume of day 2, or of day 3 if day 2's open is 0 or NULL."""
    order = Window.orderBy("date")
    with_next = daily.select(
        "*",
        F.row_number().over(order).alias("_day"),
        F.lead("open", 1).over(order).alias("_open1"),
        F.lead("volume", 1).over(order).alias("_vol1"),
        F.lead("open", 2).over(order).alias("_open2"),
        F.lead("volume", 2).over(order).alias("_vol2"),
    )
    use_second = F.col("_open1").isNotNull() & (F.col("_open1") != 0)
    seed_price = F.when(use_second, F.col("_open1")).otherwise(F.col("_open2"))
    seed_volume = F.when(use_second, F.col("_vol1")).otherwise(F.col("_vol2"))
    seeded = (F.col("_day") == 1) & _is_gap(F.col("adj_close"))
    return with_next.select(
        "date",
        *[F.when(seeded, seed_price).otherwise(F.col(c)).alias(c) for c in MARKET_PRICE_COLUMNS],
        F.when(seeded, seed_volume).otherwise(F.col("volume")).alias("volume"),
    )


def market_forward_fill(seeded: DataFrame) -> DataFrame:
    """Gap days take the last real adjusted close for all prices and its volume."""
    order = Window.orderBy("date")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day = F.row_number().over(order)
    marked = seeded.select("*", day.alias("_day"))
    real = (F.col("_day") == 1) | ~_is_gap(F.col("adj_close"))
    last_real = F.last(F.when(real, F.struct(F.col("adj_close").alias("p"), F.col("volume").alias("v"))),
                       ignorenulls=True).over(running)
    filled = marked.select("*", real.alias("_real"), last_real.alias("_last"))
    return filled.select(
        "date",
        *[F.when(F.col("_real"), F.col(c)).otherwise(F.col("_last.p")).alias(c) for c in MARKET_PRICE_COLUMNS],
        F.when(F.col("_real"), F.col("volume")).otherwise(F.col("_last.v")).alias("volume"),
    )


def daily_market_index(spark: SparkSession, quotes: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gap-filled daily series: collapse, calendar, seed the first day, carry forward."""
    return market_forward_fill(market_seed_first_day(market_calendar(spark, quotes, start, as_of)))


def with_market_level(rows: DataFrame, daily: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """rows plus ``sale_date`` (parsed from ``date``) and that day's filled adjusted close.

    The day-sized series is broadcast, so the rows keep their partitioning and
    are not shuffled.
    """
    levels = daily.select(F.col("date").alias("sale_date"), "adj_close")
    dated = rows.withColumn("sale_date", parse_sale_date(F.col("date")))
    return dated.join(F.broadcast(levels), "sale_date", "left")


def join_market_by_date(listings: DataFrame, daily: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each listing with its sale date and that day's filled adjusted close."""
    return with_market_level(listings.select("id", "date"), daily, start, as_of).select("id", "sale_date", "adj_close")


def snapshot_level(quotes: DataFrame, as_of=DEFAULT_AS_OF, legacy: bool = False) -> DataFrame:
    """One row, one column ``level``: the index level used for scoring.

    The latest real adjusted close on or before as_of; with legacy, the
    earliest one on or after the legacy start date.
    """
    firsts = market_first_per_day(quotes).where(~_is_gap(F.col("adj_close")))
    if legacy:
        chosen = firsts.where(F.col("date") >= F.lit(LEGACY_SNAPSHOT_START)).agg(
            F.min_by("adj_close", "date").alias("level"))
    else:
        chosen = firsts.where(F.col("date") <= F.lit(_date(as_of))).agg(
            F.max_by("adj_close", "date").alias("level"))
    return chosen


def market_snapshot(requests: DataFrame, quotes: DataFrame, as_of=DEFAULT_AS_OF, legacy: bool = False) -> DataFrame:
    """The snapshot level for every request with a VIN; a supplied adj_close wins, but not with legacy."""
    level = snapshot_level(quotes, as_of, legacy).scalar()
    with_vin = requests.where(F.col("has_vin"))
    supplied = F.col("adj_close") if "adj_close" in requests.columns and not legacy else F.lit(None).cast("double")
    return with_vin.select("request_id", F.coalesce(supplied, level).alias("adj_close"))
