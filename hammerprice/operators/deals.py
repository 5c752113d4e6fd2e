"""Reports over stored auctions: sales below market value, prices by month, resold vehicles and comparable sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.functions.dates import parse_sale_date
from hammerprice.functions.numbers import to_decimal_double
from hammerprice.session import materialize

SOLD = "Sold For"


def one_per_auction(listings: DataFrame, *columns: str) -> DataFrame:
    """The listing with the lowest id of each url: an auction stored twice counts once."""
    fields = F.struct("id", *columns)
    return listings.groupBy("url").agg(F.min_by(fields, "id").alias("l")).select("l.*")


def good_deals(listings: DataFrame, valuations: DataFrame) -> DataFrame:
    """Auctions sold for less than their vehicle's latest market value, with the discount in dollars and as a share.

    A vehicle's value is that of its newest valuation that holds a number. Rows without a VIN name no vehicle.
    """
    mean = to_decimal_double(F.col("market_value_mean"))
    known = F.col("vin").isNotNull() & (F.col("vin") != "None")
    # One row per vehicle on this side, so a VIN that many listings share only repeats on the other.
    values = valuations.where(known & mean.isNotNull()).groupBy("vin").agg(F.max_by(mean, "id").alias("market_value"))
    sales = one_per_auction(listings, "vin", "price", "sold_type").where(known & (F.col("sold_type") == SOLD)).select(
        "id", "vin", to_decimal_double(F.col("price")).alias("price"))
    discount = F.col("market_value") - F.col("price")
    return sales.join(values, "vin").where((F.col("price") > 0) & (discount > 0)).select(
        "id", "vin", "price", "market_value", discount.alias("discount"), (discount / F.col("market_value")).alias("discount_share"))


def make_price_trends(listings: DataFrame) -> DataFrame:
    """Per make and month: auctions held, how many sold, and the exact median price of those."""
    sold = F.col("sold_type").eqNullSafe(SOLD)
    auctions = one_per_auction(listings, "make", "date", "price", "sold_type").select(
        F.nullif(F.col("make"), F.lit("None")).alias("make"), F.trunc(parse_sale_date(F.col("date")), "month").alias("month"),
        sold.alias("sold"), F.when(sold, to_decimal_double(F.col("price"))).alias("price")).where("month IS NOT NULL")
    # The median keeps a count per distinct price, which are few even for a very common make.
    return auctions.groupBy("make", "month").agg(
        F.count(F.lit(1)).alias("auctions"), F.count_if("sold").alias("sold"),
        F.avg(F.col("sold").cast("int")).alias("sold_share"), F.percentile("price", 0.5).alias("median_price"))


def training_rows_per_vin(listings: DataFrame, valuations: DataFrame, training_ids: DataFrame) -> DataFrame:
    """Per VIN in both tables: its listings and valuations, the pair that stands for it, and whether training kept that."""
    count = lambda rows, n, first: rows.where("vin IS NOT NULL").groupBy("vin").agg(F.count(F.lit(1)).alias(n), F.min("id").alias(first))
    both = count(listings, "num_listings", "id").join(count(valuations, "num_valuations", "valuation_id"), "vin")
    kept = training_ids.select("id", F.lit(True).alias("kept"))
    return both.join(kept, "id", "left").select(
        "vin", "num_listings", "num_valuations", "id", "valuation_id", F.coalesce("kept", F.lit(False)).alias("kept"))


def resale_gains(listings: DataFrame) -> DataFrame:
    """Per sale of a vehicle that was sold before: gain, days and miles since the sale just before it.

    Sales need a positive price, a valid date and a VIN. Each row is compared with its neighbour alone, so a VIN
    with very many sales is sorted, never gathered.
    """
    number = lambda c: to_decimal_double(F.col(c)).alias(c)
    sales = one_per_auction(listings, "vin", "price", "sold_type", "date", "mileage").where(
        (F.col("sold_type") == SOLD) & ~F.col("vin").isin("", "None")).select(
        "id", "vin", number("price"), number("mileage"), parse_sale_date(F.col("date")).alias("date")).where("price > 0 AND date IS NOT NULL")
    before = F.lag(F.struct("id", "price", "mileage", "date")).over(Window.partitionBy("vin").orderBy("date", "id"))
    gain = F.col("price") - F.col("before.price")
    return sales.withColumn("before", before).where("before IS NOT NULL").select(
        "id", F.col("before.id").alias("previous_id"), "vin", F.datediff("date", "before.date").alias("days"), "price",
        gain.alias("gain"), (gain / F.col("before.price")).alias("gain_share"), (F.col("mileage") - F.col("before.mileage")).alias("miles"))


def comparable_sales(requests: DataFrame, listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` past sales of each request's make and model that are nearest in year, then in mileage, then newest.

    ``requests`` has request_id, make, model, year and mileage. Requests are never compared with all sales of their
    model. Of equal sales (same year and mileage) only the ``k`` newest can be wanted. The number of sales per year
    tells which years a request needs. In such a year the sales are numbered by mileage, and a request reads the
    ``k`` numbers on either side of its own mileage.
    """
    named = lambda c: F.col(c).isNotNull() & (F.col(c) != "None")
    car, cell = ["make", "model"], ["make", "model", "year", "mileage"]
    asked = materialize(requests.where(named("make") & named("model") & F.col("year").isNotNull() & F.col("mileage").isNotNull())
                        .select("request_id", *cell), "asked")
    number = lambda c: to_decimal_double(F.col(c)).alias(c)
    sales = one_per_auction(listings, *cell, "price", "sold_type").where(
        (F.col("sold_type") == SOLD) & named("make") & named("model")).select("id", *car, number("year"), number("mileage"), number("price"))
    newest = F.row_number().over(Window.partitionBy(*cell).orderBy(F.desc("id")))
    sales = materialize(sales.where("price > 0 AND year IS NOT NULL AND mileage IS NOT NULL").withColumn("_n", newest)
                        .where(F.col("_n") <= k).drop("_n"), "sales")

    # Years to look at: those with fewer than k sales in the years that are nearer.
    gap = F.abs(F.col("year") - F.col("asked_year"))
    years = asked.select(*car, F.col("year").alias("asked_year")).distinct().join(
        sales.groupBy(*car, "year").agg(F.count(F.lit(1)).alias("n")), car).withColumn("year_gap", gap)
    request_year = Window.partitionBy(*car, "asked_year")
    years = years.withColumn("nearer", F.sum("n").over(request_year.orderBy("year_gap")) - F.sum("n").over(
        Window.partitionBy(*car, "asked_year", "year_gap"))).where(F.col("nearer") < k)
    cells = asked.select(*car, F.col("year").alias("asked_year"), "mileage").distinct()
    probes = cells.join(years.select(*car, "asked_year", "year", "year_gap"), [*car, "asked_year"])

    # How many sales of the year have at most the request's mileage.
    marked = sales.select(*cell, F.lit(1).alias("sale"), F.lit(None).cast("double").alias("asked_year"), F.lit(None).cast("double").alias("year_gap"))
    by_year = Window.partitionBy(*car, "year")
    at = F.sum("sale").over(by_year.orderBy("mileage", F.desc("sale")).rowsBetween(Window.unboundedPreceding, 0))
    placed = marked.unionByName(probes.withColumn("sale", F.lit(0))).withColumn("at", at).where("sale = 0")
    # Ties go to the newest sale: read backwards from the request, then forwards, the newest of equal mileage comes first.
    place = lambda below, newer: F.struct(F.lit(below).alias("below"), F.row_number().over(by_year.orderBy("mileage", newer)).cast("bigint").alias("place"))
    numbered = sales.select("id", "price", *cell, place(True, F.asc("id")).alias("_b"), place(False, F.desc("id")).alias("_a")).select(
        "id", "price", *car, "year", F.col("mileage").alias("sold_mileage"), F.inline(F.array("_b", "_a")))
    reach = F.transform(F.sequence(F.col("at") - (k - 1), F.col("at") + k), lambda i: F.struct((i <= F.col("at")).alias("below"), i.alias("place")))
    near = placed.select(*cell, "asked_year", "year_gap", F.inline(reach)).join(numbered, [*car, "year", "below", "place"]).withColumn(
        "mileage_gap", F.abs(F.col("sold_mileage") - F.col("mileage")))
    rank = F.row_number().over(Window.partitionBy(*car, "asked_year", "mileage").orderBy("year_gap", "mileage_gap", F.desc("id")))
    best = near.withColumn("rank", rank).where(F.col("rank") <= k).select(
        *car, F.col("asked_year").alias("year"), "mileage", "rank", "id", "price", "year_gap", "mileage_gap")
    return asked.join(best, cell).select("request_id", "rank", "id", "price", "year_gap", "mileage_gap")
