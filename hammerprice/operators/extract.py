"""Listing extraction: fields of an auction page read from its five markup fragments.

Every field is a native column expression over one row, so the whole job is a
single projection: no shuffle and no Python worker. Fetches delivered twice
are identical rows; they are collapsed after extraction, so the shuffle moves
the short extracted fields rather than the page markup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.functions.text import ANY, after_first, field, field_to_dd, rx, strip_space, tail
from hammerprice.schemas import LISTING_FIELDS

# Month abbreviations of the page's date line, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# The one make whose entity-encoded link text is rewritten.
ENCODED_MAKE = "Stewart &amp; Stevenson"
DECODED_MAKE = "Stewart and Stevenson"


def make(details: Column) -> Column:
    """Link text of the Make field: between its first '">' and the last '</a>' after it."""
    after_link = after_first(field(details, "Make"), '">')
    text = rx(after_link, "^(" + ANY + "*)</a>")
    return F.when(text == ENCODED_MAKE, F.lit(DECODED_MAKE)).otherwise(text)


def model(details: Column) -> Column:
    """Link text of the Model field; it must be followed by another tag ('</a><')."""
    after_href = after_first(field(details, "Model"), "href")
    return rx(after_href, "^[^>]*>(" + ANY + "*?)</a><")


def mileage(details: Column) -> Column:
    """First number of two or more digits with at most one separator; commas removed."""
    number = rx(field(details, "Mileage"), "([0-9]+[,.]?[0-9]+)")
    return F.replace(number, F.lit(","), F.lit(""))


def vin(details: Column) -> Column:
    return tail(field(details, "VIN"))


def drivetrain(details: Column) -> Column:
    return tail(field(details, "Drivetrain"))


def body_style(details: Column) -> Column:
    return tail(field(details, "Body Style"))


def location(details: Column, legacy: bool = False) -> Column:
    """First five consecutive digits of the Location field (of the whole details if legacy)."""
    source = details if legacy else field(details, "Location")
    return rx(source, "([0-9]{5})")


def title_status(details: Column) -> Column:
    """Salvage, Clean or Other, after dropping parenthesised text."""
    raw = field(details, "Title Status")
    text = F.regexp_replace(tail(raw), r"\([^)]*\)", "")
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(text.contains("Salvage"), F.lit("Salvage"))
        .when(text.contains("Clean"), F.lit("Clean"))
        .otherwise(F.lit("Other"))
    )


def engine(details: Column) -> Column:
    """Engine code: the first rule that hits, else Other."""
    raw = field(details, "Engine")
    text = tail(raw)
    inline_dash = rx(text, "Inline-([0-9])")
    inline_space = rx(text, r"Inline\s([0-9])")
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .otherwise(
            F.coalesce(
                rx(text, "([VWI][0-9]{1,2})"),
                rx(text, "(Flat-[0-9])"),
                F.when(text.contains("Electric"), F.lit("Electric")),
                F.concat(F.lit("I"), inline_dash),
                F.concat(F.lit("I"), inline_space),
                F.when(text.contains("Single Motor"), F.lit("Single Motor")),
                F.when(text.contains("Dual Motor"), F.lit("Dual Motor")),
                F.when(text.contains("Triple Motor"), F.lit("Triple Motor")),
                F.when(text.contains("Rotary"), F.lit("Rotary")),
                F.lit("Other"),
            )
        )
    )


def transmission(details: Column) -> Column:
    raw = field(details, "Transmission")
    text = tail(raw)
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(text.contains("Automatic"), F.lit("Automatic"))
        .when(text.contains("Manual"), F.lit("Manual"))
        .otherwise(F.lit("Other"))
    )


def color(details: Column, key: str, legacy: bool = False) -> Column:
    """Colour text of a field, trimmed of surrounding white space; always NULL if legacy."""
    if legacy:
        return F.lit(None).cast("string")
    return strip_space(tail(field_to_dd(details, key)))


def _sale_match(price_html: Column) -> tuple[Column, Column]:
    sold = rx(price_html, "Sold(" + ANY + "*?)</span></span>")
    bid = rx(price_html, "Bid(" + ANY + "*?)</span></span>")
    matched = F.coalesce(sold, bid)
    sold_type = F.when(sold.isNotNull(), F.lit("Sold For")).when(bid.isNotNull(), F.lit("Bid To"))
    return matched, sold_type


def price(price_html: Column) -> Column:
    """All digits of the amount after the sale label's last '>'."""
    matched, _ = _sale_match(price_html)
    return F.regexp_replace(tail(matched), "[^0-9]", "")


def sold_type(price_html: Column) -> Column:
    _, kind = _sale_match(price_html)
    return kind


def num_bids(price_html: Column) -> Column:
    return tail(rx(price_html, "Bids(" + ANY + "*?)</span></li>"))


def reserve_flag(notes_html: Column) -> Column:
    return (
        F.when(notes_html.isNull(), F.lit(None).cast("string"))
        .when(notes_html.contains("no reserve"), F.lit("No Reserve"))
        .otherwise(F.lit("Reserve"))
    )


def model_year(title_html: Column) -> Column:
    return rx(title_html, "([0-9]{4})")


def auction_date(date_text: Column) -> Column:
    """Unpadded month-day-year from the date line's first three space-separated tokens."""
    tokens = F.split(date_text, " ")
    months = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(str(i + 1)))])
    month = F.try_element_at(months, F.get(tokens, 0))
    day = rx(F.get(tokens, 1), "([0-9]{1,2})")
    year = F.get(tokens, 2)
    return F.concat(month, F.lit("-"), day, F.lit("-"), year)


def listing_fields(fragments: DataFrame, legacy: bool = False) -> list[Column]:
    """The eighteen listing fields, in stored column order, as expressions over fragments."""
    d = F.col("details")
    p = F.col("price_html")
    return [
        make(d).alias("make"),
        model(d).alias("model"),
        mileage(d).alias("mileage"),
        vin(d).alias("vin"),
        title_status(d).alias("title_status"),
        location(d, legacy).alias("location"),
        engine(d).alias("engine"),
        drivetrain(d).alias("drivetrain"),
        transmission(d).alias("transmission"),
        body_style(d).alias("body_style"),
        color(d, "Exterior Color", legacy).alias("exterior_color"),
        color(d, "Interior Color", legacy).alias("interior_color"),
        price(p).alias("price"),
        sold_type(p).alias("sold_type"),
        num_bids(p).alias("num_bids"),
        reserve_flag(F.col("notes_html")).alias("y_n_reserve"),
        model_year(F.col("title_html")).alias("year"),
        auction_date(F.col("date_text")).alias("date"),
    ]


def one_per_fetch(extracted: DataFrame) -> DataFrame:
    """Collapse repeated deliveries of a fetch (identical rows) to one row."""
    return extracted.dropDuplicates(["fetch_id"])


def parse_listings(fragments: DataFrame, legacy: bool = False) -> DataFrame:
    """One listing row per fetch: all eighteen fields and the URL."""
    extracted = fragments.select("fetch_id", "url", *listing_fields(fragments, legacy))
    return one_per_fetch(extracted)


def extract_columns(fragments: DataFrame, columns: list[Column]) -> DataFrame:
    """Selected field expressions per distinct fetch."""
    return one_per_fetch(fragments.select("fetch_id", *columns))


def extract_detail_fields(fragments: DataFrame) -> DataFrame:
    d = F.col("details")
    return extract_columns(fragments, [vin(d).alias("vin"), drivetrain(d).alias("drivetrain"),
                                       body_style(d).alias("body_style")])


def extract_make(fragments: DataFrame) -> DataFrame:
    return extract_columns(fragments, [make(F.col("details")).alias("make")])


def extract_model(fragments: DataFrame) -> DataFrame:
    return extract_columns(fragments, [model(F.col("details")).alias("model")])


def extract_mileage(fragments: DataFrame) -> DataFrame:
    return extract_columns(fragments, [mileage(F.col("details")).alias("mileage")])


def extract_location(fragments: DataFrame, legacy: bool = False) -> DataFrame:
    return extract_columns(fragments, [location(F.col("details"), legacy).alias("location")])


def normalize_title_status(fragments: DataFrame) -> DataFrame:
    return extract_columns(fragments, [title_status(F.col("details")).alias("title_status")])


def normalize_engine(fragments: DataFrame) -> DataFrame:
    return extract_columns(fragments, [engine(F.col("details")).alias("engine")])


def normalize_transmission(fragments: DataFrame) -> DataFrame:
    return extract_columns(fragments, [transmission(F.col("details")).alias("transmission")])


def extract_colors(fragments: DataFrame, legacy: bool = False) -> DataFrame:
    d = F.col("details")
    return extract_columns(fragments, [color(d, "Exterior Color", legacy).alias("exterior_color"),
                                       color(d, "Interior Color", legacy).alias("interior_color")])


def extract_sale_result(fragments: DataFrame) -> DataFrame:
    p = F.col("price_html")
    return extract_columns(fragments, [price(p).alias("price"), sold_type(p).alias("sold_type")])


def extract_num_bids(fragments: DataFrame) -> DataFrame:
    return extract_columns(fragments, [num_bids(F.col("price_html")).alias("num_bids")])


def flag_reserve(fragments: DataFrame) -> DataFrame:
    return extract_columns(fragments, [reserve_flag(F.col("notes_html")).alias("y_n_reserve")])


def extract_model_year(fragments: DataFrame) -> DataFrame:
    return extract_columns(fragments, [model_year(F.col("title_html")).alias("year")])


def extract_auction_date(fragments: DataFrame) -> DataFrame:
    return extract_columns(fragments, [auction_date(F.col("date_text")).alias("date")])


def extraction_health(fragments: DataFrame) -> DataFrame:
    """Per month and field: pages fetched, how many lack the field, their share, and its change since the month before.

    A jump shows that the site's pages have changed and the field's pattern no longer fits.
    """
    # The stored time counts as it is, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000)).cast("int"))
    fields = fragments.select("fetch_id", F.trunc(day, "month").alias("month"), *listing_fields(fragments))
    lacks = one_per_fetch(fields.select("fetch_id", "month", *[(F.coalesce(c, F.lit("")) == "").alias(c) for c in LISTING_FIELDS]))
    months = lacks.groupBy("month").agg(F.count(F.lit(1)).alias("pages"), *[F.count_if(c).alias(c) for c in LISTING_FIELDS])
    long = months.unpivot(["month", "pages"], LISTING_FIELDS, "field", "missing").withColumn("missing_share", F.col("missing") / F.col("pages"))
    change = F.col("missing_share") - F.lag("missing_share").over(Window.partitionBy("field").orderBy("month"))
    return long.select("month", "field", "pages", "missing", "missing_share", change.alias("change"))
