"""Worked cases of the listing extraction rules, on small hand-made fragments."""

from __future__ import annotations

from pyspark.sql import functions as F

from hammerprice.operators import extract as X
from hammerprice.operators.fragments import cut_fragments

# An invented auction page's details list, split over two lists as the site does.
DETAILS = (
    '<dl><dt>Make</dt><dd><a href="/s/a">Alpha</a></dd>'
    '<dt>Model</dt><dd><a href="/s/a/gt">GT 2</a><button></button></dd>'
    '<dt>Mileage</dt><dd>45,300</dd><dt>VIN</dt><dd>ZZZAB2A9XCS721456</dd>'
    '<dt>Title Status</dt><dd>Clean (MA)</dd><dt>Location</dt><dd>Exampleton, MA 02139</dd>'
    '<dt>Engine</dt><dd>3.8L Flat-6</dd><dt>Drivetrain</dt><dd>Rear-wheel drive</dd>'
    '<dt>Transmission</dt><dd>Manual (6-Speed)</dd><dt>Body Style</dt><dd>Coupe</dd>'
    '<dt>Exterior Color</dt><dd> Deep Blue</dd><dt>Interior Color</dt><dd>Black</dd></dl>'
)
PRICE = '<li><span>Sold for <span>$61,500</span></span></li><li><span>Bids</span><span>34</span></li>'


def _values(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("t"))).collect()]


def _in_field(key, values):
    return [f"<dt>{key}</dt><dd>{v}</dd><dt>Next" for v in values]


def test_complete_listing(spark):
    df = spark.createDataFrame(
        [(1, "u", DETAILS, PRICE, "<p>Offered with no reserve.</p>", "<h1>2012 Alpha GT 2</h1>",
          "Mar 7th, 2023 1:05 PM")],
        "fetch_id long, url string, details string, price_html string, notes_html string, title_html string, "
        "date_text string")
    row = X.parse_listings(df).first().asDict()
    assert row == {
        "fetch_id": 1, "url": "u", "make": "Alpha", "model": "GT 2", "mileage": "45300",
        "vin": "ZZZAB2A9XCS721456", "title_status": "Clean", "location": "02139", "engine": "Flat-6",
        "drivetrain": "Rear-wheel drive", "transmission": "Manual", "body_style": "Coupe",
        "exterior_color": "Deep Blue", "interior_color": "Black", "price": "61500", "sold_type": "Sold For",
        "num_bids": "34", "y_n_reserve": "No Reserve", "year": "2012", "date": "3-7-2023",
    }
    legacy = X.parse_listings(df, legacy=True).first()
    assert legacy["location"] == "72145"
    assert legacy["exterior_color"] is None and legacy["interior_color"] is None


def test_repeated_delivery_counts_once(spark):
    row = (1, "u", DETAILS, PRICE, "", "<h1>2012</h1>", "Mar 7, 2023")
    df = spark.createDataFrame([row, row], "fetch_id long, url string, details string, price_html string, "
                                           "notes_html string, title_html string, date_text string")
    assert X.parse_listings(df).count() == 1


def test_detail_fields(spark):
    texts = ["<dt>Body Style</dt><dd>Coupe</dd><dt>", "<dt>Body Style</dt><dd><b>Coupe</b></dd><dt>",
             "<dt>Body Style</dt><dd>Coupe</dd></dl>", None]
    assert _values(spark, texts, X.body_style) == ["Coupe", "", None, None]


def test_make(spark):
    texts = ['<dt>Make</dt><dd><a href="/x">Stewart &amp; Stevenson</a></dd><dt>',
             '<dt>Make</dt><dd><a href="/x">Marlow &amp; Finch</a></dd><dt>',
             "<dt>Make</dt><dd>Alpha</dd><dt>"]
    assert _values(spark, texts, X.make) == ["Stewart and Stevenson", "Marlow &amp; Finch", None]


def test_model_needs_a_following_tag(spark):
    texts = ['<dt>Model</dt><dd><a href="/m">GT 2</a><button></button></dd><dt>',
             '<dt>Model</dt><dd><a href="/m">GT 2</a></dd><dt>']
    assert _values(spark, texts, X.model) == ["GT 2", None]


def test_mileage(spark):
    texts = _in_field("Mileage", ["800", "12.5k", "1,234,567", "80,000 km (~49,700 Miles)", "7", "TMU"])
    assert _values(spark, texts, X.mileage) == ["800", "12.5", "1234", "80000", None, None]


def test_location(spark):
    texts = _in_field("Location", ["Exampleton, MA 02139", "Northgate, NY", "Zip 123456"])
    assert _values(spark, texts, X.location) == ["02139", None, "12345"]


def test_title_status(spark):
    texts = _in_field("Title Status", ["Salvage (CA)", "Clean (was Salvage)", "Rebuilt"]) + ["<dt>Make</dt>"]
    assert _values(spark, texts, X.title_status) == ["Salvage", "Clean", "Other", None]


def test_engine(spark):
    engines = ["6.0L W12", "3.0L V6 + Electric", "Dual Electric Motors", "2.0L Inline-4", "Inline 6", "Dual Motor",
               "1.3L Rotary", "v8", "2.5L H4"]
    expected = ["W12", "V6", "Electric", "I4", "I6", "Dual Motor", "Rotary", "Other", "Other"]
    assert _values(spark, _in_field("Engine", engines), X.engine) == expected


def test_transmission(spark):
    texts = _in_field("Transmission", ["Manual-shift Automatic", "CVT", "Manual (5-Speed)"])
    assert _values(spark, texts, X.transmission) == ["Automatic", "Other", "Manual"]


def test_colors_trim_outer_space_only(spark):
    texts = ["<dt>Exterior Color</dt><dd> \tMidnight  Purple \t </dd>", "<dt>Exterior Color</dt><dd><i>x</i></dd>",
             "<dt>Exterior Color</dt><dd>Red\n</dd>"]
    # A match never crosses a line break, so a value split over lines is not found.
    assert _values(spark, texts, lambda c: X.color(c, "Exterior Color")) == ["Midnight  Purple", "", None]


def test_sale_result(spark):
    texts = ["<span>Bid to <span>$9,100</span></span>", "<span>Sold for <span>$10.50</span></span>",
             "<span>Sold for <span>$—</span></span>", "Cancelled", None]
    assert _values(spark, texts, X.price) == ["9100", "1050", "", None, None]
    assert _values(spark, texts, X.sold_type) == ["Bid To", "Sold For", "Sold For", None, None]


def test_num_bids(spark):
    texts = ["<li><span>Bids</span><span>34</span></li>", "<li><span>Bids</span><span></span></li>", "none"]
    assert _values(spark, texts, X.num_bids) == ["34", "", None]


def test_reserve(spark):
    texts = ["Sold at no reserve.", "No Reserve", "NO RESERVE", "", None]
    assert _values(spark, texts, X.reserve_flag) == ["No Reserve", "Reserve", "Reserve", "Reserve", None]


def test_model_year(spark):
    texts = ["<h1>2012 Alpha</h1>", "<h1>201234</h1>", "<h1>no year</h1>"]
    assert _values(spark, texts, X.model_year) == ["2012", "2012", None]


def test_auction_date(spark):
    texts = ["Dec 25, 2021", "Mar 7th, 2023 1:05 PM", "March 7, 2023", "Mar 7", "Feb 30, 2023", None]
    assert _values(spark, texts, X.auction_date) == ["12-25-2021", "3-7-2023", None, None, "2-30-2023", None]


def test_fragment_paths():
    page = ("<html><body><div><div>nav</div><div>"
            "<div><div><div><h1>2001 Umbra</h1></div></div></div>"
            "<div>gallery</div>"
            "<div><div><div><div><li>Sold for</li></div></div></div></div>"
            "<div>bar</div>"
            "<div><div><div>h</div><div><dl>d</dl></div>"
            "<div><div><div><p>notes</p></div></div></div><div>e</div><div>v</div>"
            "<div><div><ul><li><div>Seller</div></li><li><div>Ended</div><div>Feb 29th, 2020</div></li></ul>"
            "</div></div></div></div>"
            "</div></div></body></html>")
    cut = cut_fragments(page)
    assert cut == {"details": "<dl>d</dl>", "price_html": "<li>Sold for</li>", "notes_html": "<p>notes</p>",
                   "title_html": "<h1>2001 Umbra</h1>", "date_text": "Feb 29th, 2020"}
    truncated = cut_fragments(page[: page.index("<ul>") + 20])
    assert truncated["date_text"] is None and truncated["details"] == "<dl>d</dl>"


def test_pages_written_once_give_listings_and_rejects(spark):
    from hammerprice.operators.fragments import listings_from_pages

    page = ("<html><body><div><div>nav</div><div>"
            "<div><div><div><h1>2001 Umbra</h1></div></div></div>"
            "<div>gallery</div>"
            "<div><div><div><div><span>Sold for <span>$9,100</span></span></div></div></div></div>"
            "<div>bar</div>"
            "<div><div><div>h</div><div><dl><dt>Make</dt><dd><a href=\"/m\">Umbra</a></dd><dt>End</dt></dl></div>"
            "<div><div><div><p>no reserve</p></div></div></div><div>e</div><div>v</div>"
            "<div><div><ul><li><div>Seller</div></li><li><div>Ended</div><div>Feb 29th, 2020</div></li></ul>"
            "</div></div></div></div>"
            "</div></div></body></html>")
    truncated = page[: page.index("<ul>") + 20]
    pages = spark.createDataFrame([(1, "u1", page), (2, "u2", truncated)], "fetch_id long, url string, html string")
    pages = pages.selectExpr("fetch_id", "url", "current_timestamp() AS fetched_at", "html")
    accepted, rejected = listings_from_pages(pages, write_once=True)
    rows = accepted.collect()
    assert [(r["url"], r["make"], r["price"], r["y_n_reserve"], r["year"], r["date"]) for r in rows] == [
        ("u1", "Umbra", "9100", "No Reserve", "2001", "2-29-2020")]
    assert [(r["item"], r["reason"]) for r in rejected.collect()] == [("u2", "date_text")]
