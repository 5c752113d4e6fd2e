"""Incremental ingest: candidate URLs from index pages, the stop rule, and new ids.

Stored URLs are compared by an anti join; the per-crawl stop page and the
per-URL first page are aggregations, and the latest fetch of each URL is a
``max_by`` partial aggregation, so no step gathers a URL's or a crawl's rows
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.operators.extract import listing_fields
from hammerprice.operators.fragments import first_missing_fragment
from hammerprice.operators.ids import consecutive_ids, max_id
from hammerprice.schemas import FRAGMENT_COLUMNS
from hammerprice.session import materialize

DEFAULT_BASE_URL = "https://bids.example.test"


def extract_listing_urls(index_pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every double-quoted string of the tokens holding 'href=', behind the base URL, in page order."""
    tokens = F.split(F.col("html"), " ")
    linked = F.array_join(F.filter(tokens, lambda t: t.contains("href=")), "")
    quoted = F.regexp_extract_all(linked, F.lit('"([^"]*)"'), 1)
    return index_pages.select("page_id", "crawl_id", "page_number", F.posexplode(quoted).alias("pos", "path")).select(
        "page_id", "crawl_id", "page_number", (F.col("pos") + 1).cast("int").alias("position"),
        F.concat(F.lit(base_url), F.col("path")).alias("url"))


def _place_in_filter(words: int) -> tuple[Column, Column]:
    """The word and the bit of a URL in a filter of 64-bit words."""
    h = F.xxhash64("url")
    return F.pmod(h, F.lit(words)).cast("int"), F.pmod(F.shiftright(h, 32), F.lit(64)).cast("int")


def url_filter(candidates: DataFrame, words: int) -> DataFrame:
    """A Bloom filter of the candidates' URLs: one row with an array of 64-bit words."""
    word, bit = _place_in_filter(words)
    bits = candidates.select(word.alias("id"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("bits")).groupBy("id").agg(
        F.bit_or("bits").alias("bits"))
    filled = candidates.sparkSession.range(words).join(bits, "id", "left").select(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")).alias("w"))
    return filled.agg(F.transform(F.array_sort(F.collect_list("w")), lambda w: w["bits"]).alias("filter"))


def stored_matches(candidates: DataFrame, listings: DataFrame) -> DataFrame:
    """Stored URLs that a filter of the candidates lets through: all that equal one, and very few others.

    The filter is applied where the stored table is read, so its other URLs are never moved.
    """
    # About 16 bits for each candidate; at most 8 MB.
    words = min(1 << 20, max(1 << 10, 1 << (candidates.count() // 4).bit_length()))
    word, bit = _place_in_filter(words)
    found = F.bit_get(F.get(url_filter(candidates, words).scalar(), word), bit)
    return listings.select("url").where(F.col("url").isNotNull() & (found == 1))


def new_listing_urls(candidates: DataFrame, listings: DataFrame) -> DataFrame:
    """Candidates whose URL equals no stored URL, byte for byte; repeats kept."""
    candidates = materialize(candidates, "candidates")
    return candidates.join(stored_matches(candidates, listings), "url", "left_anti").select(*candidates.columns)


def ingest_cutoff(index_pages: DataFrame, new_urls: DataFrame) -> DataFrame:
    """Keep each crawl's new URLs from pages before its first page with nothing new."""
    pages = index_pages.select("page_id", "crawl_id", "page_number")
    with_new = new_urls.select("page_id").distinct()
    ending = pages.join(with_new, "page_id", "left_anti").groupBy("crawl_id").agg(
        F.min("page_number").alias("_stop"))
    kept = new_urls.join(ending, "crawl_id", "left")
    return kept.where(F.col("_stop").isNull() | (F.col("page_number") < F.col("_stop"))).select(*new_urls.columns)


def distinct_listing_urls(cut: DataFrame) -> DataFrame:
    """One row per (crawl, URL) with the lowest page it appears on."""
    return cut.groupBy("crawl_id", "url").agg(F.min("page_number").alias("page_number"))


def crawl_candidates(index_pages: DataFrame, listings: DataFrame, crawl_id: Column | int | None = None,
                     base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """distinct_listing_urls of one crawl (or all crawls when crawl_id is None)."""
    pages = index_pages if crawl_id is None else index_pages.where(F.col("crawl_id") == crawl_id)
    new = new_listing_urls(extract_listing_urls(pages, base_url), listings)
    return distinct_listing_urls(ingest_cutoff(pages, new))


def assign_ids(new_rows: DataFrame, table: DataFrame, order: list[str], id_col: str = "id") -> DataFrame:
    """Consecutive ids after the table's largest id (from 1 when empty), in ``order``."""
    return consecutive_ids(new_rows, order, max_id(table, id_col), id_col)


def latest_fragments(fragments: DataFrame) -> DataFrame:
    """Per URL, the fragment row with the highest fetched_at, then the highest fetch_id."""
    cols = ["fetch_id", "fetched_at", *FRAGMENT_COLUMNS]
    return fragments.groupBy("url").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id")).alias("f")).select(
        "url", *[F.col(f"f.{c}").alias(c) for c in cols])


def repaired_listings(listings: DataFrame, fragments: DataFrame) -> DataFrame:
    """Stored listings whose latest fetched page tells another postal code or colour, with the values corrected.

    A value that the page lacks stays as stored, and so do all other columns.
    """
    repaired = ["location", "exterior_color", "interior_color"]
    wanted = fragments.join(listings.select("url").distinct(), "url", "left_semi")
    latest = latest_fragments(wanted)
    # Written without the markup, so that only these few columns are joined.
    parsed = materialize(latest.select("url", *listing_fields(latest)).select("url", *[F.nullif(F.col(c), F.lit("")).alias(f"_{c}") for c in repaired]), "reparsed")
    joined = listings.join(parsed, "url")
    changed = F.lit(False)
    for c in repaired:
        changed = changed | (F.col(f"_{c}").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_{c}")))
    return joined.where(changed).select(*[F.coalesce(f"_{c}", c).alias(c) if c in repaired else F.col(c) for c in listings.columns])


def parse_candidates(candidates: DataFrame, fragments: DataFrame, legacy: bool = False) -> tuple[DataFrame, DataFrame]:
    """(parsed listing fields per candidate URL, page rejects with the failing fragment).

    A candidate with no fragment row is rejected as 'missing'; one whose latest
    row has a NULL fragment is rejected naming the first such fragment.
    """
    wanted = fragments.join(candidates.select("url").distinct(), "url", "left_semi")
    latest = candidates.select("url").join(latest_fragments(wanted), "url", "left")
    reason = F.when(F.col("fetch_id").isNull(), F.lit("missing")).otherwise(first_missing_fragment())
    # Written once without the markup; both results, and the sampling behind the new ids, read that.
    parsed = materialize(latest.select("url", reason.alias("_reason"), *listing_fields(latest, legacy)), "parsed-candidates")
    accepted = parsed.where(F.col("_reason").isNull()).drop("_reason")
    rejected = parsed.where(F.col("_reason").isNotNull()).select(
        F.lit("page").alias("stage"), F.col("url").alias("item"), F.col("_reason").alias("reason"))
    return accepted, rejected
