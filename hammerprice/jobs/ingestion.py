"""Ingest jobs: candidate URLs, cutoff, ids, valuation parsing and the nightly run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.operators import ingest, market, rejects, requests, valuation
from hammerprice.operators.facets import listing_facets
from hammerprice.plans import nightly
from hammerprice.schemas import APPENDED_REPLIES
from hammerprice.session import materialize, scratch_path
from hammerprice.sources.store import TableStore, store_rejects
from hammerprice.sources.tables import read_table


def extract_listing_urls(spark: SparkSession, folder: str, base_url: str = ingest.DEFAULT_BASE_URL) -> DataFrame:
    return ingest.extract_listing_urls(read_table(spark, folder, "index_pages"), base_url)


def new_listing_urls(spark: SparkSession, folder: str) -> DataFrame:
    urls = ingest.extract_listing_urls(read_table(spark, folder, "index_pages"))
    return ingest.new_listing_urls(urls, read_table(spark, folder, "listings", ["url"]))


def ingest_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    pages = read_table(spark, folder, "index_pages")
    new = ingest.new_listing_urls(ingest.extract_listing_urls(pages), read_table(spark, folder, "listings", ["url"]))
    return ingest.ingest_cutoff(pages, new)


def distinct_listing_urls(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.crawl_candidates(read_table(spark, folder, "index_pages"),
                                   read_table(spark, folder, "listings", ["url"]))


def latest_crawl(spark: SparkSession, folder: str) -> int:
    """The newest crawl id of the landed index pages (the default crawl to ingest)."""
    return read_table(spark, folder, "index_pages", ["crawl_id"]).agg(F.max("crawl_id")).first()[0]


def assign_ids(spark: SparkSession, folder: str, crawl_id: int | None = None) -> DataFrame:
    crawl = latest_crawl(spark, folder) if crawl_id is None else crawl_id
    listings = read_table(spark, folder, "listings", ["id", "url"])
    candidates = ingest.crawl_candidates(read_table(spark, folder, "index_pages"), listings, crawl)
    return ingest.assign_ids(candidates.select("url"), listings, ["url"]).select("url", "id")


def valuation_lookback(spark: SparkSession, folder: str, as_of=market.DEFAULT_AS_OF) -> DataFrame:
    return valuation.valuation_lookback(read_table(spark, folder, "listings"), as_of)


def valuation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.valuation_rate(read_table(spark, folder, "valuation_responses"))


def load_valuations(spark: SparkSession, folder: str, rejects_root: str | None = None) -> DataFrame:
    """Usable replies in the stored shape; the others are stored as rejects with their reason."""
    responses = read_table(spark, folder, "valuation_responses")
    store_rejects(spark, valuation.valuation_rejects(responses).select(
        F.lit("valuation").alias("stage"), F.col("seq").cast("string").alias("item"), "reason"), rejects_root)
    return valuation.load_valuations(responses)


def append_valuations(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Append usable ingest replies to the stored valuations under new consecutive ids (seq order).

    The seq of every appended reply is recorded, so a later run takes only what has landed since.
    """
    store = TableStore(spark, store_root or scratch_path(spark, "store"), folder, {"appended_replies": APPENDED_REPLIES})
    responses = read_table(spark, folder, "valuation_responses")
    new = valuation.ingest_replies(responses).join(store.appended("appended_replies").select("seq"), "seq", "left_anti")
    key = f"valuation-replies-{uuid.uuid4().hex[:16]}"
    numbered = materialize(ingest.assign_ids(valuation.load_valuations(new), store.read("valuations"), ["seq"]), "new-valuations")
    store.write_batch("valuations", key, numbered)
    store.write_batch("appended_replies", key, numbered)
    store.commit(key)
    return store.batch("valuations", key)


def retry_valuations(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Values stored vehicles that have no valuation yet from replies landed since; returns the appended rows.

    ``waiting_lookups`` lists the lookups of the vehicles that still have none.
    """
    store = TableStore(spark, store_root or scratch_path(spark, "store"), folder)
    new = valuation.retried_valuations(store.read("listings"), store.read("valuations"), read_table(spark, folder, "valuation_responses"))
    key = f"retried-valuations-{uuid.uuid4().hex[:16]}"
    store.write_batch("valuations", key, ingest.assign_ids(materialize(new, "retried"), store.read("valuations"), ["seq"]))
    store.commit(key)
    return store.batch("valuations", key)


def waiting_lookups(spark: SparkSession, folder: str, store_root: str, as_of=market.DEFAULT_AS_OF) -> DataFrame:
    """The valuation lookups to repeat: those of stored listings whose vehicle has no valuation."""
    store = TableStore(spark, store_root, folder)
    listings = store.read("listings")
    return valuation.valuation_lookback(listings, as_of).join(
        valuation.without_valuation(listings, store.read("valuations")), "vin", "left_semi").select("id", "vin", "mileage", "num_days")


def rejected_records(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Stores each landed record that can't be used, once however often this runs; returns all that are stored."""
    store = TableStore(spark, store_root or scratch_path(spark, "store"))
    found = rejects.rejected_records(*[read_table(spark, folder, t) for t in ("valuation_responses", "listing_pages", "request_bodies")])
    key = f"rejected-records-{uuid.uuid4().hex[:16]}"
    store.write_batch("rejected_records", key, found.join(store.read("rejected_records"), ["source", "record"], "left_anti"))
    store.commit(key)
    return store.read("rejected_records")


def lookup_valuations(spark: SparkSession, folder: str) -> DataFrame:
    prepared = requests.prepared_requests(requests.load_requests(read_table(spark, folder, "request_bodies")))
    return valuation.lookup_valuations(prepared, read_table(spark, folder, "valuation_responses"))


def market_snapshot(spark: SparkSession, folder: str, as_of=market.DEFAULT_AS_OF, legacy: bool = False) -> DataFrame:
    loaded = requests.load_requests(read_table(spark, folder, "request_bodies"), keep_supplied_level=True)
    prepared = requests.prepared_requests(loaded)
    return market.market_snapshot(prepared, read_table(spark, folder, "market_quotes"), as_of, legacy)


def market_snapshot_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The index level that the older scoring path attached: the first close since a fixed day."""
    return market_snapshot(spark, folder, legacy=True)


def repair_listings(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Corrects stored colours and postal codes from re-fetched pages; returns the corrected rows."""
    store = TableStore(spark, store_root or scratch_path(spark, "store"), folder)
    return store.correct("listings", ingest.repaired_listings(store.read("listings"), read_table(spark, folder, "listing_fragments")))


def run_nightly(spark: SparkSession, folder: str, crawl_id: int | None = None, store_root: str | None = None,
                as_of=market.DEFAULT_AS_OF) -> nightly.IngestResult:
    crawl = latest_crawl(spark, folder) if crawl_id is None else crawl_id
    store = TableStore(spark, store_root or scratch_path(spark, "store"), folder)
    return nightly.nightly_ingest(store, read_table(spark, folder, "index_pages"),
                                  read_table(spark, folder, "listing_fragments"),
                                  read_table(spark, folder, "valuation_responses"), crawl, as_of)


def nightly_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return run_nightly(spark, folder).listings


def quarantine_failures(spark: SparkSession, folder: str) -> DataFrame:
    return run_nightly(spark, folder).rejects


def load_requests(spark: SparkSession, folder: str, rejects_root: str | None = None) -> DataFrame:
    """Typed requests; bodies that are no JSON objects are stored as rejects."""
    bodies = read_table(spark, folder, "request_bodies")
    store_rejects(spark, requests.request_rejects(bodies).select(
        F.lit("request").alias("stage"), F.col("request_id").cast("string").alias("item"), "reason"), rejects_root)
    return requests.load_requests(bodies)


def prepare_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.prepare_requests(requests.load_requests(read_table(spark, folder, "request_bodies")))


def validate_requests(spark: SparkSession, folder: str, as_of=market.DEFAULT_AS_OF) -> DataFrame:
    facets = listing_facets(read_table(spark, folder, "listings"))
    return requests.validate_requests(read_table(spark, folder, "request_bodies"), facets, as_of)
