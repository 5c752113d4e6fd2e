"""The nightly ingest run: append unseen auctions of one crawl and their valuations.

Steps: candidate URLs of the crawl, less stored ones, cut at the first page
with nothing new, one row per URL; each parsed from its latest landed fetch;
new consecutive ids in URL byte order; one valuation per new listing with a
VIN and a valid sale date, from the landed reply to its lookup; failures
become reject rows naming the stage. Rows go to the run's own batch of each
stored table, and the run is committed last, so a rerun of a committed crawl
appends nothing and a retried, uncommitted run replaces its partial batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from hammerprice.operators import ingest, valuation
from hammerprice.operators.market import DEFAULT_AS_OF
from hammerprice.schemas import INGEST_REJECTS, LISTING_COLUMNS, VALUATION_COLUMNS
from hammerprice.session import materialize
from hammerprice.sources.store import TableStore

REJECTS = INGEST_REJECTS


@dataclass
class IngestResult:
    listings: DataFrame
    valuations: DataFrame
    rejects: DataFrame


def batch_key(crawl_id: int) -> str:
    return f"crawl-{crawl_id}"


def valuations_for(new_listings: DataFrame, responses: DataFrame, stored_valuations: DataFrame,
                   as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """(valuation rows for new listings with new ids, valuation rejects by listing URL)."""
    keys = ["vin", "mileage", "num_days"]
    lookups = valuation.valuation_lookback(new_listings, as_of).join(
        new_listings.select("id", "url"), "id")
    wanted = responses.join(lookups.select(*keys).distinct(), keys, "left_semi")
    replies = valuation.latest_reply(wanted.select(*keys, "seq", "body"), keys)
    matched = lookups.join(replies, keys, "left")
    reason = F.when(F.col("body").isNull(), F.lit("missing")).otherwise(
        valuation.valuation_reject_reason(F.col("body")))
    marked = materialize(matched.select("id", "url", "num_days", "body", reason.alias("_reason")), "matched-replies")
    good = marked.where(F.col("_reason").isNull()).select(
        F.col("id").alias("listing_id"), "num_days", "body")
    values = good.select("listing_id", *valuation._value_columns())
    numbered = ingest.assign_ids(values, stored_valuations, ["listing_id"])
    rejects = marked.where(F.col("_reason").isNotNull()).select(
        F.lit("valuation").alias("stage"), F.col("url").alias("item"), F.col("_reason").alias("reason"))
    return numbered.select(*VALUATION_COLUMNS), rejects


def nightly_ingest(store: TableStore, index_pages: DataFrame, fragments: DataFrame, responses: DataFrame,
                   crawl_id: int, as_of=DEFAULT_AS_OF, base_url: str = ingest.DEFAULT_BASE_URL) -> IngestResult:
    key = batch_key(crawl_id)
    if store.is_committed(key):
        empty = store.spark.createDataFrame([], REJECTS)
        return IngestResult(store.batch("listings", key).limit(0), store.batch("valuations", key).limit(0), empty)
    listings = store.read("listings", exclude=key)
    stored_valuations = store.read("valuations", exclude=key)
    candidates = ingest.crawl_candidates(index_pages, listings, crawl_id, base_url)
    accepted, page_rejects = ingest.parse_candidates(candidates, fragments)
    new_listings = ingest.assign_ids(accepted, listings, ["url"]).select(*LISTING_COLUMNS)
    store.write_batch("listings", key, new_listings)
    written = store.batch("listings", key)
    new_valuations, valuation_rejects = valuations_for(written, responses, stored_valuations, as_of)
    store.write_batch("valuations", key, new_valuations)
    store.write_batch("ingest_rejects", key, page_rejects.unionByName(valuation_rejects))
    store.commit(key)
    return IngestResult(store.batch("listings", key), store.batch("valuations", key),
                        store.batch("ingest_rejects", key))
