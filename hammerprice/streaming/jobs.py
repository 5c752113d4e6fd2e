"""Structured Streaming versions of the ingest, fetch tracking, valuation, index and scoring jobs.

Every stream reads Parquet files as they land in a folder and hands each
micro-batch to ``foreachBatch``. A micro-batch writes its rows into a new
attempt folder of its ``batch=<stream>-<id>`` partition of the stored tables
and is committed last; readers only see committed attempts, and a batch that
finds itself committed does nothing.
The stream checkpoint (in the shared folder) records which files were read,
so a stopped stream resumes where it left off. Streams that must pass each
key once (URL, reply seq, request id) drop repeats in the stream itself, with
the seen keys kept in the checkpointed state, rather than re-reading their
own output on every batch.

Results that are keyed (latest fetch per URL, the daily index by date) are
kept as upsert logs: each batch appends the new values of the keys it
changed, and the table is read as the latest value per key (merge on read).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hammerprice import schemas
from hammerprice.operators import extract, ingest, market, scoring, valuation
from hammerprice.operators.ids import consecutive_ids, max_id
from hammerprice.schemas import LISTING_COLUMNS, VALUATION_COLUMNS
from hammerprice.sources.models import ModelStore
from hammerprice.session import materialize
from hammerprice.sources.store import TableStore

S = T.StringType()
STREAM_SCHEMAS = {
    "appended_replies": schemas.APPENDED_REPLIES,
    "stream_valuation_rejects": T.StructType([T.StructField("seq", T.LongType()), T.StructField("reason", S)]),
    "fetch_updates": T.StructType([
        T.StructField("url", S), T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()), T.StructField("fetches", T.LongType())]),
    "quotes_landed": schemas.MARKET_QUOTES,
    "daily_updates": T.StructType([f for f in schemas.MARKET_QUOTES.fields if f.name != "seq"]),
    "stream_scores": T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("variant", S),
        T.StructField("version", S), T.StructField("prediction", T.DoubleType())]),
    "stream_scoring_rejects": T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("stage", S), T.StructField("reason", S)]),
}


def stream_store(spark: SparkSession, root: str, base_folder: str | None) -> TableStore:
    return TableStore(spark, root, base_folder, STREAM_SCHEMAS)


def _keep_state_on_disk(spark: SparkSession) -> None:
    """Streams started from now on keep their state in RocksDB, so seen keys don't fill the executors' memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _run(spark: SparkSession, landing: str, schema: T.StructType, checkpoint: str, handle,
         available_now: bool = True, max_files: int | None = None, once_per: list[str] | None = None):
    """Run ``handle`` on each micro-batch of the files landing in a folder.

    ``once_per`` names the key that must reach ``handle`` only once over the
    life of the stream: the stream drops later rows of a seen key itself,
    keeping the seen keys in its checkpointed state, so no batch has to scan
    what earlier batches wrote.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(landing)
    if once_per:
        _keep_state_on_disk(spark)
        rows = rows.dropDuplicates(once_per)
    stream = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = stream.trigger(availableNow=True).start() if available_now else stream.start()
    if available_now:
        query.awaitTermination()
    return query


def _once(store: TableStore, key: str, work) -> None:
    if not store.is_committed(key):
        work()
        store.commit(key)


# -- listings ingest -----------------------------------------------------------------------------------------


def ingest_batch(store: TableStore, fetches: DataFrame, stored_urls: DataFrame, key: str) -> None:
    """Append each URL of a batch of landed fetches that was not stored when the stream started.

    The stream passes each URL on once, so only the stored URLs (a snapshot
    taken at start) are left to exclude; the ids continue from the largest
    stored or appended id.
    """
    def work():
        parsed = fetches.select("url", *extract.listing_fields(fetches))
        new = ingest.new_listing_urls(parsed, stored_urls)
        top = max_id(store.read("listings", exclude=key).select("id"))
        numbered = consecutive_ids(new, ["url"], top).select(*LISTING_COLUMNS)
        store.write_batch("listings", key, numbered)
    _once(store, key, work)


def run_listing_ingest(spark: SparkSession, landing: str, store: TableStore, checkpoint: str, **kw):
    stored_urls = materialize(store.read("listings").select("url"), "stored-urls-at-start")
    return _run(spark, landing, schemas.LISTING_FRAGMENTS, checkpoint,
                lambda df, i: ingest_batch(store, df, stored_urls, f"ingest-{i}"), once_per=["url"], **kw)


def appended_listings(store: TableStore) -> DataFrame:
    return store.appended("listings").where(F.col("batch").startswith("ingest-")).select(*LISTING_COLUMNS)


# -- latest fetch per URL --------------------------------------------------------------------------------------


def latest_fetch_stream(fetches: DataFrame) -> DataFrame:
    """Streaming aggregate: per URL the latest (fetched_at, fetch_id) and the number of distinct fetches.

    Repeated deliveries are dropped by fetch_id in the stream's state, so the
    count is of distinct fetches; no watermark is set, so late fetches still count.
    """
    distinct = fetches.select("url", "fetch_id", "fetched_at").dropDuplicates(["fetch_id"])
    return distinct.groupBy("url").agg(
        F.max_by(F.struct("fetch_id", "fetched_at"), F.struct("fetched_at", "fetch_id")).alias("best"),
        F.count(F.lit(1)).alias("fetches")).select(
        "url", F.col("best.fetch_id").alias("fetch_id"), F.col("best.fetched_at").alias("fetched_at"), "fetches")


def run_latest_fetch(spark: SparkSession, landing: str, store: TableStore, checkpoint: str, **kw):
    fetches = spark.readStream.schema(schemas.LISTING_FRAGMENTS).parquet(landing)

    def handle(updates: DataFrame, i: int):
        key = f"fetch-{i}"
        _once(store, key, lambda: store.write_batch("fetch_updates", key, updates))

    _keep_state_on_disk(spark)
    stream = latest_fetch_stream(fetches).writeStream.outputMode("update").foreachBatch(handle).option(
        "checkpointLocation", checkpoint)
    query = stream.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _batch_number(col: str = "batch") -> F.Column:
    return F.regexp_extract(F.col(col), r"-([0-9]+)$", 1).cast("bigint")


def latest_fetches(store: TableStore) -> DataFrame:
    """The upserted table: per URL, the values of its most recent update."""
    log = store.appended("fetch_updates")
    return log.groupBy("url").agg(F.max_by(F.struct("fetch_id", "fetched_at", "fetches"), _batch_number()).alias("v"))\
        .select("url", "v.fetch_id", "v.fetched_at", "v.fetches")


# -- valuation replies -----------------------------------------------------------------------------------------


def valuation_batch(store: TableStore, replies: DataFrame, key: str) -> None:
    """Append the usable ingest replies of a batch and record its rejects (the stream passes each seq once)."""
    def work():
        new = valuation.ingest_replies(replies).join(store.appended("appended_replies").select("seq"), "seq", "left_anti")
        marked = materialize(valuation.with_reject_reason(new), "marked-replies")
        loaded = marked.where(F.col("reason").isNull()).select("seq", *valuation._value_columns())
        numbered = materialize(consecutive_ids(loaded, ["seq"], max_id(store.read("valuations", exclude=key))), "new-valuations")
        store.write_batch("valuations", key, numbered)
        store.write_batch("appended_replies", key, numbered)
        rejects = marked.where(F.col("reason").isNotNull())
        store.write_batch("stream_valuation_rejects", key, rejects.select("seq", "reason"))
    _once(store, key, work)


def run_valuation_ingest(spark: SparkSession, landing: str, store: TableStore, checkpoint: str, **kw):
    return _run(spark, landing, schemas.VALUATION_RESPONSES, checkpoint,
                lambda df, i: valuation_batch(store, df, f"valuation-{i}"), once_per=["seq"], **kw)


def streamed_valuations(store: TableStore) -> DataFrame:
    return store.appended("appended_replies").select("seq", *VALUATION_COLUMNS)


# -- daily index refresh ---------------------------------------------------------------------------------------


def daily_index(store: TableStore) -> DataFrame:
    """The stored daily index: per date, the values of its most recent update."""
    log = store.appended("daily_updates")
    cols = [c for c in market.VALUE_COLUMNS]
    return log.groupBy("date").agg(F.max_by(F.struct(*cols), _batch_number()).alias("v")).select(
        "date", *[F.col(f"v.{c}").alias(c) for c in cols])


def market_batch(spark: SparkSession, store: TableStore, quotes: DataFrame, key: str,
                 start=market.DEFAULT_START, as_of=market.DEFAULT_AS_OF) -> None:
    """Land a batch of quotes, recompute the filled index (one row per day) and upsert changed days."""
    def work():
        store.write_batch("quotes_landed", key, quotes)
        landed = store.appended("quotes_landed").drop("batch").unionByName(store.batch("quotes_landed", key))
        everything = landed.dropDuplicates(["seq"])
        fresh = market.daily_market_index(spark, everything, start, as_of)
        current = daily_index(store)
        changed = fresh.join(current, [*fresh.columns], "left_anti")
        store.write_batch("daily_updates", key, changed)
    _once(store, key, work)


def run_market_refresh(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                       as_of=market.DEFAULT_AS_OF, **kw):
    return _run(spark, landing, schemas.MARKET_QUOTES, checkpoint,
                lambda df, i: market_batch(spark, store, df, f"market-{i}", as_of=as_of), **kw)


# -- request scoring -------------------------------------------------------------------------------------------


def scoring_batch(store: TableStore, models: ModelStore, bodies: DataFrame, responses: DataFrame,
                  quotes: DataFrame, registry: DataFrame, key: str) -> None:
    """Score a batch of requests (the stream passes each request_id once); rejects keep their reason."""
    def work():
        scored, rejects = scoring.score_requests(models, materialize(bodies, "request-batch"), responses, quotes, registry)
        store.write_batch("stream_scores", key, scored)
        store.write_batch("stream_scoring_rejects", key, rejects)
    _once(store, key, work)


def run_request_scoring(spark: SparkSession, landing: str, store: TableStore, models: ModelStore,
                        responses: DataFrame, quotes: DataFrame, registry: DataFrame, checkpoint: str, **kw):
    # The registry is read once, when the stream starts, so every batch uses the same best models.
    registry = materialize(registry, "registry-at-start")
    return _run(spark, landing, schemas.REQUEST_BODIES, checkpoint,
                lambda df, i: scoring_batch(store, models, df, responses, quotes, registry, f"score-{i}"),
                once_per=["request_id"], **kw)


def streamed_scores(store: TableStore) -> DataFrame:
    return store.appended("stream_scores").select("request_id", "variant", "version", "prediction")


def checkpoint_path(root: str, name: str) -> str:
    return os.path.join(root, "_streams", name)
