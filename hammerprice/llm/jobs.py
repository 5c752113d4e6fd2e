"""One function per corpus job, taking a session and a folder of tables.

Each reads ``documents``, ``pages``, ``embeddings``, ``benchmark`` or ``labels``
whole from ``folder`` and returns one row per document, page or found pair.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.llm import (
    alignment, bpe, decontaminate, language_model, line_dedup, main_text, nearest, secrets, simhash, toxicity, urls, warc)
from hammerprice.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest doc_id among its near-duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, with a digest of those items."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by known shape, a digest of their places, and all places."""
    found = secrets.scan_secrets(read_table(spark, folder, "documents"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in secrets.SHAPES], F.sha2(places("base"), 256).alias("base_sha256"),
                        places(F.array_sort(F.concat("base", "added"))).alias("spans"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Each document encoded and decoded again: number of tokens, and digests of the ids and of the decoded text.

    ``vocabulary`` is the path of a vocabulary file; by default ``word_bpe_49k.json`` in $TOKENIZER_DIR.
    """
    rules = bpe.read_vocabulary(vocabulary or default_vocabulary())
    return bpe.round_trip(read_table(spark, folder, "documents"), rules, _token_digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _token_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for rows (doc_id, ids, text)."""
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for batch in batches:
        ids, texts = batch.column(1), batch.column(2).to_pylist()
        flat = ids.flatten().to_numpy().astype("<u4")
        ends = np.cumsum([0, *ids.value_lengths().to_pylist()])
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(np.diff(ends).astype(np.int64)),
            pa.array([digest(flat[a:b].tobytes()) for a, b in zip(ends, ends[1:])], pa.string()),
            pa.array([digest(t.encode()) for t in texts], pa.string()),
        ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels of all but a quarter of the ids."""
    return judged_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def judged_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted); held-out documents are only scored."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.fit(documents.where(~held_out), labels)
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a hidden Markov model and under single-word counts.

    Both learn from all but a tenth of the ids.
    """
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return language_model.likelihoods(documents, held_out)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the runs of lines that an earlier one has, and the number of lines deleted."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents")).select("doc.doc_id", "text", "n_removed")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vec_id, components in whole 64ths."""
    vectors = read_table(spark, folder, "embeddings").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    scaled = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"))
    return nearest.top_k(scaled, "vec_id % 20 = 0", k=20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives, repeated payloads once, and reads every record back."""
    path = warc.archive(warc.page_records(read_table(spark, folder, "pages")))
    page = lambda c: F.regexp_extract(c, r"page:(-?\d+)", 1).cast("bigint")
    return warc.read_archive(spark, path).select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or by the words of its host and path."""
    return urls.judge(read_table(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each page without the site's template, and its length."""
    return main_text.main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def aligned_tokens(spark: SparkSession, folder: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how common the linked pairs of ids are.

    ``first`` is the path of a byte-level BPE file, ``second`` that of a SentencePiece model; by default
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in $TOKENIZER_DIR.
    """
    at = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    models = alignment.read_models(first or at("byte_bpe_50k.json"), second or at("piece_bpe_32k.model"))
    return alignment.align_corpus(read_table(spark, folder, "documents"), models)
