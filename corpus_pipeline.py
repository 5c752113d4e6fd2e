"""From raw documents to training tokens: the corpus cleaning pipeline.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage
before it kept, and the folder of tables, and returns what it keeps. All but the last
return the columns of ``documents``, extra ones included. Rows with a NULL doc_id can't be
named by a decision, so they are kept; rows that share a doc_id share its decisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.llm import bpe, decontaminate, jobs, line_dedup, simhash
from hammerprice.session import materialize
from hammerprice.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id isn't among those of ``rejected``.

    The ids are written first, so that Spark knows their size and broadcasts them only if they are few.
    """
    ids = materialize(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return _without(docs, jobs.judged_toxicity(docs, read_table(spark, folder, "labels")).where("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the runs of lines that earlier documents have; documents with nothing of their own go."""
    cut = line_dedup.drop_repeated_lines(docs).where("n_removed = 0 OR trim(text) != ''")
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("doc.n_chars"))
    return cut.select(*[changed.get(c, F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates."""
    return _without(docs, simhash.near_duplicates(docs, shingle_words=3, max_bits=3).where("doc_id > component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return _without(docs, decontaminate.contamination(docs, read_table(spark, folder, "benchmark")).where("contaminated"))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded): the token ids of each text, and what they stand for."""
    rules = bpe.read_vocabulary(jobs.default_vocabulary())
    return bpe.round_trip(docs, rules).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", F.col("text").alias("decoded"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
