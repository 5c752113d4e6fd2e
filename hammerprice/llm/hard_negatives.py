"""Exact mining of hard negatives by a vertical scan of vector columns (BOND).

Vectors lie in shards, one column per dimension, with each column's least and greatest
value. An anchor reads the columns in descending order of its own components. What the
unread columns can still add bounds every candidate's score, so candidates that can't reach
the wanted range of scores leave the scan early, and only the last few are read whole.

Anchors travel in blocks. The same bounds, taken over a whole block and a whole shard, tell
beforehand which blocks need which shards at all.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.session import materialize

SHARD_ROWS = 5000
BLOCK_ROWS = 1000
# Columns read between two looks at the bounds.
STEP = 8
# Bytes of vectors in a shard or block, for very long vectors.
PACK_BYTES = 64 << 20
_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and ``vector``, an array of whole numbers as doubles; ``is_anchor`` is a condition
    on its rows. An anchor's positives are the other rows of its label with the highest inner products. For each,
    the best rows of other labels are returned whose score is between ``low_percent`` and ``high_percent`` of the
    positive's. Ties go to the smaller vec_id. Rows with a NULL id, label or vector take no part; of rows with one
    vec_id, that with the smallest label and vector counts. Vectors of different lengths are never compared. An
    anchor without positives, or a positive without such negatives, has no rows. Scores beyond 64 bits are held at the limit.
    """
    rows = materialize(
        vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(F.struct("label", "vector")).alias("row"))
        .select("vec_id", "row.label", "row.vector").withColumn("is_anchor", F.expr(is_anchor)), "vectors")
    shards = _pack(rows.drop("is_anchor"), SHARD_ROWS, "shards")
    anchors = rows.where("is_anchor").drop("is_anchor")

    near = _search(_pack(anchors, BLOCK_ROWS, "anchors"), shards, positives)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = materialize(near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).groupBy("anchor_id").agg(
        F.collect_list("vec_id").alias("positive_ids"), F.collect_list("score").alias("positive_scores")), "positives")
    with_ranges = anchors.join(near, anchors["vec_id"] == near["anchor_id"]).drop("anchor_id")

    far = _search(_pack(with_ranges, BLOCK_ROWS, "ranges", (low_percent, high_percent)), shards, negatives)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return far.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _pack(rows: DataFrame, size: int, name: str, percents: tuple[int, int] | None = None) -> DataFrame:
    """Rows in packs of like length and label: bounds of each column, and the packed vectors."""
    order = [F.size("vector"), F.col("label"), F.col("vec_id")]
    label = rows.schema["label"].dataType.simpleString()
    packs = rows.repartitionByRange(max(1, -(-rows.count() // size)), *order).sortWithinPartitions(*order).mapInArrow(
        partial(_packs, size=size, percents=percents),
        f"pack bigint, length int, first {label}, last {label}, low array<double>, high array<double>, least double, data binary")
    return materialize(packs, name)


def _packs(batches: Iterator[pa.RecordBatch], size: int, percents: tuple[int, int] | None) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(lengths)) + 1), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            length = int(lengths[a]) if b > a else 0
            step = max(1, min(size, PACK_BYTES // (8 * max(1, length))))
            for at in range(a, b, step):
                part = batch.slice(at, min(step, b - at))
                x = part.column("vector").flatten().to_numpy().reshape(len(part), length)
                labels = part.column("label").to_pylist()
                packed = {"ids": part.column("vec_id").to_numpy(), "labels": np.array(labels), "columns": np.ascontiguousarray(x.T)}
                least = None
                if percents:
                    packed["ranges"] = [
                        [(i, score, *_range(score, *percents)) for i, score in zip(ids, scores)]
                        for ids, scores in zip(part.column("positive_ids").to_pylist(), part.column("positive_scores").to_pylist())]
                    least = float(min(r[2] for ranges in packed["ranges"] for r in ranges))
                yield pa.RecordBatch.from_pylist([{
                    "pack": number, "length": length, "first": labels[0], "last": labels[-1], "low": x.min(0).tolist(),
                    "high": x.max(0).tolist(), "least": least, "data": pickle.dumps(packed)}], pa.schema([
                        ("pack", pa.int64()), ("length", pa.int32()), ("first", part.column("label").type), ("last", part.column("label").type),
                        ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), ("least", pa.float64()), ("data", pa.binary())]))
                number += 1


def _range(score: int, low: int, high: int) -> tuple[int, int]:
    """The whole numbers n with low * score <= 100 * n <= high * score."""
    return -(-low * score // 100), high * score // 100


def needed_pairs(blocks: DataFrame, shards: DataFrame) -> DataFrame:
    """(block, shard) for each pair that can hold a result.

    A block that looks for positives needs the shards that hold its labels. One that looks for
    negatives needs those where some product can reach its least wanted score. Only bounds are
    read here: about a thousandth of the vectors.
    """
    shared = max(1, shards.count())
    slots = F.explode(F.sequence(F.lit(0), F.lit(shared - 1))).alias("slot")
    b = blocks.select(F.col("pack").alias("block"), "length", "first", "last", "low", "high", "least", slots).alias("b")
    s = shards.select(F.col("pack").alias("shard"), "length", "first", "last", "low", "high",
                      F.pmod(F.xxhash64("pack"), F.lit(shared)).cast("int").alias("slot")).alias("s")
    most = F.aggregate(
        F.arrays_zip(F.col("b.low").alias("p"), F.col("b.high").alias("q"), F.col("s.low").alias("u"), F.col("s.high").alias("v")), F.lit(0.0),
        lambda total, x: total + F.greatest(x["p"] * x["u"], x["p"] * x["v"], x["q"] * x["u"], x["q"] * x["v"]))
    reaches = F.when(F.col("b.least").isNull(), F.expr("s.first <= b.last AND b.first <= s.last")).otherwise(
        most + F.abs(most) * 1e-9 + 1 >= F.col("b.least"))
    return b.join(s, (F.col("b.slot") == F.col("s.slot")) & (F.col("b.length") == F.col("s.length")) & reaches).select("block", "shard")


def _search(blocks: DataFrame, shards: DataFrame, k: int) -> DataFrame:
    """The k best rows of every needed shard for each anchor, and for each of its ranges if it has any."""
    pairs = materialize(needed_pairs(blocks, shards), "pairs")
    tasks = pairs.join(blocks.select(F.col("pack").alias("block"), F.col("data").alias("anchors")), "block").join(
        shards.select(F.col("pack").alias("shard"), "low", "high", "data"), "shard").select("anchors", "low", "high", "data")
    return tasks.mapInArrow(partial(_scan_all, k=k), _FOUND)


def _scan_all(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
    for batch in batches:
        for row in range(len(batch)):
            block, low, high, shard = (c[row].as_py() for c in batch.columns)
            found = list(_scan_block(pickle.loads(block), np.array(low), np.array(high), pickle.loads(shard), k))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 5)], names)


def _scan_block(block: dict, low: np.ndarray, high: np.ndarray, shard: dict, k: int) -> Iterator[tuple]:
    columns, queries = shard["columns"], block["columns"].T
    largest = np.maximum(np.abs(low), np.abs(high))
    if len(largest) and (np.abs(queries) @ largest).max() >= 2.0 ** 52:
        # Products that doubles can't hold: whole numbers of any size.
        whole = np.frompyfunc(int, 1, 1)
        columns, queries, low, high = whole(columns), whole(queries), whole(low), whole(high)
    limit = 2 ** 63 - 1
    for i, (anchor, label) in enumerate(zip(block["ids"], block["labels"])):
        ranges = block["ranges"][i] if "ranges" in block else [(None, None, -np.inf, np.inf)]
        alike = shard["labels"] == label
        candidates = np.flatnonzero(~alike if "ranges" in block else alike & (shard["ids"] != anchor))
        rows, scores = scan(columns, low, high, queries[i], candidates, [r[2:] for r in ranges], k)
        ids = shard["ids"][rows]
        order = np.lexsort((ids, -scores))
        for positive, positive_score, least, most in ranges:
            inside = order[(scores[order] >= least) & (scores[order] <= most)][:k]
            for at in inside:
                yield int(anchor), positive, positive_score, int(ids[at]), max(-limit, min(limit, int(scores[at])))


def scan(columns: np.ndarray, low: np.ndarray, high: np.ndarray, query: np.ndarray, rows: np.ndarray,
         ranges: list[tuple], k: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, scores): of ``rows``, all that can be among the k best products within one of the ranges.

    ``columns`` holds one array per dimension; ``low`` and ``high`` are their least and greatest values.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    ends = np.array([query * low, query * high])[:, order]
    # What the columns from each place on add at most and at least.
    most, least = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.max(0, initial=None), ends.min(0, initial=None)))
    scores = np.zeros(len(rows), columns.dtype)
    for at in range(0, len(order), STEP):
        part = order[at:at + STEP]
        scores = scores + query[part] @ columns[part[:, None], rows]
        after = min(at + STEP, len(order))
        top, bottom = scores + most[after], scores + least[after]
        keep = np.zeros(len(rows), bool)
        for lower, upper in ranges:
            possible = (top >= lower) & (bottom <= upper)
            certain = bottom[(bottom >= lower) & (top <= upper)]
            if len(certain) >= k:
                possible &= top >= np.sort(certain)[-k]
            keep |= possible
        rows, scores = rows[keep], scores[keep]
        if not len(rows):
            break
    return rows, scores
