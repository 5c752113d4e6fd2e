"""Exact top-k search by inner product over ball trees.

Vectors are dealt to shards of a bounded size, and each shard builds a ball tree: nodes
with a centre and a radius. No vector in a ball has a higher inner product with a query
than ``query . centre + |query| * radius``. Each query visits the leaves of a tree by that
bound, highest first, and ends once the bound misses its current k-th score; queries that
visit the same leaf are scored together. Every block of queries first searches one shard;
the k-th scores found there go along to all others.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.session import materialize

# Every query goes to every shard, so shards grow to their largest size before there are more than FEW_SHARDS.
LEAST_SHARD_ROWS, SHARD_ROWS = 8192, 65536
FEW_SHARDS = 32
BLOCK_ROWS = 4096
LEAF_ROWS = 512
_LOWEST = np.iinfo(np.int64).min
_FOUND = "block int, queries binary, query_id array<bigint>, vec_id array<bigint>, score array<bigint>"


def top_k(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the highest inner product for each query row.

    ``vectors`` has vec_id and ``vector``, an array of whole numbers as doubles; ``is_query`` is a condition on its
    rows. A query is compared with every row but those of its own vec_id, and with vectors of its own length alone.
    Ties go to the smaller vec_id. Rows whose vec_id or vector is NULL take no part. vec_id is expected to be unique;
    repeated ones count as rows of their own. Scores beyond 64 bits are held at the limit.
    """
    rows = materialize(vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "vector", F.expr(is_query).alias("is_query")), "vectors")
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards = max(1, -(-total // SHARD_ROWS), min(FEW_SHARDS, -(-total // LEAST_SHARD_ROWS)))
    blocks = max(1, -(-asked // BLOCK_ROWS))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    trees = materialize(rows.groupBy(place(shards).alias("shard")).applyInArrow(_plant, "shard int, tree binary"), "ball-trees")
    queries = rows.where("is_query").groupBy(place(blocks).alias("block")).applyInArrow(_pack, "block int, queries binary")

    home = F.col("block") % shards
    first = materialize(_search(queries.withColumn("shard", home), trees, k), "first-scores")
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != home)
    rest = _search(first.select("block", "queries", F.explode(others).alias("shard")), trees, k)
    found = first.unionByName(rest).select(F.explode(F.arrays_zip("query_id", "vec_id", "score")).alias("f")).select("f.*")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _arrays(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a group by the length of the vectors."""
    ids, vectors = table.column("vec_id").to_numpy(), table.column("vector").combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    ends = np.cumsum(sizes)
    flat = vectors.flatten().to_numpy()
    return {int(d): (ids[sizes == d], flat[(ends[sizes == d] - d)[:, None] + np.arange(d)]) for d in np.unique(sizes)}


def _compact(x: np.ndarray) -> np.ndarray:
    """Whole numbers in the smallest type that holds them all."""
    top = np.abs(x).max(initial=0)
    return next((x.astype(t) for t in (np.int8, np.int16, np.int32) if top <= np.iinfo(t).max), x)


def _plant(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    trees = {d: _tree(ids, x) for d, (ids, x) in _arrays(table).items()}
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "tree": pa.array([pickle.dumps(trees)], pa.binary())})


def _tree(ids: np.ndarray, x: np.ndarray) -> dict[str, np.ndarray]:
    """The leaves of a ball tree: range of vectors, centre and radius. Vectors of a leaf are neighbours."""
    order, leaves, centres, radii, waiting = np.arange(len(ids)), [], [], [], [(0, len(ids))]
    while waiting:
        a, b = waiting.pop()
        own = x[order[a:b]]
        centre = own.mean(0)
        away = np.linalg.norm(own - centre, axis=1)
        if b - a > LEAF_ROWS:
            # Halves along the line from the farthest vector to the one farthest from it.
            pole = own[away.argmax()]
            other = own[np.linalg.norm(own - pole, axis=1).argmax()]
            order[a:b] = order[a:b][np.argsort(own @ (other - pole), kind="stable")]
            waiting += [(a, (a + b) // 2), ((a + b) // 2, b)]
        else:
            leaves.append((a, b))
            centres.append(centre)
            radii.append(away.max())
    return {"ids": ids[order], "x": _compact(x[order]), "leaves": np.array(leaves), "centres": np.array(centres), "radii": np.array(radii)}


def _pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """A block of queries by their length: ids, vectors, and the lowest score that still counts for each."""
    queries = {d: (ids, _compact(x), np.full(len(ids), _LOWEST)) for d, (ids, x) in _arrays(table).items()}
    return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "queries": pa.array([pickle.dumps(queries)], pa.binary())})


def _search(blocks: DataFrame, trees: DataFrame, k: int) -> DataFrame:
    """Each block of queries against the tree of its shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed, tree in zip(*batch.columns):
                queries, trees, found = pickle.loads(packed.as_py()), pickle.loads(tree.as_py()), [np.empty((3, 0), np.int64)]
                for d, (ids, x, least) in queries.items():
                    if d in trees:
                        best, least = _best(trees[d], ids, x, least, k)
                        queries[d] = (ids, x, least)
                        found.append(best)
                columns = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in np.concatenate(found, 1)]
                yield pa.RecordBatch.from_arrays([pa.array([block.as_py()], pa.int32()), pa.array([pickle.dumps(queries)], pa.binary()), *columns],
                                                 ["block", "queries", "query_id", "vec_id", "score"])

    # Blocks that go to many shards are far larger together than the table they come from, so neither side is ever broadcast.
    return blocks.join(trees.hint("merge"), "shard").select("block", "queries", "tree").mapInArrow(run, _FOUND)


def _best(tree: dict, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows (query id, id, score) of the k best vectors of a tree that reach ``least``, and the scores to reach from now on."""
    least, queries = least.copy(), queries.astype(float)
    lengths = np.linalg.norm(queries, axis=1)
    bounds = queries @ tree["centres"].T + lengths[:, None] * tree["radii"]
    bounds += 1e-9 * (1 + np.abs(bounds)) + 1e-6  # rounding never hides a vector
    bounds[np.isnan(bounds)] = np.inf  # nor does a bound too large for a double
    top = lengths.max() * (np.abs(tree["centres"]).max(initial=0) * queries.shape[1] + tree["radii"].max(initial=0))
    # The smallest type in which all scores are exact.
    kind = np.float32 if top < 2.0 ** 23 else np.float64 if top < 2.0 ** 52 else None
    queries = queries.astype(kind or np.float64)
    turn = np.argsort(np.argsort(-bounds, 1), 1)
    # Place of the query, id and score of what was found so far.
    found, start = np.empty((3, 0), np.int64), 0
    while start < len(tree["leaves"]):
        end = max(1, 2 * start)
        visits, parts = (turn >= start) & (turn < end) & (bounds >= least[:, None]), [found]
        if not visits.any():
            break
        for leaf in np.flatnonzero(visits.any(0)):
            a, b = tree["leaves"][leaf]
            parts.append(_score(tree["ids"][a:b], tree["x"][a:b], np.flatnonzero(visits[:, leaf]), query_ids, queries, least, k, kind))
        found, start = np.concatenate(parts, 1), end
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        full = found[:, rank == k - 1]
        least[full[0]] = np.maximum(least[full[0]], full[2])
        found = found[:, rank < k]
    return np.stack([query_ids[found[0]], found[1], found[2]]), least


def _score(ids: np.ndarray, x: np.ndarray, at: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray,
           k: int, kind: type | None) -> np.ndarray:
    """(place of the query, id, score) of the vectors of a leaf that may be among the k best of the queries ``at``."""
    scores = queries[at] @ x.astype(kind).T if kind else np.stack([_long_products(x, q) for q in queries[at]])
    for i in np.flatnonzero(np.isin(query_ids[at], ids)):
        scores[i, ids == query_ids[at[i]]] = _LOWEST
    reach = np.maximum(least[at], _LOWEST + 1).astype(scores.dtype)
    new = np.flatnonzero(least[at] == _LOWEST)
    if len(ids) >= k and len(new):
        reach[new] = np.maximum(reach[new], np.partition(scores[new], len(ids) - k, 1)[:, len(ids) - k])
    query, row = np.nonzero(scores >= reach[:, None])
    keep = ids[row] != query_ids[at[query]]
    query, row = query[keep], row[keep]
    return np.stack([at[query], ids[row], scores[query, row].astype(np.int64)])


def _long_products(x: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products that a double can't hold, in whole numbers."""
    whole = [int(v) for v in query]
    products = [sum(int(a) * b for a, b in zip(row, whole)) for row in x]
    return np.array([min(max(p, -2 ** 63 + 1), 2 ** 63 - 1) for p in products], np.int64)
