"""Gradient-boosted regression trees: many models over the same rows at once.

A search over learning rates, depths and folds fits hundreds of models that differ in little.
Here they grow together. Features are cut into small codes once. Then each pass over the rows
serves one tree of every model: the rows' residuals are summed by node, column and code, and
the best split of a node follows from its sums alone. Nodes of many rows are split that way,
level by level, so only sums are shuffled. Once a node has few rows (``NODE_ROWS``), these go
to one task, which grows the rest of its subtree.

Each model starts from the mean and adds every tree shrunk by its learning rate. Rows that are
held out give the error after each tree. The result is an ordinary ``GBTRegressionModel``.
"""

from __future__ import annotations

import json
import pickle
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.session import scratch_path

# Least rows of a leaf, and codes into which a number is cut.
LEAF_ROWS = 10
NUMBER_CODES = 32
# A node of at most so many rows is grown further in one task.
NODE_ROWS = 150_000
# Trees after which the scores of all rows are written, so that passes don't apply all trees again.
WRITE_EVERY = 8


@dataclass
class Layout:
    """How feature vectors become codes: numbers by edges, one-hot groups by their slot."""

    positions: list[int]
    edges: list[list[float] | None]
    widths: list[int]

    @property
    def is_group(self) -> np.ndarray:
        return np.array([e is None for e in self.edges])

    @property
    def codes(self) -> int:
        return max(w + 1 if e is None else len(e) + 1 for e, w in zip(self.edges, self.widths))

    def encode(self, x: np.ndarray) -> np.ndarray:
        """One column of codes per number and group. A number's code counts the edges below it; an empty group has 0."""
        columns = []
        for at, edges, width in zip(self.positions, self.edges, self.widths):
            if edges is not None:
                columns.append(np.searchsorted(edges, x[:, at], "left"))
            else:
                group = x[:, at:at + width]
                columns.append((group.argmax(1) + 1) * group.any(1) if width else np.zeros(len(x)))
        return np.stack(columns, 1).astype(np.min_scalar_type(self.codes))


@dataclass
class Tree:
    """Nodes in order, parents first. A split's right child follows its left; leaves have column -1."""

    column: np.ndarray
    code: np.ndarray
    left: np.ndarray
    value: np.ndarray
    rows: np.ndarray
    gain: np.ndarray

    @staticmethod
    def leaf(value: float, rows: int) -> Tree:
        return Tree(*(np.array([x]) for x in (-1, 0, -1, float(value), int(rows), 0.0)))

    def place(self, codes: np.ndarray, is_group: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        node = np.zeros(len(codes), np.int64)
        if not len(codes) or self.column[0] < 0:
            return node
        # The next node by node and code; a leaf leads to itself.
        width, inner = int(codes.max()) + 1, self.column >= 0
        follow = np.repeat(np.arange(len(inner)), width).reshape(-1, width)
        follow[inner] = self.left[inner, None] + _goes_right(np.arange(width), self.code[inner, None], is_group[self.column[inner], None])
        follow, start, column = follow.ravel(), np.arange(len(codes)) * codes.shape[1], np.maximum(self.column, 0)
        flat = np.ascontiguousarray(codes).ravel()
        while True:
            reached = follow.take(node * width + flat.take(start + column.take(node)))
            if np.array_equal(reached, node):
                return node
            node = reached

    def graft(self, node: int, other: Tree) -> None:
        """Puts another tree in the place of a leaf."""
        moved = np.where(other.left > 0, other.left + len(self.column) - 1, -1)
        for name in ("column", "code", "value", "rows", "gain"):
            getattr(self, name)[node] = getattr(other, name)[0]
            setattr(self, name, np.r_[getattr(self, name), getattr(other, name)[1:]])
        self.left[node] = moved[0]
        self.left = np.r_[self.left, moved[1:]]


def _goes_right(codes: np.ndarray, split: np.ndarray, is_group: np.ndarray) -> np.ndarray:
    return np.where(is_group, codes == split, codes > split)


@dataclass
class Boosted:
    """A model: the mean it starts from, its trees, and the held-out mean squared error before and after each."""

    base: float
    trees: list[Tree] = field(default_factory=list)
    errors: list[float] = field(default_factory=list)


def sum_codes(codes: np.ndarray, residuals: np.ndarray, node: np.ndarray, nodes: int, width: int) -> np.ndarray:
    """Sums of residuals and numbers of rows by node, column and code."""
    sums, start = np.empty((2, nodes, codes.shape[1], width)), node * width
    for column in range(codes.shape[1]):
        place = start + codes[:, column]
        sums[0, :, column] = np.bincount(place, residuals, nodes * width).reshape(nodes, width)
        sums[1, :, column] = np.bincount(place, minlength=nodes * width).reshape(nodes, width)
    return sums


def best_splits(sums: np.ndarray, is_group: np.ndarray, whole: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(column, code, gain, sums and rows on the left, sums and rows on the right) of each node's best split.

    The gain is what the split takes off the squared error; 0 without a split that leaves enough rows on both sides.
    """
    whole = sums[:, :, :1].sum(3, keepdims=True) if whole is None else whole
    # Numbers up to a code go left; of a group, one slot goes right.
    left = np.empty_like(sums)
    left[:, :, is_group] = whole - sums[:, :, is_group]
    left[:, :, ~is_group] = np.cumsum(sums[:, :, ~is_group], 3)
    right = whole - left
    allowed = (left[1] >= LEAF_ROWS) & (right[1] >= LEAF_ROWS)
    allowed[:, is_group, 0] = False
    square = lambda x: x[0] ** 2 / np.maximum(x[1], 1)
    gain = np.where(allowed, square(left) + square(right) - square(whole), 0).reshape(sums.shape[1], -1)
    best = gain.argmax(1)
    at = (slice(None), np.arange(len(best)), *np.divmod(best, sums.shape[3]))
    return at[2], at[3], gain[np.arange(len(best)), best], left[at], right[at]


def splits_by_column(codes: np.ndarray, residuals: np.ndarray, node: np.ndarray, nodes: int, is_group: np.ndarray) -> tuple[np.ndarray, ...]:
    """What ``best_splits`` finds, with the sums of one column at a time, each only as wide as its codes."""
    best, whole = None, None
    for column, width in enumerate(codes.max(0).astype(int) + 1):
        own = slice(column, column + 1)
        sums = sum_codes(codes[:, own], residuals, node, nodes, width)
        whole = sums.sum(3, keepdims=True) if whole is None else whole
        found = best_splits(sums, is_group[own], whole)
        if best is None:
            best = found
            continue
        better = found[2] > best[2]
        best[0][better] = column
        for kept, new in zip(best[1:], found[1:]):
            kept[..., better] = new[..., better]
    return best


def grow(codes: np.ndarray, residuals: np.ndarray, depth: int, is_group: np.ndarray) -> Tree:
    """The best tree of a depth, level by level."""
    tree = Tree.leaf(residuals.mean(), len(residuals))
    parts = {name: [getattr(tree, name)] for name in ("column", "code", "left", "value", "rows", "gain")}
    # Rows know their node by its place among those of the last level that may be split.
    node, total, growing = np.zeros(len(codes), np.int64), 1, np.array([0])
    for _ in range(depth):
        column, code, gain, left, right = splits_by_column(codes, residuals, node, len(growing), is_group)
        split = gain > 1e-9
        if not split.any():
            break
        at = growing[split]
        for name, values in (("column", column[split]), ("code", code[split]), ("gain", gain[split]), ("left", total + 2 * np.arange(len(at)))):
            parts[name][-1][at] = values
        children = np.stack([left, right], 2)[:, split].reshape(2, -1)
        for name, values in (("column", -1), ("code", 0), ("left", -1), ("gain", 0.0), ("value", children[0] / children[1]), ("rows", children[1].astype(np.int64))):
            parts[name].append(np.broadcast_to(values, children.shape[1]).copy())
        total += children.shape[1]
        # Deep trees have many nodes of too few rows for two leaves; these cost no further sums.
        growing = np.flatnonzero(children[1] >= 2 * LEAF_ROWS)
        place = np.full(children.shape[1], -1)
        place[growing] = np.arange(len(growing))
        stays = split[node]
        codes, residuals, node = codes[stays], residuals[stays], node[stays]
        right_side = _goes_right(codes[np.arange(len(node)), column[node]], code[node], is_group[column[node]])
        node = place[2 * (np.cumsum(split) - 1)[node] + right_side]
        stays = node >= 0
        codes, residuals, node = codes[stays], residuals[stays], node[stays]
        if not len(growing):
            break
    return Tree(**{name: np.concatenate(values) for name, values in parts.items()})


def make_layout(rows: DataFrame, groups: list[tuple[int, int]], size: int) -> Layout:
    """The layout of ``features`` vectors of a size, given the start and width of each one-hot group.

    Edges are approximate quantiles of the rows.
    """
    grouped = {at + i for at, width in groups for i in range(width)}
    numbers = [i for i in range(size) if i not in grouped]
    x = vector_to_array("features")
    shares = [i / NUMBER_CODES for i in range(1, NUMBER_CODES)]
    edges = rows.agg(*[F.percentile_approx(x[i], shares).alias(f"e{i}") for i in numbers]).first()
    return Layout(numbers + [at for at, _ in groups], [sorted(set(e or [0.0])) for e in edges] + [None] * len(groups),
                  [0] * len(numbers) + [width for _, width in groups])


def _pack_rows(batches: Iterator[pa.RecordBatch], layouts: dict[int, Layout], bases: dict[int, float], models: int) -> Iterator[pa.RecordBatch]:
    """Blocks of rows: codes, labels, what is held out, and the scores of each model so far."""
    for batch in batches:
        parts = batch.column("part").to_numpy()
        for part in np.unique(parts):
            own = batch.filter(pa.array(parts == part))
            x = own.column("x").flatten().to_numpy().reshape(len(own), -1)
            label, held = own.column("label").to_numpy(), own.column("held").to_numpy(zero_copy_only=False)
            scores = np.full((models, len(own)), bases[int(part)])
            errors = ((scores - label)[:, held] ** 2).sum(1)[None]
            yield _block(int(part), layouts[int(part)].encode(x), label, held, scores, errors)


def _block(part: int, *arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([pickle.dumps(arrays)], pa.binary())], ["part", "block"])


@dataclass
class _Pass:
    """What a pass over the blocks needs to know: the models, and the trees that no written score holds yet."""

    shapes: list[tuple[float, int]]
    layouts: dict[int, Layout]
    recent: list[dict[tuple[int, int], Tree]] = field(default_factory=list)
    current: dict[tuple[int, int], Tree] = field(default_factory=dict)
    open: dict[tuple[int, int], dict[int, int]] = field(default_factory=dict)

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for part, block in zip(batch.column("part").to_pylist(), batch.column("block")):
                codes, label, held, scores, errors = pickle.loads(block.as_py())
                is_group = self.layouts[part].is_group
                for trees in self.recent:
                    for i, (rate, _) in enumerate(self.shapes):
                        tree = trees[part, i]
                        scores[i] += rate * tree.value[tree.place(codes, is_group)]
                    errors = np.r_[errors, ((scores - label)[:, held] ** 2).sum(1)[None]]
                yield part, codes, label, held, scores, errors

    def advance(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in self.read(batches):
            yield _block(*block)

    def errors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of squared errors after each tree, one row for each task and part."""
        sums: dict[int, np.ndarray] = {}
        for part, *_, errors in self.read(batches):
            sums[part] = sums.get(part, 0) + errors
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(map(pickle.dumps, sums.values())), pa.binary())], ["part", "errors"])

    def _open_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """(part, model, codes, residuals, nodes) of the rows to learn from, for each model with open nodes."""
        for part, codes, label, held, scores, _ in self.read(batches):
            codes, label, scores = codes[~held], label[~held], scores[:, ~held]
            for i in range(len(self.shapes)):
                if self.open.get((part, i)):
                    yield part, i, codes, label - scores[i], self.current[part, i].place(codes, self.layouts[part].is_group)

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of each open node, one row for each task and node."""
        found: dict[tuple[int, int, int], np.ndarray] = {}
        for part, i, codes, residuals, nodes in self._open_rows(batches):
            for node in self.open[part, i]:
                own = nodes == node
                sums = sum_codes(codes[own], residuals[own], np.zeros(own.sum(), np.int64), 1, self.layouts[part].codes)
                found[part, i, node] = found.get((part, i, node), 0) + sums
        yield _keyed([(*key, sums.tobytes()) for key, sums in found.items()])

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The codes and residuals of each open node."""
        for part, i, codes, residuals, nodes in self._open_rows(batches):
            open_nodes = [(node, nodes == node) for node in self.open[part, i]]
            yield _keyed([(part, i, node, pickle.dumps((codes[own], residuals[own]))) for node, own in open_nodes])

    def split(self, key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """One level below a node, from its sums."""
        part, i, node = (k.as_py() for k in key)
        layout = self.layouts[part]
        sums = sum(np.frombuffer(x.as_py()) for x in table.column("data")).reshape(2, 1, len(layout.positions), layout.codes)
        column, code, gain, left, right = (x[..., 0] for x in best_splits(sums, layout.is_group))
        total, rows = sums[:, 0, 0].sum(1)
        tree = Tree.leaf(total / max(rows, 1), rows)
        if gain > 1e-9:
            tree = Tree(*map(np.array, ([column, -1, -1], [code, 0, 0], [1, -1, -1], [total / rows, left[0] / left[1], right[0] / right[1]],
                                        [int(rows), int(left[1]), int(right[1])], [gain, 0.0, 0.0])))
        return pa.Table.from_batches([_keyed([(part, i, node, pickle.dumps(tree))])])

    def finish(self, key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """The whole subtree of a node, from its rows."""
        part, i, node = (k.as_py() for k in key)
        codes, residuals = map(np.concatenate, zip(*[pickle.loads(x.as_py()) for x in table.column("data")]))
        layout = self.layouts[part]
        tree = grow(codes, residuals, self.open[part, i][node], layout.is_group)
        return pa.Table.from_batches([_keyed([(part, i, node, pickle.dumps(tree))])])


_KEYED = "part int, model int, node int, data binary"


def _keyed(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int32(), pa.binary()))],
                                      ["part", "model", "node", "data"])


def boost(rows: DataFrame, layouts: dict[int, Layout], shapes: list[tuple[float, int]], trees: int) -> dict[tuple[int, int], Boosted]:
    """Models by part and place in ``shapes``, each a learning rate and a depth.

    ``rows`` has part, ``features``, label and held. Each part is a problem of its own, with its own encoding; rows
    that are held out count for its errors alone. The driver sees trees and sums of errors, never rows.
    """
    spark = rows.sparkSession
    sizes = {r["part"]: r for r in rows.groupBy("part").agg(
        F.avg(F.when(~F.col("held"), F.col("label"))).alias("base"), F.count_if(~F.col("held")).alias("n"), F.count_if("held").alias("held")).collect()}
    bases = {part: r["base"] or 0.0 for part, r in sizes.items()}
    models = [(part, i) for part in sizes for i in range(len(shapes))]
    # A block is many rows, so Python gets one at a time: its memory doesn't grow with the blocks of a task.
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")

    def written(blocks: DataFrame) -> DataFrame:
        path = scratch_path(spark, "boosting")
        blocks.write.parquet(path)
        return session.read.schema(state).parquet(path)

    state = "part int, block binary"
    blocks = written(rows.select("part", vector_to_array("features").alias("x"), "label", "held").mapInArrow(
        partial(_pack_rows, layouts=layouts, bases=bases, models=len(shapes)), state))
    tasks = max(spark.sparkContext.defaultParallelism, min(2 * len(models), 4 * spark.sparkContext.defaultParallelism))
    step = _Pass(shapes, layouts)
    result = {m: Boosted(bases[m[0]]) for m in models}

    def below(open_nodes: dict, read, build) -> list[tuple[int, int, int, Tree]]:
        step.open = open_nodes
        found = blocks.mapInArrow(read, _KEYED).repartition(tasks, "part", "model", "node").groupBy("part", "model", "node").applyInArrow(
            lambda key, table: build(key, table), _KEYED)
        return [(r["part"], r["model"], r["node"], pickle.loads(r["data"])) for r in found.collect()]

    for _ in range(trees):
        step.current = {m: Tree.leaf(0.0, sizes[m[0]]["n"]) for m in models}
        # Open nodes and the levels that may follow below them.
        left = {m: {0: shapes[m[1]][1]} for m in models if sizes[m[0]]["n"]}
        while large := {m: big for m, nodes in left.items() if (big := {k: d for k, d in nodes.items() if d and step.current[m].rows[k] > NODE_ROWS})}:
            for part, i, node, tree in below(large, step.sums, step.split):
                levels, at = left[part, i].pop(node), len(step.current[part, i].column)
                step.current[part, i].graft(node, tree)
                if len(tree.column) > 1:
                    left[part, i] |= {at: levels - 1, at + 1: levels - 1}
        small = {m: few for m, nodes in left.items() if (few := {k: d for k, d in nodes.items() if d})}
        if small:
            for part, i, node, tree in below(small, step.rows, step.finish):
                step.current[part, i].graft(node, tree)
        for m in models:
            result[m].trees.append(step.current[m])
        step.recent.append(step.current)
        if len(step.recent) == WRITE_EVERY:
            step.current, step.open = {}, {}
            blocks = written(blocks.mapInArrow(step.advance, state))
            step.recent = []
    step.current, step.open = {}, {}
    errors = blocks.mapInArrow(step.errors, "part int, errors binary").collect()
    for part, i in models:
        sums = sum(pickle.loads(r["errors"])[:, i] for r in errors if r["part"] == part)
        result[part, i].errors = (sums / max(1, sizes[part]["held"])).tolist()
    return result


def spark_model(spark: SparkSession, model: Boosted, layout: Layout, rate: float, depth: int, size: int, label: str) -> GBTRegressionModel:
    """The same model as a GBTRegressionModel for vectors of a size, so that Spark scores and saves it.

    Its first tree is the mean. It is written in the format of saved Spark models and loaded from there.
    """
    nodes: dict[str, list] = {name: [] for name in ("tree", "id", "value", "rows", "gain", "left", "right", "feature", "threshold")}
    for number, tree in enumerate([Tree.leaf(model.base, 0), *model.trees]):
        for i, (column, code, left) in enumerate(zip(tree.column.tolist(), tree.code.tolist(), tree.left.tolist())):
            feature, threshold = -1, None
            if column >= 0:
                edges = layout.edges[column]
                # A slot of a one-hot group is 0 or 1.
                feature, threshold = layout.positions[column] + (0 if edges else code - 1), edges[code] if edges else 0.5
            rows = int(tree.rows[i])
            row = (number, i, float(tree.value[i]), rows, float(tree.gain[i]) / max(rows, 1) if column >= 0 else -1.0,
                   left, left + 1 if left > 0 else -1, feature, threshold)
            for values, value in zip(nodes.values(), row):
                values.append(value)
    about = lambda kind, name, **more: json.dumps({
        "class": f"org.apache.spark.ml.regression.{kind}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
        "uid": f"{name}_{uuid.uuid4().hex[:12]}", "paramMap": {"maxDepth": depth, "labelCol": label}, "defaultParamMap": {
            "featuresCol": "features", "predictionCol": "prediction", "leafCol": "", "impurity": "variance"}, **more})
    # From Arrow, these small tables need no Python on the executors.
    small = lambda **columns: spark.createDataFrame(pa.table(columns)).coalesce(1)
    path, count = scratch_path(spark, "boosted-model"), len(model.trees) + 1
    small(value=[about("GBTRegressionModel", "GBTRegressor", numFeatures=size, numTrees=count)]).write.text(f"{path}/metadata")
    small(_1=pa.array(range(count), pa.int32()), _2=[about("DecisionTreeRegressionModel", "dtr", numFeatures=size) for _ in range(count)],
          _3=[1.0] + [rate] * (count - 1)).write.parquet(f"{path}/treesMetadata")
    nodes["threshold"] = pa.array(nodes["threshold"], pa.float64())
    small(**nodes).selectExpr("int(tree) treeID", """named_struct(
        'id', int(id), 'prediction', value, 'impurity', 0D, 'impurityStats', array(double(rows), 0D, 0D), 'rawCount', rows, 'gain', gain,
        'leftChild', int(left), 'rightChild', int(right), 'split', named_struct(
            'featureIndex', int(feature), 'leftCategoriesOrThreshold', array_compact(array(threshold)), 'numCategories', -1)) nodeData""").write.parquet(f"{path}/data")
    return GBTRegressionModel.load(path)
