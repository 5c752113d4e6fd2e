"""Seeded split, gradient-boosted price models, cross-validated tuning and RMSE.

The split and the folds come from hashes of (seed, id), so a row's assignment
never depends on partitioning or on the other rows. Tuning fits whole
pipelines (encoders included) per fold, so held-out fold labels never reach
an encoder.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.operators import boosting
from hammerprice.operators.dataset import numeric_features
from hammerprice.operators.features import LABEL, TARGET_ENCODED, encoding_pipeline

TEST_SHARE = 0.2
DEFAULT_FOLDS = 5
DEFAULT_DRAWS = 5
# Search bounds: learning rate in [0.01, 0.1), depth in [3, 15), trees in [10, 100); upper bounds excluded.
LEARNING_RATE_BOUNDS = (0.01, 0.1)
DEPTH_BOUNDS = (3, 15)
TREE_BOUNDS = (10, 100)
# Share of the rows on which a single fit tries how many trees serve best.
VALIDATION_SHARE = 0.1
# Values of percentile_approx: ranks are off by at most one in this many rows.
_RANK_ACCURACY = 10_000
_UNIT = 1 << 40


@dataclass(frozen=True)
class BoostParams:
    learning_rate: float
    max_depth: int
    num_trees: int


def _unit_hash(seed: int, salt: str) -> F.Column:
    """A uniform number in [0, 1) from (seed, salt, id)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col("id"))
    return F.pmod(h, F.lit(_UNIT)).cast("double") / float(_UNIT)


def train_test_split(rows: DataFrame, seed: int, folds: int = DEFAULT_FOLDS) -> DataFrame:
    """rows plus split ('train' or 'test') and fold (0..folds-1 on train rows, else NULL)."""
    is_test = _unit_hash(seed, "split") < TEST_SHARE
    fold = F.floor(_unit_hash(seed, "fold") * folds).cast("int")
    return rows.withColumns({
        "split": F.when(is_test, F.lit("test")).otherwise(F.lit("train")),
        "fold": F.when(is_test, F.lit(None).cast("int")).otherwise(fold),
    })


def _encoded(fit_on: DataFrame, rows: DataFrame, variant: str, part: int, held: F.Column) -> tuple[PipelineModel, DataFrame, boosting.Layout, int]:
    """Encoders fitted on some rows, all rows as one part to boost, the layout of their features and its size."""
    encoders = encoding_pipeline(variant).fit(fit_on)
    groups, at = [], len(numeric_features(variant))
    for labels in encoders.stages[1].labelsArray:
        groups.append((at, len(labels)))
        at += len(labels)
    encoded = encoders.transform(rows).select(
        F.lit(part).alias("part"), "features", F.col(LABEL).alias("label"), F.coalesce(held, F.lit(False)).alias("held"))
    size = at + len(TARGET_ENCODED)
    return encoders, encoded, boosting.make_layout(encoded.where("NOT held"), groups, size), size


def fit_price_model(train: DataFrame, variant: str, params: BoostParams, seed: int, validate: bool = True) -> PipelineModel:
    """Encoders and boosted trees fitted on all rows of ``train``.

    With ``validate``, a second model leaves out a tenth of the rows. Both grow in the same passes, and the model
    keeps as many trees as served the second best on the rows it never saw: none, if the mean price is best.
    """
    encoders, rows, layout, size = _encoded(train, train, variant, 0, F.lit(False))
    layouts = {0: layout}
    if validate:
        held = _unit_hash(seed, "validation") < VALIDATION_SHARE
        _, trial, layouts[1], _ = _encoded(train.where(~held), train, variant, 1, held)
        rows = rows.unionByName(trial)
    models = boosting.boost(rows, layouts, [(params.learning_rate, params.max_depth)], params.num_trees)
    model = models[0, 0]
    if validate and (1, 0) in models:
        model.trees = model.trees[:int(np.argmin(models[1, 0].errors))]
    trees = boosting.spark_model(train.sparkSession, model, layout, params.learning_rate, params.max_depth, size, LABEL)
    return PipelineModel([*encoders.stages, trees])


def rmse(predictions: DataFrame, label: str = LABEL) -> F.Column:
    return F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(label), 2)))


def evaluate_rmse(predictions: DataFrame) -> float:
    return float(predictions.agg(rmse(predictions)).first()[0])


def draw_grid(seed: int, draws: int = DEFAULT_DRAWS, lr_bounds=LEARNING_RATE_BOUNDS, depth_bounds=DEPTH_BOUNDS,
              tree_bounds=TREE_BOUNDS) -> list[BoostParams]:
    """N draws of each parameter, crossed: N^3 candidates, repeats kept."""
    rng = np.random.default_rng(seed)
    rates = rng.uniform(lr_bounds[0], lr_bounds[1], draws)
    depths = rng.integers(depth_bounds[0], depth_bounds[1], draws)
    trees = rng.integers(tree_bounds[0], tree_bounds[1], draws)
    return [BoostParams(float(a), int(b), int(c)) for a, b, c in itertools.product(rates, depths, trees)]


def tune_price_model(train: DataFrame, variant: str, seed: int, draws: int = DEFAULT_DRAWS, folds: int = DEFAULT_FOLDS,
                     **bounds) -> tuple[list[tuple[BoostParams, float]], PipelineModel]:
    """Score every candidate by mean fold RMSE; refit the rank-1 candidate on all train rows.

    The encoders do not depend on the boosting parameters, so they are fitted once per fold, on its training part.
    A model with fewer trees is the start of one with more, so each rate and depth is grown once per fold, with the
    most trees drawn, and smaller models are scored on the way. All of them grow in the same passes over the rows.
    """
    grid = draw_grid(seed, draws, **bounds)
    shapes = list(dict.fromkeys((p.learning_rate, p.max_depth) for p in grid))
    rows, layouts = None, {}
    for k in range(folds):
        _, encoded, layouts[k], _ = _encoded(train.where(F.col("fold") != k), train, variant, k, F.col("fold") == k)
        rows = encoded if rows is None else rows.unionByName(encoded)
    models = boosting.boost(rows, layouts, shapes, max(p.num_trees for p in grid))
    scores = {p: float(np.mean([math.sqrt(models[k, shapes.index((p.learning_rate, p.max_depth))].errors[p.num_trees]) for k in range(folds)]))
              for p in grid}
    best = sorted(scores, key=lambda p: (scores[p], p.num_trees, p.max_depth, p.learning_rate))[0]
    return [(p, scores[p]) for p in grid], fit_price_model(train, variant, best, seed, validate=False)


def rank_results(results: list[tuple[BoostParams, float]]) -> list[tuple[BoostParams, float, int]]:
    """Rank 1 is the lowest cv RMSE; ties by fewer trees, then lower depth, then lower rate."""
    order = sorted(range(len(results)), key=lambda i: (results[i][1], results[i][0].num_trees,
                                                        results[i][0].max_depth, results[i][0].learning_rate, i))
    ranks = [0] * len(results)
    for r, i in enumerate(order, start=1):
        ranks[i] = r
    return [(p, s, ranks[i]) for i, (p, s) in enumerate(results)]


def backtest_price_model(rows: DataFrame, variant: str, params: BoostParams) -> list[tuple[int, int, int, float, float]]:
    """(year, rows before, rows in it, RMSE, RMSE of the mean price) for each year of sale that has earlier ones.

    Each year's model and encoders see earlier rows alone. The models of all years grow in the same passes.
    ``rows`` has ``sold_year`` beside the features.
    """
    counts = sorted((r["sold_year"], r["count"]) for r in rows.groupBy("sold_year").count().collect())
    parts, layouts = None, {}
    for year, _ in counts[1:]:
        earlier, so_far = rows.where(F.col("sold_year") < year), rows.where(F.col("sold_year") <= year)
        _, encoded, layouts[year], _ = _encoded(earlier, so_far, variant, year, F.col("sold_year") == year)
        parts = encoded if parts is None else parts.unionByName(encoded)
    if parts is None:
        return []
    models = boosting.boost(parts, layouts, [(params.learning_rate, params.max_depth)], params.num_trees)
    found, before = [], counts[0][1]
    for year, n in counts[1:]:
        errors = models[year, 0].errors
        found.append((year, before, n, math.sqrt(errors[-1]), math.sqrt(errors[0])))
        before += n
    return found


def price_ranges(split_rows: DataFrame, variant: str, params: BoostParams, seed: int, coverage: float) -> DataFrame:
    """(id, price, prediction, low, high) of the test rows; ``coverage`` of all true prices lie between low and high.

    One fold of the train rows is kept from the model. How far the model is off on those rows, in proportion to the
    price it gives, sets both ends of the range, so dear cars have wider ranges.
    """
    train = split_rows.where("split = 'train'")
    model = fit_price_model(train.where("fold != 0"), variant, params, seed)
    # A model can price a car near 0 or below; such a price has the range of one at a tenth of the mean.
    least = 0.1 * (train.agg(F.avg(LABEL)).first()[0] or 0.0)
    size = F.greatest(F.col("prediction"), F.lit(least))
    off = (F.col(LABEL) - F.col("prediction")) / size
    tail = (1 - coverage) / 2
    ends = model.transform(train.where("fold = 0")).agg(F.percentile_approx(off, [tail, 1 - tail], _RANK_ACCURACY)).first()[0] or [0.0, 0.0]
    return model.transform(split_rows.where("split = 'test'")).select(
        "id", F.col(LABEL).alias("price"), "prediction", (F.col("prediction") + min(ends[0], 0.0) * size).alias("low"),
        (F.col("prediction") + max(ends[1], 0.0) * size).alias("high"))
