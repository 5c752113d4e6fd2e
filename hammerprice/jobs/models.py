"""Model jobs: split, encoders, boosted fits, tuning, registry, and scoring with a model store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hammerprice.functions.dates import parse_sale_date
from hammerprice.operators import scoring, training
from hammerprice.operators.dataset import numeric_features
from hammerprice.operators.features import (
    DEFAULT_MIN_SAMPLES, DEFAULT_SMOOTHING, LABEL, ONE_HOT, TARGET_ENCODED, PopulationScaler, encoding_pipeline)
from hammerprice.operators.market import DEFAULT_AS_OF
from hammerprice.plans import train as train_plan
from hammerprice.jobs.tables import training_set
from hammerprice.session import materialize, scratch_path
from hammerprice.sources.models import ModelStore
from hammerprice.sources.store import TableStore, store_rejects
from hammerprice.sources.tables import read_table

DEFAULT_SEED = 7
DEFAULT_VARIANT = "with_market"
# A fit with these parameters takes seconds on the sample folders.
DEFAULT_FIT = training.BoostParams(learning_rate=0.1, max_depth=4, num_trees=10)
# Ranges are as narrow as the model is good, so theirs grows more trees.
RANGE_FIT = training.BoostParams(learning_rate=0.1, max_depth=4, num_trees=40)


def split_rows(spark: SparkSession, folder: str, variant: str = DEFAULT_VARIANT, seed: int = DEFAULT_SEED,
               folds: int = training.DEFAULT_FOLDS) -> DataFrame:
    return training.train_test_split(training_set(spark, folder, variant), seed, folds)


def train_test_split(spark: SparkSession, folder: str, variant: str = DEFAULT_VARIANT, seed: int = DEFAULT_SEED,
                     folds: int = training.DEFAULT_FOLDS) -> DataFrame:
    return split_rows(spark, folder, variant, seed, folds).select("id", "split", "fold")


def scale_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised numeric features, fitted and applied on all with_market training rows."""
    rows = training_set(spark, folder, "with_market")
    cols = numeric_features("with_market")
    model = PopulationScaler(inputCols=cols, outputCols=[f"_{c}" for c in cols]).fit(rows)
    return model.transform(rows).select("id", *[F.col(f"_{c}").alias(c) for c in cols])


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's slot among the byte-ordered categories of each one-hot feature (without_market rows)."""
    rows = training_set(spark, folder, "without_market")
    long = rows.unpivot("id", ONE_HOT, "feature", "category")
    cats = long.select("feature", "category").distinct()
    by_feature = Window.partitionBy("feature")
    slots = cats.select("feature", "category",
                        (F.row_number().over(by_feature.orderBy("category")) - 1).cast("int").alias("slot"),
                        F.count(F.lit(1)).over(by_feature).cast("int").alias("width"))
    # One row per category (the vocabulary the fitted encoder holds anyway), so it is broadcast: the rows,
    # where a category such as a reserve flag covers half of them, are never shuffled by category.
    return long.join(F.broadcast(slots), ["feature", "category"]).select("id", "feature", "category", "slot", "width")


def target_encode(spark: SparkSession, folder: str, min_samples: float = DEFAULT_MIN_SAMPLES,
                  smoothing: float = DEFAULT_SMOOTHING) -> DataFrame:
    """Smoothed mean price per model and per engine category (without_market rows)."""
    rows = training_set(spark, folder, "without_market")
    overall = rows.agg(F.avg(LABEL)).scalar()
    stats = rows.unpivot(["id", LABEL], TARGET_ENCODED, "feature", "category").groupBy("feature", "category").agg(
        F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("mean"))
    w = 1.0 / (1.0 + F.exp(-(F.col("n") - F.lit(min_samples)) / F.lit(smoothing)))
    return stats.select("feature", "category", "n", (w * F.col("mean") + (1 - w) * overall).alias("encoded"))


def assemble_features(spark: SparkSession, folder: str, variant: str = DEFAULT_VARIANT) -> DataFrame:
    """Name, position and source of every feature slot of a variant."""
    # Every encoder reads the rows, so the joins behind them run once, for the columns that are encoded.
    rows = training_set(spark, folder, variant).select(*numeric_features(variant), *ONE_HOT, *TARGET_ENCODED, LABEL)
    model = encoding_pipeline(variant).fit(materialize(rows, "training-rows"))
    return scoring.slot_table(spark, model, variant)


def fit_price_model(spark: SparkSession, folder: str, variant: str = DEFAULT_VARIANT, seed: int = DEFAULT_SEED,
                    params: training.BoostParams = DEFAULT_FIT) -> DataFrame:
    """Predictions of a model fitted on the train rows, for every training-set row."""
    rows = materialize(split_rows(spark, folder, variant, seed), "split-rows")
    model = training.fit_price_model(rows.where(F.col("split") == "train"), variant, params, seed)
    return model.transform(rows).select("id", "split", "prediction")


def evaluate_rmse(spark: SparkSession, folder: str, variant: str = DEFAULT_VARIANT, seed: int = DEFAULT_SEED,
                  params: training.BoostParams = DEFAULT_FIT) -> DataFrame:
    rows = materialize(split_rows(spark, folder, variant, seed), "split-rows")
    model = training.fit_price_model(rows.where(F.col("split") == "train"), variant, params, seed)
    test = model.transform(rows.where(F.col("split") == "test"))
    return test.agg(F.lit(variant).alias("variant"), F.count(F.lit(1)).alias("n"), training.rmse(test).alias("rmse"))


def tune_price_model(spark: SparkSession, folder: str, variant: str = DEFAULT_VARIANT, seed: int = DEFAULT_SEED,
                     draws: int = training.DEFAULT_DRAWS, folds: int = training.DEFAULT_FOLDS) -> DataFrame:
    rows = materialize(split_rows(spark, folder, variant, seed, folds), "split-rows")
    results, _ = training.tune_price_model(rows.where(F.col("split") == "train"), variant, seed, draws, folds)
    ranked = training.rank_results(results)
    return spark.createDataFrame(
        [(p.learning_rate, p.max_depth, p.num_trees, s, r) for p, s, r in ranked],
        "learning_rate double, max_depth int, num_trees int, cv_rmse double, rank int")


def backtest_price_model(spark: SparkSession, folder: str, variant: str = DEFAULT_VARIANT,
                         params: training.BoostParams = DEFAULT_FIT) -> DataFrame:
    """How well a model fitted on the auctions of earlier years prices those of each next year."""
    sold = read_table(spark, folder, "listings", ["id", "date"]).select("id", F.year(parse_sale_date(F.col("date"))).alias("sold_year"))
    rows = materialize(training_set(spark, folder, variant).join(sold.where("sold_year IS NOT NULL"), "id"), "dated-rows")
    return spark.createDataFrame(training.backtest_price_model(rows, variant, params),
                                 "test_year int, n_train bigint, n_test bigint, rmse double, mean_rmse double")


def price_ranges(spark: SparkSession, folder: str, variant: str = DEFAULT_VARIANT, seed: int = DEFAULT_SEED,
                 coverage: float = 0.8, params: training.BoostParams = RANGE_FIT) -> DataFrame:
    """A range around each test row's price that holds the true one with the given share."""
    rows = materialize(split_rows(spark, folder, variant, seed), "split-rows")
    return training.price_ranges(rows, variant, params, seed, coverage)


def price_drivers(spark: SparkSession, folder: str, variant: str = DEFAULT_VARIANT, seed: int = DEFAULT_SEED,
                  params: training.BoostParams = DEFAULT_FIT) -> DataFrame:
    """What drives prices: mean dollars per feature group over all training-set rows."""
    rows = materialize(split_rows(spark, folder, variant, seed), "split-rows")
    model = training.fit_price_model(rows.where(F.col("split") == "train"), variant, params, seed)
    _, store = stores(spark, folder)
    artifact = store.save(model, train_plan.explanation_background(rows, seed), train_plan.version_of(DEFAULT_AS_OF), variant, 0)
    scored = model.transform(rows).select(F.col("id").alias("request_id"), F.lit(variant).alias("variant"), F.lit(artifact).alias("artifact"), "features")
    return scoring.price_drivers(scoring.group_contributions(store, scored))


def explanation_background(spark: SparkSession, folder: str, variant: str = DEFAULT_VARIANT,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    return train_plan.explanation_background(split_rows(spark, folder, variant, seed), seed)


def stores(spark: SparkSession, folder: str, root: str | None = None) -> tuple[TableStore, ModelStore]:
    """The table store (over the folder's tables) and the model store of one store root."""
    root = root or scratch_path(spark, "store")
    return TableStore(spark, f"{root}/tables", folder), ModelStore(spark, f"{root}/models")


def train_and_register(spark: SparkSession, folder: str, variant: str = DEFAULT_VARIANT, seed: int = DEFAULT_SEED,
                       as_of=DEFAULT_AS_OF, root: str | None = None, draws: int = training.DEFAULT_DRAWS,
                       folds: int = training.DEFAULT_FOLDS, **bounds) -> train_plan.TrainingRun:
    table_store, model_store = stores(spark, folder, root)
    return train_plan.train_and_register(
        spark, table_store, model_store, read_table(spark, folder, "listings"),
        read_table(spark, folder, "valuations"), read_table(spark, folder, "market_quotes"), variant, seed,
        as_of, draws, folds, **bounds)


def train_and_register_model(spark: SparkSession, folder: str, variant: str = DEFAULT_VARIANT,
                             seed: int = DEFAULT_SEED, draws: int = training.DEFAULT_DRAWS,
                             folds: int = training.DEFAULT_FOLDS) -> DataFrame:
    return train_and_register(spark, folder, variant, seed, draws=draws, folds=folds).registry_row


def _store_unscored(spark: SparkSession, rejects: DataFrame, table_store: TableStore) -> None:
    store_rejects(spark, rejects.select("stage", F.col("request_id").cast("string").alias("item"), "reason"), table_store.root)


def score_with_version(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Prices by the version that each request names; the others are stored as rejects."""
    table_store, model_store = stores(spark, folder, root)
    scored, unscored = scoring.score_with_version(model_store, read_table(spark, folder, "request_bodies"),
                                           read_table(spark, folder, "market_quotes"), table_store.read("model_scores"))
    _store_unscored(spark, unscored, table_store)
    return scored.select("request_id", "variant", "version", "prediction")


def score_requests(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Prices by the best model of each request's path; requests that can't be priced are stored as rejects."""
    table_store, model_store = stores(spark, folder, root)
    scored, unscored = scoring.score_requests(model_store, read_table(spark, folder, "request_bodies"),
                                       read_table(spark, folder, "valuation_responses"),
                                       read_table(spark, folder, "market_quotes"), table_store.read("model_scores"))
    _store_unscored(spark, unscored, table_store)
    return scored


def _explained(spark: SparkSession, folder: str, root: str):
    table_store, model_store = stores(spark, folder, root)
    scored, _ = scoring.score_with_version(model_store, read_table(spark, folder, "request_bodies"),
                                           read_table(spark, folder, "market_quotes"), table_store.read("model_scores"),
                                           keep_features=True)
    return model_store, materialize(scored, "scored-requests")


def explain_predictions(spark: SparkSession, folder: str, root: str) -> DataFrame:
    model_store, scored = _explained(spark, folder, root)
    return scoring.explain_predictions(model_store, scored)


def group_contributions(spark: SparkSession, folder: str, root: str) -> DataFrame:
    model_store, scored = _explained(spark, folder, root)
    return scoring.group_contributions(model_store, scored)


def contribution_report(spark: SparkSession, folder: str, root: str) -> DataFrame:
    model_store, scored = _explained(spark, folder, root)
    return scoring.contribution_report(scoring.group_contributions(model_store, scored), scored)


def explained_price_report(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Explained report of the requests that pass validation and name a registered version.

    The others are stored as rejects, once for each field and problem.
    """
    from hammerprice.operators.facets import listing_facets
    from hammerprice.operators.requests import validate_requests

    bodies = read_table(spark, folder, "request_bodies")
    problems = materialize(validate_requests(bodies, listing_facets(read_table(spark, folder, "listings"))), "problems")
    valid = bodies.join(problems.select("request_id").distinct(), "request_id", "left_anti")
    table_store, model_store = stores(spark, folder, root)
    scored, unscored = scoring.score_with_version(model_store, valid, read_table(spark, folder, "market_quotes"),
                                                  table_store.read("model_scores"), keep_features=True)
    invalid = problems.select("request_id", F.lit("validation").alias("stage"),
                              F.trim(F.concat_ws(" ", "field", "problem")).alias("reason"))
    store_rejects(spark, invalid.unionByName(unscored).select(
        "stage", F.col("request_id").cast("string").alias("item"), "reason"), table_store.root)
    scored = materialize(scored, "scored-requests")
    return scoring.contribution_report(scoring.group_contributions(model_store, scored), scored)


def price_listings(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Score both variants' training rows with the best registered model of each variant."""
    from hammerprice.operators.registry import best_model_per_variant

    table_store, model_store = stores(spark, folder, root)
    best = best_model_per_variant(table_store.read("model_scores")).select(
        F.col("environment").alias("variant"), F.col("path").alias("version"))
    resolved = model_store.resolved().join(best, ["version", "variant"])
    out = None
    for r in resolved.collect():
        rows = training_set(spark, folder, r["variant"])
        scored = model_store.load(r["artifact"]).transform(rows).select(
            "id", F.lit(r["variant"]).alias("variant"), F.lit(r["version"]).alias("version"), "price",
            "prediction", (F.col("price") - F.col("prediction")).alias("residual"))
        out = scored if out is None else out.unionByName(scored)
    return out


def append_model_score(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rmse: float | None = None,
                       variant: str = DEFAULT_VARIANT, root: str | None = None) -> DataFrame:
    """Append one registry row; without a given RMSE, the held-out RMSE of the default fit is registered."""
    from hammerprice.operators.registry import append_model_score_row

    if rmse is None:
        rmse = float(evaluate_rmse(spark, folder, variant).first()["rmse"])
    table_store, _ = stores(spark, folder, root)
    row = materialize(append_model_score_row(spark, table_store.read("model_scores"), as_of, rmse, variant),
                      "registry-row")
    key = f"score-{variant}-{row.first()['id']}"
    table_store.write_batch("model_scores", key, row)
    table_store.commit(key)
    return table_store.batch("model_scores", key)


def persist_model(spark: SparkSession, folder: str, variant: str = DEFAULT_VARIANT, seed: int = DEFAULT_SEED,
                  root: str | None = None) -> DataFrame:
    """Save a fitted pipeline with its background, load it back and compare predictions on the test rows.

    One row: the saved version, variant, registry id and path, the background
    size, the number of rows compared and the largest absolute difference.
    """
    table_store, model_store = stores(spark, folder, root)
    # The id that the next registered run gets.
    registry_id = 1 + (table_store.read("model_scores").agg(F.max("id")).first()[0] or 0)
    rows = materialize(split_rows(spark, folder, variant, seed), "split-rows")
    model = training.fit_price_model(rows.where(F.col("split") == "train"), variant, DEFAULT_FIT, seed)
    background = train_plan.explanation_background(rows, seed)
    version = train_plan.version_of(DEFAULT_AS_OF)
    artifact = model_store.save(model, background, version, variant, registry_id)
    resolved = model_store.resolved().where((F.col("version") == version) & (F.col("variant") == variant)).first()
    loaded = model_store.load(resolved["artifact"])
    test = rows.where(F.col("split") == "test")
    before = model.transform(test).select("id", F.col("prediction").alias("before"))
    after = loaded.transform(test).select("id", F.col("prediction").alias("after"))
    compared = before.join(after, "id").agg(F.count(F.lit(1)).alias("rows_compared"),
                                            F.max(F.abs(F.col("before") - F.col("after"))).alias("max_abs_diff"))
    return compared.select(F.lit(version).alias("version"), F.lit(variant).alias("variant"),
                           F.lit(int(resolved["registry_id"])).cast("bigint").alias("registry_id"),
                           F.lit(artifact).alias("artifact"),
                           F.lit(model_store.background(artifact).count()).cast("bigint").alias("background_rows"),
                           "rows_compared", "max_abs_diff")
