"""Encoder stages: the smoothed target encoder and the population scaler."""

from __future__ import annotations

from hammerprice.jobs import models
from hammerprice.operators.features import PopulationScaler, SmoothedTargetEncoder


def test_target_encoder_worked_example(spark):
    fit_rows = spark.createDataFrame([(1, "a", 10.0), (2, "a", 20.0), (3, "b", 60.0)], "id long, model string, price double")
    model = SmoothedTargetEncoder(inputCols=["model"], outputCols=["model_target"]).fit(fit_rows)
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None), (5, "a"), (6, "A")], "id long, model string")
    got = {r["id"]: r["model_target"] for r in model.transform(rows).collect()}
    assert len(got) == 6
    assert abs(got[1] - 27.872234) < 1e-6 and abs(got[5] - 27.872234) < 1e-6
    assert abs(got[2] - 33.903254) < 1e-6
    # Unseen, NULL and differently cased values get the global mean.
    assert got[3] == got[4] == got[6] == 30.0


def test_population_scaler(spark):
    rows = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "id long, x double, c double")
    model = PopulationScaler(inputCols=["x", "c"], outputCols=["xs", "cs"]).fit(rows)
    got = sorted((r["id"], r["xs"], r["cs"]) for r in model.transform(rows).collect())
    assert [round(x, 6) for _, x, _ in got] == [-1.224745, 0.0, 1.224745]
    assert [c for _, _, c in got] == [0.0, 0.0, 0.0]


def test_feature_slots_join_the_training_rows_once(spark, small, monkeypatch):
    """The encoders read a written table; otherwise each of their passes repeats the joins behind the rows."""
    plans, pipeline = [], models.encoding_pipeline

    class Watched:
        def __init__(self, variant):
            self.variant = variant

        def fit(self, rows):
            plans.append(rows._jdf.queryExecution().analyzed().toString())
            return pipeline(self.variant).fit(rows)

    monkeypatch.setattr(models, "encoding_pipeline", Watched)
    assert models.assemble_features(spark, small).count() > 8
    assert len(plans) == 1 and "Join" not in plans[0]
