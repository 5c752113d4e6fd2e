"""Feature encoding stages for the price models, as saveable MLlib pipeline stages.

* ``PopulationScaler``: (x - mean) / population deviation; a constant column gives 0.
  (MLlib's StandardScaler divides by the sample deviation.)
* one-hot: ``StringIndexer`` in byte order with unseen values kept aside as the
  last index, then ``OneHotEncoder`` dropping that last slot, so an unseen value
  encodes as zeros and every seen category has exactly one slot.
* ``SmoothedTargetEncoder``: w * category mean + (1 - w) * global mean,
  w = 1 / (1 + exp(-(n - k) / f)); an unseen value gets the global mean.

The fitted statistics are one aggregation over the training rows; they are
kept as stage parameters, so a saved pipeline reloads without the data.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.operators.dataset import numeric_features

ONE_HOT = ["make", "y_n_reserve", "body_style", "drivetrain", "title_status", "transmission"]
TARGET_ENCODED = ["model", "engine"]
LABEL = "price"
DEFAULT_MIN_SAMPLES = 20.0
DEFAULT_SMOOTHING = 10.0


class _ScalerParams(HasInputCols, HasOutputCols):
    means = Param(Params._dummy(), "means", "fitted means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted population deviations", typeConverter=TypeConverters.toListFloat)


class PopulationScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = {}
        for c, out, mean, std in zip(self.getInputCols(), self.getOutputCols(),
                                     self.getOrDefault(self.means), self.getOrDefault(self.stds)):
            cols[out] = F.lit(0.0) * F.col(c) if std == 0 else (F.col(c) - F.lit(mean)) / F.lit(std)
        return dataset.withColumns(cols)


class PopulationScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        stats = dataset.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                            *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        means = [float(stats[f"m{i}"]) for i in range(len(cols))]
        stds = [float(stats[f"s{i}"] or 0.0) for i in range(len(cols))]
        return PopulationScalerModel(inputCols=cols, outputCols=self.getOutputCols(), means=means, stds=stds)


class _EncoderParams(HasInputCols, HasOutputCols):
    labelCol = Param(Params._dummy(), "labelCol", "label column", typeConverter=TypeConverters.toString)
    minSamples = Param(Params._dummy(), "minSamples", "k: count at which the weight is one half",
                       typeConverter=TypeConverters.toFloat)
    smoothing = Param(Params._dummy(), "smoothing", "f: width of the weight's transition",
                      typeConverter=TypeConverters.toFloat)
    categories = Param(Params._dummy(), "categories", "per input column, its fitted categories",
                       typeConverter=TypeConverters.toList)
    encodings = Param(Params._dummy(), "encodings", "per input column, the encoded values",
                      typeConverter=TypeConverters.toList)
    counts = Param(Params._dummy(), "counts", "per input column, the category row counts",
                   typeConverter=TypeConverters.toList)
    globalMean = Param(Params._dummy(), "globalMean", "mean label of the fitted rows",
                       typeConverter=TypeConverters.toFloat)


def blend_weight(n: float, k: float, f: float) -> float:
    return 1.0 / (1.0 + math.exp(-(n - k) / f))


class SmoothedTargetEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, labelCol=None, minSamples=None, smoothing=None,
                 categories=None, encodings=None, counts=None, globalMean=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def mapping(self) -> list[tuple[str, str, int, float]]:
        """(feature, category, n, encoded) for every fitted category."""
        out = []
        for c, cats, ns, encs in zip(self.getInputCols(), self.getOrDefault(self.categories),
                                     self.getOrDefault(self.counts), self.getOrDefault(self.encodings)):
            out.extend((c, cat, int(n), float(e)) for cat, n, e in zip(cats, ns, encs))
        return out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Left-join each fitted category table, broadcast: a hash lookup per row.

        The tables hold one row per fitted category, already held by this
        model, so their size is bounded by the categories, not by the rows.
        Unseen and NULL categories get the global mean.
        """
        g = F.lit(self.getOrDefault(self.globalMean))
        spark = dataset.sparkSession
        out = dataset
        for c, target, cats, encs in zip(self.getInputCols(), self.getOutputCols(),
                                         self.getOrDefault(self.categories), self.getOrDefault(self.encodings)):
            key, value = f"_{target}_category", f"_{target}_value"
            # From Arrow, the table needs no Python on the executors.
            table = spark.createDataFrame(pa.table({key: pa.array(cats, pa.string()), value: pa.array(encs, pa.float64())}))
            out = (out.join(F.broadcast(table), F.col(c) == F.col(key), "left")
                   .withColumn(target, F.coalesce(F.col(value), g)).drop(key, value))
        return out


class SmoothedTargetEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, labelCol=LABEL, minSamples=DEFAULT_MIN_SAMPLES,
                 smoothing=DEFAULT_SMOOTHING):
        super().__init__()
        self._setDefault(labelCol=LABEL, minSamples=DEFAULT_MIN_SAMPLES, smoothing=DEFAULT_SMOOTHING)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SmoothedTargetEncoderModel:
        label = self.getOrDefault(self.labelCol)
        k = self.getOrDefault(self.minSamples)
        f = self.getOrDefault(self.smoothing)
        g = float(dataset.agg(F.avg(label)).first()[0])
        cats, encs, cnts = [], [], []
        for c in self.getInputCols():
            # One row per category: the number of categories, not of rows, reaches the driver.
            stats = dataset.groupBy(c).agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("mean")).collect()
            rows = sorted((r[c], int(r["n"]), float(r["mean"])) for r in stats if r[c] is not None)
            cats.append([r[0] for r in rows])
            cnts.append([r[1] for r in rows])
            encs.append([blend_weight(n, k, f) * m + (1 - blend_weight(n, k, f)) * g for _, n, m in rows])
        return SmoothedTargetEncoderModel(inputCols=self.getInputCols(), outputCols=self.getOutputCols(),
                                          labelCol=label, minSamples=k, smoothing=f, categories=cats,
                                          encodings=encs, counts=cnts, globalMean=g)


def scaled_name(c: str) -> str:
    return f"{c}_scaled"


def encoding_stages(variant: str, min_samples: float = DEFAULT_MIN_SAMPLES,
                    smoothing: float = DEFAULT_SMOOTHING) -> list:
    """Scaler, one-hot and target-encoding stages and the assembler of one variant."""
    numeric = numeric_features(variant)
    scaler = PopulationScaler(inputCols=numeric, outputCols=[scaled_name(c) for c in numeric])
    indexer = StringIndexer(inputCols=ONE_HOT, outputCols=[f"{c}_index" for c in ONE_HOT],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    one_hot = OneHotEncoder(inputCols=[f"{c}_index" for c in ONE_HOT], outputCols=[f"{c}_onehot" for c in ONE_HOT],
                            dropLast=True)
    target = SmoothedTargetEncoder(inputCols=TARGET_ENCODED, outputCols=[f"{c}_target" for c in TARGET_ENCODED],
                                   minSamples=min_samples, smoothing=smoothing)
    assembler = VectorAssembler(
        inputCols=[scaled_name(c) for c in numeric] + [f"{c}_onehot" for c in ONE_HOT]
        + [f"{c}_target" for c in TARGET_ENCODED],
        outputCol="features", handleInvalid="keep")
    return [scaler, indexer, one_hot, target, assembler]


def encoding_pipeline(variant: str, **kwargs) -> Pipeline:
    return Pipeline(stages=encoding_stages(variant, **kwargs))
