"""Cross-validated search over any MLlib estimator, by a metric given by name."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasProbabilityCol
from pyspark.ml.tuning import CrossValidator
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclassify.operators import metrics


@dataclass(frozen=True)
class Metric:
    """A one-row table with a column of the metric's name, from rows of label, prediction and probability array."""

    measure: Callable[[DataFrame], DataFrame]
    larger_is_better: bool = True


#: Metrics that a search can be driven by; more can be added under their names.
METRICS = {
    "accuracy": Metric(lambda rows: metrics.accuracy(rows, [])),
    "balanced_accuracy": Metric(lambda rows: metrics.balanced_accuracy(rows, [])),
    "log_loss": Metric(lambda rows: metrics.log_loss(rows, []), larger_is_better=False),
}


class ClassificationEvaluator(Evaluator, HasLabelCol, HasPredictionCol, HasProbabilityCol, DefaultParamsReadable,
                              DefaultParamsWritable):
    """The metric ``metricName`` of scored rows; NaN where there are none."""

    metricName = Param(Params._dummy(), "metricName", "a name in METRICS", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, metricName: str = "accuracy", labelCol: str = "label", predictionCol: str = "prediction",
                 probabilityCol: str = "probability") -> None:
        super().__init__()
        self._setDefault(metricName="accuracy", labelCol="label", predictionCol="prediction", probabilityCol="probability")
        self._set(**self._input_kwargs)
        self._metric()

    def _metric(self) -> Metric:
        name = self.getOrDefault(self.metricName)
        if name not in METRICS:
            raise ValueError(f"unknown metric {name!r}; known are {', '.join(sorted(METRICS))}")
        return METRICS[name]

    def isLargerBetter(self) -> bool:
        return self._metric().larger_is_better

    def _evaluate(self, dataset: DataFrame) -> float:
        columns = [F.col(self.getLabelCol()).cast("int").alias("label"),
                   F.col(self.getPredictionCol()).cast("int").alias("prediction")]
        if self.getProbabilityCol() in dataset.columns:
            columns.append(vector_to_array(self.getProbabilityCol()).alias("probability"))
        value = self._metric().measure(dataset.select(*columns)).first()[self.getOrDefault(self.metricName)]
        return math.nan if value is None else float(value)


def model_search(estimator: Estimator, grid: list[dict], metric: str, folds: int, fold_col: str = "fold",
                 parallelism: int = 4) -> CrossValidator:
    """A search over ``grid`` with stored folds: its fit holds every setting's mean score and the best model.

    Everything in ``estimator`` is fitted anew for each fold, so feature
    statistics never see the rows they are judged on.  ``fold_col`` numbers the
    folds from 0.
    """
    return CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=ClassificationEvaluator(metricName=metric),
                          numFolds=folds, foldCol=fold_col, parallelism=parallelism)
