"""Segment models as whole MLlib pipelines: raw customer fields in, probabilities out."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession

from sparkclassify.operators.feature_stage import CustomerFeatures
from sparkclassify.operators.model_search import model_search
from sparkclassify.operators.splits import stratified_folds
from sparkclassify.plans.segments import SPEC, customers

PENALTIES = (0.0001, 0.01, 1.0)


def compare_pipeline_penalties(spark: SparkSession, root: str, metric: str = "log_loss", folds: int = 3) -> DataFrame:
    """Mean held-out ``metric`` of a logistic pipeline for each ridge penalty, over all labelled customers.

    Unlike searches over prepared features, medians, levels and moments are fitted
    anew on the training part of each fold, so the score is that of unseen customers.
    """
    rows = stratified_folds(customers(spark, root), SPEC.id_col, SPEC.target, k=folds).cache()
    regression = LogisticRegression(maxIter=50)
    pipeline = Pipeline(stages=[CustomerFeatures(), StringIndexer(inputCol=SPEC.target, outputCol="label",
                                                                  stringOrderType="alphabetAsc"), regression])
    grid = ParamGridBuilder().addGrid(regression.regParam, list(PENALTIES)).build()
    found = model_search(pipeline, grid, metric, folds).fit(rows)
    rows.unpersist()
    best = found.bestModel.stages[-1].getRegParam()
    return spark.createDataFrame([(penalty, metric, float(mean), penalty == best)
                                  for penalty, mean in zip(PENALTIES, found.avgMetrics)],
                                 "penalty double, metric string, mean_score double, is_best boolean")
