"""Feature stages inside MLlib pipelines, and searches driven by a named metric."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import functions as F

from sparkclassify.operators.feature_stage import CustomerFeatures
from sparkclassify.operators.features import feature_names, fit_feature_state, transform_features
from sparkclassify.operators.model_search import ClassificationEvaluator, model_search
from sparkclassify.plans.segments import customers


@pytest.fixture(scope="module")
def people(spark, sf001):
    return customers(spark, sf001).withColumn("fold", F.pmod("ID", F.lit(2)).cast("int")).cache()


@pytest.mark.parametrize("scale", [True, False])
def test_loaded_stage_gives_the_vectors_of_the_feature_table(spark, people, tmp_path, scale):
    fitted = Pipeline(stages=[CustomerFeatures(scale=scale, outputCol="vector")]).fit(people)
    fitted.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    state = fit_feature_state(people, scale=scale)
    expected = {r["ID"]: r["features"] for r in transform_features(people, state, ["ID"]).collect()}
    got = {r["ID"]: r["v"] for r in loaded.transform(people).select("ID", vector_to_array("vector").alias("v")).collect()}
    assert got == expected and len(got) > 1000
    assert loaded.stages[0].names == feature_names(state)


def test_metrics_equal_direct_computation(spark):
    rows = [(0, 0.0, [0.7, 0.3]), (0, 1.0, [0.4, 0.6]), (0, 0.0, [0.9, 0.1]), (1, 1.0, [0.2, 0.8])]
    scored = spark.createDataFrame(rows, "label int, prediction double, p array<double>")
    scored = scored.withColumn("probability", array_to_vector("p"))
    value = {m: ClassificationEvaluator(metricName=m).evaluate(scored) for m in ("accuracy", "balanced_accuracy", "log_loss")}
    assert value == pytest.approx({"accuracy": 3 / 4, "balanced_accuracy": (2 / 3 + 1) / 2,
                                   "log_loss": -sum(map(math.log, (0.7, 0.4, 0.9, 0.8))) / 4})
    assert math.isnan(ClassificationEvaluator(metricName="log_loss").evaluate(scored.limit(0)))
    with pytest.raises(ValueError, match="unknown metric"):
        ClassificationEvaluator(metricName="speed")


@pytest.mark.parametrize("metric, best", [("balanced_accuracy", max), ("log_loss", min)])
def test_one_search_runs_on_either_metric(people, metric, best):
    regression = LogisticRegression(maxIter=15)
    pipeline = Pipeline(stages=[CustomerFeatures(), StringIndexer(inputCol="Segmentation", outputCol="label",
                                                                  stringOrderType="alphabetAsc"), regression])
    grid = ParamGridBuilder().addGrid(regression.regParam, [100.0, 0.001]).build()
    found = model_search(pipeline, grid, metric, folds=2).fit(people)
    assert best(found.avgMetrics) == found.avgMetrics[1] != found.avgMetrics[0]
    assert found.bestModel.stages[-1].getRegParam() == 0.001
