"""Reports over logged image-model predictions.

``prediction_log`` holds one softmax score array per held-out image.  The
predicted class is the first maximum over all scores (scores past the named
classes included); class names come from the model's class-name file and
are collected once (a 15-entry dictionary) into a literal array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkclassify.functions.arrays import first_argmax, name_at, probability_map, ranked_scores, top_k
from sparkclassify.functions.formatting import percent_text
from sparkclassify.operators import metrics
from sparkclassify.sources.class_names import class_names_for
from sparkclassify.sources.tables import read_table

CLASS_FILE_SUFFIX = "/vegetables/class_names.json"


def predictions(spark: SparkSession, root: str) -> DataFrame:
    """The log with ``prediction`` (first arg-max) and ``confidence`` added."""
    log = read_table(spark, root, "prediction_log")
    return (log.withColumn("prediction", first_argmax(F.col("probability")))
            .withColumn("confidence", F.array_max("probability")))


def class_names(spark: SparkSession, root: str) -> list[str]:
    return class_names_for(read_table(spark, root, "class_name_files"), CLASS_FILE_SUFFIX)


def _names_lit(names: list[str]):
    return F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")


def argmax_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Predicted index (first maximum), its score and whether it is right."""
    p = predictions(spark, root)
    return p.select("prediction_id", F.col("prediction").alias("predicted_index"), "confidence",
                    (F.col("prediction") == F.col("label")).alias("correct"))


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Rows, correct rows and accuracy per model."""
    return metrics.accuracy(predictions(spark, root), ["model"])


def balanced_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Mean recall over the labels present, per model and split."""
    return metrics.balanced_accuracy(predictions(spark, root), ["model", "split"])


def log_loss(spark: SparkSession, root: str, eps: float = 1e-16) -> DataFrame:
    """Mean clipped log loss of the label's score per model and split."""
    return metrics.log_loss(predictions(spark, root), ["model", "split"], eps=eps)


def evaluate_vegetable_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Rows, accuracy and loss (scores clipped to [1e-7, 1 - 1e-7]) per model and split."""
    p = predictions(spark, root)
    loss = metrics.clipped_log_loss(F.get(F.col("probability"), F.col("label")), 1e-7)
    return p.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(loss).alias("loss"))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class and summary rows per model and split."""
    names = class_names(spark, root)
    return metrics.classification_report(predictions(spark, root), ["model", "split"], names)


def misclassification_counts(spark: SparkSession, root: str, n_classes: int = 15) -> DataFrame:
    """Total and wrong rows per (model, split, true class), zero rows kept."""
    names = _names_lit(class_names(spark, root))
    p = predictions(spark, root)
    counts = p.groupBy("model", "split", F.col("label").alias("class_index")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction") != F.col("label")).alias("wrong"))
    grid = (p.select("model", "split").distinct()
            .select("model", "split",
                    F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))).alias("class_index")))
    return (grid.join(counts, ["model", "split", "class_index"], "left")
            .select("model", "split", F.col("class_index").cast("int"),
                    name_at(names, F.col("class_index")).alias("class_name"),
                    F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                    F.coalesce("wrong", F.lit(0)).cast("bigint").alias("wrong")))


def decode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Predicted and true class names (index text past the list)."""
    names = _names_lit(class_names(spark, root))
    p = predictions(spark, root)
    return p.select("prediction_id", F.col("prediction").alias("predicted_index"),
                    name_at(names, F.col("prediction")).alias("predicted_class"),
                    name_at(names, F.col("label")).alias("true_class"))


def probability_map_job(spark: SparkSession, root: str) -> DataFrame:
    """Class name to score for every logged prediction."""
    names = _names_lit(class_names(spark, root))
    log = read_table(spark, root, "prediction_log")
    return log.select("prediction_id", probability_map(F.col("probability"), names)
                      .alias("probabilities"))


def top_k_classes(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k best classes per prediction, ties to the lower index."""
    names = _names_lit(class_names(spark, root))
    log = read_table(spark, root, "prediction_log")
    best = log.select("prediction_id", top_k(F.col("probability"), names, k).alias("predictions"))
    return best.select("prediction_id", F.col("predictions")[0]["class"].alias("top_class"),
                       F.col("predictions")[0]["probability"].alias("top_probability"),
                       "predictions")


def rank_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every class of every prediction by descending score, with percent text."""
    names = _names_lit(class_names(spark, root))
    log = read_table(spark, root, "prediction_log")
    ranked = log.select("prediction_id", F.posexplode(ranked_scores(F.col("probability")))
                        .alias("pos", "s"))
    return ranked.select("prediction_id", (F.col("pos") + 1).cast("int").alias("rank"),
                         name_at(names, F.col("s.index")).alias("class"),
                         F.col("s.probability").alias("probability"),
                         percent_text(F.col("s.probability")).alias("percent"))


def prediction_examples(spark: SparkSession, root: str, model: str = "augmented",
                        n: int = 5) -> DataFrame:
    """First n correct and first n wrong test predictions of one model.

    ``row_number() <= n`` per kind plans as a group limit, so each task keeps
    at most n rows per kind before the final window.
    """
    names = _names_lit(class_names(spark, root))
    p = (predictions(spark, root).where((F.col("model") == model) & (F.col("split") == "test"))
         .withColumn("kind", F.when(F.col("prediction") == F.col("label"), "correct")
                     .otherwise("wrong")))
    w = Window.partitionBy("kind").orderBy("prediction_id")
    return (p.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("kind", F.col("rank").cast("int"), "prediction_id",
                    name_at(names, F.col("label")).alias("true_class"),
                    name_at(names, F.col("prediction")).alias("predicted_class"),
                    "confidence"))


def parse_class_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Ordered class dictionaries of every class-name file."""
    from sparkclassify.sources.class_names import parse_class_names
    return parse_class_names(read_table(spark, root, "class_name_files"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what some jobs return.

_PREDICTED = """
WITH p AS (
  SELECT *, CAST(list_position(probability, list_max(probability)) - 1 AS INTEGER) AS predicted,
         list_max(probability) AS confidence
  FROM prediction_log)
"""

ARGMAX_CONFIDENCE_SQL = _PREDICTED + """
SELECT prediction_id, predicted AS predicted_index, confidence, predicted = label AS correct FROM p"""

MODEL_ACCURACY_SQL = _PREDICTED + """
SELECT model, count(*) AS rows, count(*) FILTER (WHERE predicted = label) AS correct,
  count(*) FILTER (WHERE predicted = label) / count(*) AS accuracy
FROM p GROUP BY model"""

BALANCED_ACCURACY_SQL = _PREDICTED + """
, per AS (SELECT model, split, label, avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS recall
          FROM p GROUP BY model, split, label)
SELECT model, split, CAST(count(*) AS INTEGER) AS classes, avg(recall) AS balanced_accuracy
FROM per GROUP BY model, split"""

LOG_LOSS_SQL = """
SELECT model, split,
  avg(-ln(least(greatest(coalesce(probability[label + 1], 0.0), 1e-16), 1 - 1e-16))) AS log_loss
FROM prediction_log GROUP BY model, split"""

HELD_OUT_EVALUATION_SQL = _PREDICTED + """
SELECT model, split, count(*) AS rows,
  avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy,
  avg(-ln(least(greatest(coalesce(probability[label + 1], 0.0), 1e-7), 1 - 1e-7))) AS loss
FROM p GROUP BY model, split"""
