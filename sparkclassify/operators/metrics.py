"""Classification metrics as aggregates over (group, label, prediction) rows.

All metrics are partial/final aggregates grouped by the caller's keys; the
per-class tables they build are (groups x classes) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def accuracy(df: DataFrame, keys: list[str], label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """rows, correct and accuracy per group."""
    hit = F.col(label) == F.col(prediction)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_if(hit).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("rows")))


def balanced_accuracy(df: DataFrame, keys: list[str], label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """Plain mean of per-class recall over the labels present, per group."""
    per_class = df.groupBy(*keys, label).agg(
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("recall"))
    return per_class.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("classes"),
        F.avg("recall").alias("balanced_accuracy"))


def clipped_log_loss(p: Column, eps: float) -> Column:
    """-ln(p) with p clipped to [eps, 1 - eps]; a missing p counts as eps."""
    clipped = F.least(F.greatest(F.coalesce(p, F.lit(0.0)), F.lit(eps)), F.lit(1.0 - eps))
    return -F.ln(clipped)


def log_loss(df: DataFrame, keys: list[str], scores: str = "probability",
             label: str = "label", eps: float = 1e-16) -> DataFrame:
    """Mean clipped log loss of the label's score, per group."""
    return df.groupBy(*keys).agg(
        F.avg(clipped_log_loss(F.get(F.col(scores), F.col(label)), eps)).alias("log_loss"))


def classification_report(df: DataFrame, keys: list[str], class_names: list[str],
                          label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and
    weighted rows, per group.  Classes are indices 0..len(class_names)-1;
    a prediction outside that range matches no class."""
    k = len(class_names)
    sup = df.groupBy(*keys, F.col(label).alias("ci")).agg(
        F.count(F.lit(1)).alias("support"),
        F.count_if(F.col(label) == F.col(prediction)).alias("tp"))
    pred = (df.where(F.col(prediction) < k)
            .groupBy(*keys, F.col(prediction).alias("ci"))
            .agg(F.count(F.lit(1)).alias("predicted")))
    per = (sup.join(pred, [*keys, "ci"], "full")
           .where(F.col("ci").between(0, k - 1))
           .select(*keys, "ci",
                   F.coalesce("support", F.lit(0)).alias("support"),
                   F.coalesce("tp", F.lit(0)).alias("tp"),
                   F.coalesce("predicted", F.lit(0)).alias("predicted")))
    p = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    per = per.select(*keys, "ci", "support", p.alias("precision"), r.alias("recall"))
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall")
                                      / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    names = F.array(*[F.lit(n) for n in class_names])
    classes = per.select(*keys, F.get(names, F.col("ci")).alias("row_name"), "precision",
                         "recall", "f1", F.col("support").cast("bigint").alias("support"))
    totals = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("acc"))
    acc = totals.select(*keys, F.lit("accuracy").alias("row_name"),
                        F.lit(None).cast("double").alias("precision"),
                        F.lit(None).cast("double").alias("recall"),
                        F.col("acc").alias("f1"), F.col("n").cast("bigint").alias("support"))
    avg = per.groupBy(*keys).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"))
    avg = avg.join(totals.select(*keys, "n"), keys)
    macro = avg.select(*keys, F.lit("macro avg").alias("row_name"), F.col("mp").alias("precision"),
                       F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                       F.col("n").cast("bigint").alias("support"))
    weighted = avg.select(*keys, F.lit("weighted avg").alias("row_name"),
                          F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                          F.col("wf").alias("f1"), F.col("n").cast("bigint").alias("support"))
    return classes.unionByName(acc).unionByName(macro).unionByName(weighted)
