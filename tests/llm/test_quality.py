"""Text quality: the class prior, held-out accuracy, and texts without content."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkclassify.llm import quality
from tests.conftest import DATA_DIR


def test_prior_of_a_known_mixture():
    draw = np.random.default_rng(1)
    good, bad = draw.normal(2, 1, 9000), draw.normal(-2, 1, 3000)
    assert abs(quality.estimate_prior(good[:3000], np.concatenate([good[3000:], bad])) - 2 / 3) < 0.05


def test_scores_of_documents_whose_labels_were_not_seen(spark):
    root = os.path.join(DATA_DIR, "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    scored = quality.score_documents(spark, root)
    assert scored.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    found = {r["quality"]: r["kept"] for r in scored.where("held_out").join(labels, "doc_id")
             .groupBy("quality").agg(F.avg("predicted").alias("kept")).collect()}
    assert found[1] > 0.97 and found[0] < 0.2


def test_measured_documents_do_not_change_the_model(spark):
    # Made-up texts.
    rows = [(i, "A plain line of text, as people write it.\n" * (1 + i % 5) if i % 4 else "### $$$ ### $$$ " * (1 + i % 3))
            for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in rows if i % 2], "doc_id long, quality int")
    turned = labels.withColumn("quality", F.when(quality.kept_for_measuring("doc_id"), 1 - F.col("quality")).otherwise(F.col("quality")))
    models = [quality.fit_quality(quality.example_texts(documents, x)) for x in (labels, turned)]
    assert (models[0].heights == models[1].heights).all() and models[0].prior == models[1].prior
    scores = models[0].score(np.array([quality.describe(t.encode()) for _, t in rows]))
    good = np.array([i % 4 > 0 for i, _ in rows])
    assert ((scores >= 0.7) == good).mean() > 0.97


@pytest.mark.parametrize("text", [None, "", " \n\t", "a", "é", "!", "word " * 400_000, "x" * 2_000_000])
def test_any_text_can_be_described(text):
    values = quality.describe(None if text is None else text.encode())
    assert len(values) == len(quality.FEATURES) and np.isfinite(values).all()


def test_without_trusted_texts_every_score_is_a_half(spark):
    documents = spark.createDataFrame([(1, "some text", "x"), (None, None, "y")], "doc_id long, text string, trusted string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_quality(quality.example_texts(documents, labels))
    assert {r[0] for r in documents.select(quality.quality_score(model, "text")).collect()} == {0.5}
    assert documents.limit(0).select(quality.quality_score(model, "text")).count() == 0
