"""Preparing a training corpus: filter, de-duplicate, decontaminate, mix and tokenise.

Each stage takes the documents its predecessor kept and works on all of them.
Columns it doesn't know are passed on unchanged, and rows without ``doc_id`` are
never taken for copies or leaks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.llm.decontamination import leaked_passages
from sparkclassify.llm.mixing import copies, cycle_weights, keyed_documents, plan_mixture
from sparkclassify.llm.near_duplicates import near_duplicates
from sparkclassify.llm.token_files import read_token_files, write_token_files
from sparkclassify.llm.toxicity import assess_text, fit_toxicity, labelled_sample
from sparkclassify.session import run_folder
from sparkclassify.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    model = fit_toxicity(labelled_sample(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(assess_text(model, "text")["score"] < 0.5)


#: Up to so many ids are sent to every executor, so that no text is shuffled to look them up.
MOST_SENT_IDS = 2_000_000


def with_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids`` (``how`` is left_semi) or is not (left_anti)."""
    sent = F.broadcast(ids) if ids.count() <= MOST_SENT_IDS else ids
    return docs.join(sent, "doc_id", how).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the lowest id.

    Of rows that repeat this id, one stays.
    """
    found = near_duplicates(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("n")) \
        .where("component_id <> doc_id OR n > 1").checkpoint()
    repeated = with_ids(docs, found.where("component_id = doc_id").select("doc_id"), "left_semi")
    return with_ids(docs, found.select("doc_id"), "left_anti").unionByName(repeated.dropDuplicates(["doc_id"]))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = leaked_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return with_ids(docs, leaks.select("doc_id").distinct().checkpoint(), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mixture takes them, better ones first, by source weights 5, 2 and 1 in turn."""
    keyed = keyed_documents(docs, read_table(spark, sf_dir, "labels"), seed=7)
    plan = plan_mixture(keyed, cycle_weights(5, 2, 1))
    keys = keyed.select(F.col("doc_id").alias("of_doc"), "key").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("source").alias("of"))
    mixed = rows.join(keys, F.expr("id <=> of_doc")).join(F.broadcast(plan), F.expr("of <=> source"))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), copies(F.col("key"))))).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the corpus, read back: where each document starts and how many ids it has."""
    path = f"{run_folder(spark, 'corpus')}/tokens"
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("mixture", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next stage reads it."""
    folder = run_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
