"""Hourly usage of the scoring service, kept up to date by a stream.

Each micro-batch adds one small record for every request in it: when its earliest
delivery was received, and what that delivery adds to the report.  The report takes
the earliest record of each request, so redeliveries add nothing, in whatever order
and micro-batch they arrive.  Records are written to a folder named by the batch; a
batch that is replayed after a stop replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.operators import requests as rq
from sparkclassify.plans.requests import pinned_models
from sparkclassify.session import run_folder
from sparkclassify.sources.registry import path_exists
from sparkclassify.streaming.requests import request_stream

USAGE = "hour timestamp, model_key string, requests bigint, rejected bigint, records bigint"


def request_amounts(deliveries: DataFrame, prefixes: list[str]) -> DataFrame:
    """What each request adds to the report by its earliest delivery; ``prefixes`` are the models that requests may name."""
    checked = rq.validate_requests(deliveries, prefixes)
    rejected, sent = F.col("status") != 200, F.unix_seconds("sent_at")
    # Hours of UTC, whatever the session's time zone.
    return rq.earliest_deliveries(checked.select(
        "request_id", "received_at", (sent - F.pmod(sent, F.lit(3600))).alias("hour"), "model_key",
        rejected.cast("long").alias("rejected"),
        F.when(rejected, 0).otherwise(rq.record_count(F.col("body"))).cast("long").alias("records")))


def run_usage(stream: DataFrame, prefixes: list[str], out: str, checkpoint: str):
    """Start the query; returns the StreamingQuery.  With the same checkpoint it goes on where it stopped."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        request_amounts(batch, prefixes).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return (stream.writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def usage_report(spark: SparkSession, out: str) -> DataFrame:
    """Requests, rejected ones and customer records by hour and model key, over all requests so far."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], USAGE)
    return (rq.earliest_deliveries(spark.read.parquet(out)).groupBy(F.timestamp_seconds("hour").alias("hour"), "model_key")
            .agg(F.count("*").alias("requests"), F.sum("rejected").alias("rejected"), F.sum("records").alias("records")))


def stream_request_usage(spark: SparkSession, root: str) -> DataFrame:
    """Hourly usage of each requested model over the whole request log, read as a stream."""
    work = run_folder(spark, "stream-usage")
    prefixes = [m["prefix"] for m in pinned_models(spark, root)]
    run_usage(request_stream(spark, root, "scoring_requests"), prefixes, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return usage_report(spark, f"{work}/out")
