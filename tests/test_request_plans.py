"""Scoring requests are parsed once, and streams take many files at a time."""

import re

from pyspark.sql import functions as F

from sparkclassify.operators import features as fx

# Made-up requests: an object, a list, a list with something else in it, an empty list, text, a list as the body.
BODIES = ['{"data": {"Age": 3.0}}', '{"model": "b", "data": [{"Age": 1}, {"Age": "2"}]}', '{"data": [{"Age": 1}, null]}',
          '{"data": []}', '{"data": "x"}', '[{"data": {}}]', None]


class SureScorer:
    """Predicts the age as it was sent."""

    def score(self, records, keep):
        chances = F.create_map(F.lit("A"), F.lit(1.0))
        return records.select(*keep, F.coalesce("Age", F.lit("none")).alias("prediction"), chances.alias("probabilities"))


def requests(spark):
    return spark.createDataFrame(list(enumerate(BODIES)), "request_id long, body string")


def parses(df):
    return len(re.findall(r"parseJson|parse_json", df._jdf.queryExecution().optimizedPlan().toString()))


def answers(df):
    return {r["request_id"]: (r["status"], r["model"], r["version"], r["count"], r["predictions"]) for r in df.collect()}


def test_one_hot_looks_a_value_up_once(spark):
    column = fx.one_hot(F.col("v"), ["a", "b", "Missing"])
    rows = spark.createDataFrame([("a",), ("b",), (None,), ("z",)], "v string").select(column.alias("hot"))
    assert [r["hot"] for r in rows.collect()] == [[1, 0, 0], [0, 1, 0], [0, 0, 1], [0, 0, 0]]
    assert "lambda" not in rows._jdf.queryExecution().optimizedPlan().toString()


def write_log(spark, folder):
    """The requests in three files."""
    rows = requests(spark).selectExpr("request_id", "1L AS client_id", "timestamp'2026-01-01' AS sent_at",
                                      "timestamp'2026-01-01' AS received_at", "body")
    rows.repartition(3).write.parquet(str(folder))
