"""The labelled customer export as training input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparkclassify.functions.tokens import null_tokens_to_null

CUSTOMER_FIELDS = [
    "Gender", "Ever_Married", "Age", "Graduated", "Profession",
    "Work_Experience", "Spending_Score", "Family_Size", "Var_1",
]

EXPORT_SCHEMA = ", ".join(["ID bigint", *(f"{name} string" for name in [*CUSTOMER_FIELDS, "Segmentation"])])


def read_customer_csv(spark: SparkSession, path: str, malformed: Observation | None = None) -> DataFrame:
    """The export as CSV files with a header line, every field but ID as text.

    A header with other columns is an error, and so is a missing file.  Lines that
    don't fit, with too few or too many fields or without a numeric ID, are left
    out; ``malformed`` receives their number as ``malformed_lines`` when the result
    is first computed.
    """
    lines = (spark.read.schema(f"{EXPORT_SCHEMA}, malformed string").option("header", True)
             .option("columnNameOfCorruptRecord", "malformed").option("escape", '"').csv(path))
    header = spark.read.option("header", True).option("escape", '"').csv(path).columns
    expected = [c for c in lines.columns if c != "malformed"]
    if header != expected:
        raise ValueError(f"the columns of {path} are {header}, not {expected}")
    unfit = F.col("malformed").isNotNull() | F.col("ID").isNull()
    if malformed is not None:
        lines = lines.observe(malformed, F.count_if(unfit).alias("malformed_lines"))
    return lines.where(~unfit).drop("malformed")


def distinct_customers(raw: DataFrame, id_col: str = "ID") -> DataFrame:
    """One row for each id, labelled or not, with null tokens as null.

    Rows sharing an id are copies of one exported row.
    """
    text = {name for name, kind in raw.dtypes if kind == "string"}
    return raw.select(*[null_tokens_to_null(F.col(c)).alias(c) if c in text else F.col(c)
                        for c in raw.columns]).dropDuplicates([id_col])


def load_customer_table(raw: DataFrame, id_col: str = "ID",
                        target: str = "Segmentation",
                        observation: Observation | None = None) -> DataFrame:
    """Clean the raw export: null tokens become null, exact repeats collapse,
    rows without a label leave.

    Rows sharing an id are copies of one exported row, so one is kept per id.
    The number of dropped unlabelled rows is published through
    ``observation`` (metric ``dropped_null_target``) when the result is
    first computed, without an extra pass over the data.
    """
    if target not in raw.columns:
        raise ValueError(f"target column {target!r} is missing from the input")
    if id_col not in raw.columns:
        raise ValueError(f"id column {id_col!r} is missing from the input")
    cleaned = distinct_customers(raw, id_col)
    if observation is not None:
        cleaned = cleaned.observe(
            observation,
            F.count_if(F.col(target).isNull()).alias("dropped_null_target"),
            F.count(F.lit(1)).alias("distinct_rows"))
    return cleaned.where(F.col(target).isNotNull())
