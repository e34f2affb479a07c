"""Percent text for scores, rounded on the exact binary value."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _percent_text(values: pd.Series) -> pd.Series:
    v = values.to_numpy(dtype="float64", na_value=np.nan) * 100.0
    out = []
    for x in v:
        if np.isnan(x):
            out.append(None)
            continue
        # Decimal(float) is the exact binary value, so halves are decided exactly.
        q = Decimal(float(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        out.append(f"{q}%")
    return pd.Series(out, dtype="object")


@F.pandas_udf(T.StringType())
def _percent_udf(values: pd.Series) -> pd.Series:
    return _percent_text(values)


def percent_text(score: Column) -> Column:
    """score x 100 with one decimal and '%': 0.0547 -> '5.5%', 1.0 -> '100.0%'.

    Java's formatter rounds the shortest decimal form of a double rather than
    its exact value, so this one step runs as an Arrow-batched pandas UDF.
    """
    return _percent_udf(score)
