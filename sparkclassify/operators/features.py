"""Feature preparation for the customer tables.

Column roles: yes/no booleans, numerics parsed from text, one ordinal and
open-set categoricals.  A :class:`FeatureState` is fitted with two global
aggregates (codes, medians and levels; then mean and deviation after
imputation) and applied as a single projection, so transforming never
shuffles.  The state is small (a few numbers per column and the level lists)
and is kept as JSON beside a saved model.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclassify.functions.tokens import (finite_or_zero, is_finite,
                                            normalize_token, parse_number)

MISSING = "Missing"


@dataclass(frozen=True)
class FeatureSpec:
    """Which column plays which role.  The defaults describe the customer export."""

    id_col: str = "ID"
    booleans: dict = field(default_factory=lambda: {
        "Gender": {"male": 1, "female": 0},
        "Ever_Married": {"yes": 1, "no": 0},
        "Graduated": {"yes": 1, "no": 0},
    })
    ordinal: str = "Spending_Score"
    ordinal_codes: dict = field(default_factory=lambda: {
        "low": 0, "average": 1, "high": 2})
    categoricals: tuple = ("Profession", "Var_1")
    numerics: tuple = ("Age", "Work_Experience", "Family_Size")
    target: str = "Segmentation"

    @property
    def role_columns(self) -> list[str]:
        return [*self.booleans, *self.numerics, self.ordinal, *self.categoricals]


DEFAULT_SPEC = FeatureSpec()


@dataclass
class FeatureState:
    """Fitted statistics: boolean modes, numeric (median, mean, std), levels."""

    modes: dict
    stats: dict
    levels: dict
    scale: bool = True

    def to_json(self) -> str:
        return json.dumps({"modes": self.modes, "stats": self.stats,
                           "levels": self.levels, "scale": self.scale})

    @staticmethod
    def from_json(text: str) -> "FeatureState":
        d = json.loads(text)
        return FeatureState(d["modes"], {k: tuple(v) for k, v in d["stats"].items()},
                            d["levels"], d["scale"])


# ---------------------------------------------------------------- encoders

def _code_map(codes: dict) -> Column:
    return F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])


def boolean_code(c: Column, codes: dict) -> Column:
    """Recognised yes/no token to its code; anything else (null included) is null."""
    return F.try_element_at(_code_map(codes), normalize_token(c)).cast("int")


def ordinal_code(c: Column, codes: dict) -> Column:
    """Ordered code of a token, -1 when missing or unknown."""
    return F.coalesce(F.try_element_at(_code_map(codes), normalize_token(c)),
                      F.lit(-1)).cast("int")


def category_value(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(MISSING))


def one_hot(c: Column, levels: list[str]) -> Column:
    """Array of 0.0/1.0, one per level in order; an unseen value gives all zeros.

    It is cut out of a constant array of zeros around a single one, at a place that
    depends on the value's position, which is looked up once.
    """
    n = len(levels)
    if not n:
        return F.array().cast("array<double>")
    pos = F.array_position(F.array(*[F.lit(x) for x in levels]), category_value(c))
    around = F.concat(F.array_repeat(F.lit(0.0), n), F.array(F.lit(1.0)), F.array_repeat(F.lit(0.0), n))
    return F.slice(around, (F.lit(n + 2) - pos).cast("int"), F.lit(n))


# ---------------------------------------------------------------- fitting

def fit_boolean_counts(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """(column, zeros, ones, mode) per boolean column; ties and no codes give 0."""
    cols = [c for c in spec.booleans if c in df.columns]
    aggs = []
    for c in cols:
        code = boolean_code(F.col(c), spec.booleans[c])
        aggs += [F.count_if(code == 0).alias(f"{c}__0"), F.count_if(code == 1).alias(f"{c}__1")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__0").alias("zeros"),
                              F.col(f"{c}__1").alias("ones")) for c in cols])
    return (wide.select(F.inline(rows))
            .withColumn("mode", (F.col("ones") > F.col("zeros")).cast("int")))


def category_levels(values: list[str]) -> list[str]:
    """Sorted levels, with Missing appended last when it is not already one."""
    levels = sorted(values, key=lambda s: s.encode("utf-8"))
    return levels if MISSING in levels else levels + [MISSING]


def _median_agg(x: Column, approx: bool, accuracy: int) -> Column:
    finite = F.when(is_finite(x), x)
    if approx:
        return F.percentile_approx(finite, 0.5, accuracy)
    return F.median(finite)


def fit_numeric_stats(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                      approx: bool = False, accuracy: int = 10000) -> dict:
    """column -> (median, mean, std) with mean and population std taken over
    finite values plus one median per null; infinities are left out.

    Exact medians buffer each distinct value of a column; ``approx=True``
    uses ``percentile_approx`` (rank error about 1/accuracy of the count).
    """
    cols = [c for c in spec.numerics if c in df.columns]
    if not cols:
        return {}
    parsed = df.select(*[parse_number(F.col(c)).alias(c) for c in cols])
    meds = parsed.agg(*[_median_agg(F.col(c), approx, accuracy).alias(c) for c in cols]).first()
    medians = {c: float(meds[c]) if meds[c] is not None else 0.0 for c in cols}
    return fit_moments(parsed, medians)


def fit_moments(parsed: DataFrame, medians: dict) -> dict:
    """Mean and population std after median imputation, infinities left out."""
    cols = list(medians)
    aggs = []
    for c in cols:
        x = F.col(c)
        v = F.when(x.isNull(), F.lit(medians[c])).when(is_finite(x), x)
        aggs += [F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__std")]
    row = parsed.agg(*aggs).first()
    out = {}
    for c in cols:
        mean = row[f"{c}__mean"]
        std = row[f"{c}__std"]
        mean = 0.0 if mean is None else float(mean)
        if std is None or not math.isfinite(std) or std == 0.0:
            std = 1.0
        out[c] = (medians[c], mean, float(std))
    return out


def fit_feature_state(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                      scale: bool = True, approx: bool = False) -> FeatureState:
    """Fit modes, numeric statistics and category levels on ``df``.

    One aggregate computes the boolean code counts, medians and distinct
    levels (partial aggregation keeps the shuffle to a few values per task);
    a second computes the moments around the fitted medians.
    """
    bools = [c for c in spec.booleans if c in df.columns]
    nums = [c for c in spec.numerics if c in df.columns]
    cats = [c for c in spec.categoricals if c in df.columns]
    aggs = []
    for c in bools:
        code = boolean_code(F.col(c), spec.booleans[c])
        aggs += [F.count_if(code == 0).alias(f"b0_{c}"), F.count_if(code == 1).alias(f"b1_{c}")]
    for c in nums:
        aggs.append(_median_agg(parse_number(F.col(c)), approx, 10000).alias(f"m_{c}"))
    for c in cats:
        aggs.append(F.collect_set(category_value(F.col(c))).alias(f"l_{c}"))
    row = df.agg(*aggs).first() if aggs else None
    modes = {c: int(row[f"b1_{c}"] > row[f"b0_{c}"]) for c in bools}
    medians = {c: float(row[f"m_{c}"]) if row[f"m_{c}"] is not None else 0.0 for c in nums}
    levels = {c: category_levels(list(row[f"l_{c}"])) for c in cats}
    parsed = df.select(*[parse_number(F.col(c)).alias(c) for c in nums])
    stats = fit_moments(parsed, medians) if nums else {}
    return FeatureState(modes, stats, levels, scale)


# ---------------------------------------------------------------- transforms

def numeric_value(df: DataFrame, c: str, state: FeatureState) -> Column:
    """Parsed value with nulls imputed by the fitted median; infinities kept."""
    if c not in df.columns:
        raise ValueError(f"numeric column {c!r} is missing")
    median = state.stats[c][0]
    return F.coalesce(parse_number(F.col(c)), F.lit(median))


def feature_blocks(df: DataFrame, state: FeatureState,
                   spec: FeatureSpec = DEFAULT_SPEC) -> list[tuple[list[str], Column]]:
    """(names, array expression) per block in training order: booleans,
    ordinal, one-hot of each categorical, numerics (z-scores when scaling)."""
    blocks = []
    for c, mode in state.modes.items():
        v = (F.coalesce(boolean_code(F.col(c), spec.booleans[c]), F.lit(mode)).cast("double")
             if c in df.columns else F.lit(0.0))
        blocks.append(([c], F.array(v)))
    if spec.ordinal:
        v = (ordinal_code(F.col(spec.ordinal), spec.ordinal_codes).cast("double")
             if spec.ordinal in df.columns else F.lit(0.0))
        blocks.append(([f"{spec.ordinal}_ordinal"], F.array(v)))
    for c, levels in state.levels.items():
        if c not in df.columns:
            raise ValueError(f"categorical column {c!r} is missing")
        blocks.append(([f"{c}_{x}" for x in levels], one_hot(F.col(c), levels)))
    for c, (median, mean, std) in state.stats.items():
        x = numeric_value(df, c, state)
        if state.scale:
            blocks.append(([f"{c}_z"], F.array((x - F.lit(mean)) / F.lit(std))))
        else:
            blocks.append(([c], F.array(x)))
    return blocks


def feature_names(state: FeatureState, spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    names = list(state.modes)
    if spec.ordinal:
        names.append(f"{spec.ordinal}_ordinal")
    for c, levels in state.levels.items():
        names += [f"{c}_{x}" for x in levels]
    names += [f"{c}_z" if state.scale else c for c in state.stats]
    return names


def feature_vector(df: DataFrame, state: FeatureState,
                   spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """The whole feature vector as array<double>, every value finite."""
    parts = [arr for _, arr in feature_blocks(df, state, spec)]
    return F.transform(F.concat(*parts), finite_or_zero)


def transform_features(df: DataFrame, state: FeatureState, keep: list[str],
                       spec: FeatureSpec = DEFAULT_SPEC, with_names: bool = False) -> DataFrame:
    """Project ``keep`` plus ``features`` (and ``names``); no shuffle."""
    cols = [F.col(c) for c in keep]
    if with_names:
        cols.append(F.array(*[F.lit(n) for n in feature_names(state, spec)]).alias("names"))
    cols.append(feature_vector(df, state, spec).alias("features"))
    return df.select(*cols)
