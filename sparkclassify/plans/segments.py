"""Customer-table jobs: cleaning, feature preparation and splits.

Each job reads ``segment_customers`` under ``root`` and returns a lazy
DataFrame.  Feature states are fitted with global aggregates whose results
(modes, medians, levels) are a few values per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkclassify.functions.tokens import finite_or_zero, normalize_token, parse_number
from sparkclassify.operators import features as fx
from sparkclassify.operators.splits import (class_counts, split_quotas, stratified_folds,
                                            stratified_split)
from sparkclassify.sources.customers import load_customer_table as _load
from sparkclassify.sources.tables import read_table

SPEC = fx.DEFAULT_SPEC
SPLIT_SEED = 45


def customers(spark: SparkSession, root: str) -> DataFrame:
    return _load(read_table(spark, root, "segment_customers"))


def load_customer_table(spark: SparkSession, root: str, observation: Observation | None = None) -> DataFrame:
    """The cleaned export: one row per ID, null tokens nulled, labelled rows only.

    The number of unlabelled rows left out is observed as ``dropped_null_target``.
    Without an ``observation`` of the caller's, query listeners receive it under
    the name ``customers``.
    """
    raw = read_table(spark, root, "segment_customers")
    return _load(raw, observation=observation or Observation("customers")).select(
        "ID", "Gender", "Ever_Married", "Age", "Graduated", "Profession",
        "Work_Experience", "Spending_Score", "Family_Size", "Var_1", "Segmentation")


def select_feature_columns(spark: SparkSession, root: str) -> DataFrame:
    """ID, the role columns present (in role order) and the target."""
    df = customers(spark, root)
    roles = ["Gender", "Ever_Married", "Graduated", "Age", "Work_Experience",
             "Family_Size", "Spending_Score", "Profession", "Var_1"]
    return df.select("ID", *[c for c in roles if c in df.columns], "Segmentation")


_NORMALIZED_ORDER = ["Gender", "Ever_Married", "Graduated", "Age", "Work_Experience",
                     "Family_Size", "Spending_Score", "Profession", "Var_1"]


def normalize_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each feature field trimmed of Unicode white space and lower-cased."""
    df = customers(spark, root)
    return df.select("ID", *[normalize_token(F.col(c)).alias(c) for c in _NORMALIZED_ORDER])


def encode_booleans(spark: SparkSession, root: str) -> DataFrame:
    """The yes/no fields as 1, 0 or null."""
    df = customers(spark, root)
    return df.select("ID", *[fx.boolean_code(F.col(c), codes).alias(c)
                             for c, codes in SPEC.booleans.items()])


def fit_boolean_modes(spark: SparkSession, root: str) -> DataFrame:
    """Counts of codes 0 and 1 per yes/no field and the fill value (mode)."""
    return fx.fit_boolean_counts(customers(spark, root), SPEC)


def impute_booleans(spark: SparkSession, root: str) -> DataFrame:
    """Yes/no codes with nulls filled by the fitted mode."""
    df = customers(spark, root)
    modes = {r["column"]: r["mode"] for r in fx.fit_boolean_counts(df, SPEC).collect()}
    return df.select("ID", *[F.coalesce(fx.boolean_code(F.col(c), codes), F.lit(modes[c]))
                             .cast("int").alias(c) for c, codes in SPEC.booleans.items()])


def coerce_numerics(spark: SparkSession, root: str) -> DataFrame:
    """Numeric fields parsed from text; unparseable text is null."""
    df = customers(spark, root)
    return df.select("ID", *[parse_number(F.col(c)).alias(c) for c in SPEC.numerics])


def _stats_frame(spark: SparkSession, stats: dict) -> DataFrame:
    rows = [(c, float(m), float(mu), float(sd)) for c, (m, mu, sd) in stats.items()]
    return spark.createDataFrame(rows, "column string, median double, mean double, std double")


def fit_numeric_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, then mean and population std after median imputation."""
    return _stats_frame(spark, fx.fit_numeric_stats(customers(spark, root), SPEC))


def approx_numeric_stats(spark: SparkSession, root: str) -> DataFrame:
    """As fit_numeric_stats with an approximate median (rank error 1e-4 of n)."""
    return _stats_frame(spark, fx.fit_numeric_stats(customers(spark, root), SPEC, approx=True))


def impute_medians(spark: SparkSession, root: str) -> DataFrame:
    """Parsed numerics with nulls filled by the fitted median; infinities kept."""
    df = customers(spark, root)
    stats = fx.fit_numeric_stats(df, SPEC)
    return df.select("ID", *[F.coalesce(parse_number(F.col(c)), F.lit(stats[c][0])).alias(c)
                             for c in SPEC.numerics])


def standardize_numerics(spark: SparkSession, root: str) -> DataFrame:
    """(imputed value - mean) / std per numeric field, named <column>_z."""
    df = customers(spark, root)
    stats = fx.fit_numeric_stats(df, SPEC)
    out = []
    for c in SPEC.numerics:
        m, mu, sd = stats[c]
        x = F.coalesce(parse_number(F.col(c)), F.lit(m))
        out.append(((x - F.lit(mu)) / F.lit(sd)).alias(f"{c}_z"))
    return df.select("ID", *out)


def sanitize_features(spark: SparkSession, root: str) -> DataFrame:
    """Imputed numerics with infinities, NaN and nulls replaced by 0.0."""
    imputed = impute_medians(spark, root)
    return imputed.select("ID", *[finite_or_zero(F.col(c)).alias(c) for c in SPEC.numerics])


def encode_spending_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Spending score as 0, 1, 2, or -1 for missing and unknown tokens."""
    df = customers(spark, root)
    return df.select("ID", fx.ordinal_code(F.col(SPEC.ordinal), SPEC.ordinal_codes)
                     .alias("Spending_Score_ordinal"))


def _levels(df: DataFrame) -> dict:
    return fx.fit_feature_state(df.select(*SPEC.categoricals), SPEC).levels


def fit_category_levels(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct values per categorical (null read as Missing), Missing last if new."""
    df = customers(spark, root)
    sets = df.agg(*[F.collect_set(fx.category_value(F.col(c))).alias(c)
                    for c in SPEC.categoricals]).first()
    rows = [(c, fx.category_levels(list(sets[c]))) for c in SPEC.categoricals]
    return spark.createDataFrame(rows, "column string, levels array<string>")


def one_hot_categoricals(spark: SparkSession, root: str) -> DataFrame:
    """Long form one-hot: one (ID, <column>_<level>, 0/1) row per level."""
    df = customers(spark, root)
    levels = _levels(df)
    entries = []
    for c, lv in levels.items():
        hot = fx.one_hot(F.col(c), lv)
        names = F.array(*[F.lit(f"{c}_{x}") for x in lv])
        entries.append(F.arrays_zip(names.alias("feature"), hot.alias("value")))
    return (df.select("ID", F.explode(F.concat(*entries)).alias("e"))
            .select("ID", F.col("e.feature").alias("feature"),
                    F.col("e.value").cast("int").alias("value")))


def linear_features(spark: SparkSession, root: str) -> DataFrame:
    """Fitted linear feature state applied to every row: names and vector."""
    df = customers(spark, root)
    state = fx.fit_feature_state(df, SPEC, scale=True)
    return fx.transform_features(df, state, ["ID"], SPEC, with_names=True)


def tree_features(spark: SparkSession, root: str) -> DataFrame:
    """As linear_features with imputed, unscaled numerics."""
    df = customers(spark, root)
    state = fx.fit_feature_state(df, SPEC, scale=False)
    return fx.transform_features(df, state, ["ID"], SPEC, with_names=True)


def assemble_feature_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Boolean, ordinal, one-hot and numeric blocks built as separate keyed
    tables and put side by side on the base rows with left joins on ID.

    The blocks all come from the same de-duplicated table, which is already
    hash-partitioned by ID, so the joins reuse that partitioning.
    """
    df = customers(spark, root)
    state = fx.fit_feature_state(df, SPEC, scale=True)
    blocks = fx.feature_blocks(df, state, SPEC)
    kinds = [("bool", [b for b in blocks if b[0][0] in state.modes]),
             ("ordinal", [b for b in blocks if b[0][0].endswith("_ordinal")]),
             ("onehot", [b for b in blocks if any(b[0][0].startswith(f"{c}_")
                                                  for c in state.levels)
                         and not b[0][0].endswith("_ordinal")]),
             ("numeric", [b for b in blocks if b[0][0] in {f"{c}_z" for c in state.stats}])]
    base = df.select("ID")
    out = base
    used = []
    for name, bl in kinds:
        width = sum(len(n) for n, _ in bl)
        if width == 0:
            continue
        block = df.select("ID", F.concat(*[a for _, a in bl]).alias(name))
        out = out.join(block, "ID", "left")
        fill = F.array_repeat(F.lit(0.0), width)
        used.append(F.coalesce(F.col(name), fill))
    vec = F.transform(F.concat(*used), fx.finite_or_zero) if used else F.array().cast("array<double>")
    return out.select("ID", vec.alias("features"))


def fit_label_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct labels in code-point order with their index and row count."""
    df = customers(spark, root)
    counts = df.groupBy("Segmentation").agg(F.count(F.lit(1)).alias("rows"))
    # one row per class: the window runs over a dictionary-sized table
    w = Window.orderBy("Segmentation")
    return counts.select((F.row_number().over(w) - 1).cast("int").alias("class_index"),
                         F.col("Segmentation").alias("class_name"), "rows")


def label_dictionary(df: DataFrame, label_col: str = "Segmentation") -> list[str]:
    """Sorted distinct labels (code-point order), collected: a dictionary."""
    vals = [r[0] for r in df.select(label_col).distinct().collect() if r[0] is not None]
    return sorted(vals, key=lambda s: s.encode("utf-8"))


def label_index(classes: list[str], col: str = "Segmentation"):
    pairs = [x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(i))]
    return F.element_at(F.create_map(*pairs), F.col(col)).cast("int")


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each label replaced by its position in the sorted label dictionary."""
    df = customers(spark, root)
    classes = label_dictionary(df)
    return df.select("ID", "Segmentation", label_index(classes).alias("label"))


# ---------------------------------------------------------------- splits

def split_assignment(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return stratified_split(df, "ID", "Segmentation", seed=seed)


def stratified_split_job(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """80/10/10 split with per-class counts fixed by largest remainders."""
    return split_assignment(customers(spark, root), seed).select("ID", "split")


def split_class_counts(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Rows per (split, class), zeros included, from the split's quota rule."""
    df = customers(spark, root)
    counts = class_counts(df, "Segmentation")
    quotas = split_quotas(counts)
    assigned = split_assignment(df, seed).groupBy("split", "Segmentation").agg(
        F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame(
        [(s, c) for c in quotas for s in ("train", "validation", "test")],
        "split string, Segmentation string")
    return (grid.join(F.broadcast(assigned), ["split", "Segmentation"], "left")
            .select("split", "Segmentation", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def stratified_kfold(spark: SparkSession, root: str, k: int = 5, seed: int = SPLIT_SEED) -> DataFrame:
    """Fold 0..k-1 for every train row, classes spread evenly over folds."""
    df = split_assignment(customers(spark, root), seed).where(F.col("split") == "train")
    return stratified_folds(df, "ID", "Segmentation", k=k, seed=seed).select("ID", "fold")


def prepared_splits(df: DataFrame, seed: int = SPLIT_SEED, scale: bool = True):
    """(rows with split and features, fitted state): the state sees train only."""
    assigned = split_assignment(df, seed)
    state = fx.fit_feature_state(assigned.where(F.col("split") == "train"), SPEC, scale=scale)
    return fx.transform_features(assigned, state, ["ID", "split", "Segmentation"], SPEC), state


def prepare_splits(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Every row's split and its features under the train-only state."""
    rows, _ = prepared_splits(customers(spark, root), seed)
    return rows.select("ID", "split", "features")


def select_split_rows(spark: SparkSession, root: str, split_name: str = "validation",
                      seed: int = SPLIT_SEED) -> DataFrame:
    """linear_features rows whose ID is in ``split_name`` (left semi join)."""
    df = customers(spark, root)
    feats = linear_features(spark, root).select("ID", "features")
    ids = split_assignment(df, seed).where(F.col("split") == split_name).select("ID")
    return feats.join(ids, "ID", "left_semi")


def union_train_validation(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Train and validation rows of prepare_splits: the refit input."""
    return prepare_splits(spark, root, seed).where(F.col("split").isin("train", "validation"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that state what some of the jobs above return.

CLEAN_CUSTOMERS_CTE = """
WITH raw AS (SELECT DISTINCT * FROM segment_customers),
nulled AS (
  SELECT ID, {cols} FROM raw
),
customers AS (SELECT * FROM nulled WHERE Segmentation IS NOT NULL)
""".format(cols=", ".join(
    f"CASE WHEN {c} IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
    f"'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') "
    f"THEN NULL ELSE {c} END AS {c}"
    for c in ["Gender", "Ever_Married", "Age", "Graduated", "Profession", "Work_Experience",
              "Spending_Score", "Family_Size", "Var_1", "Segmentation"]))

_NORM = r"lower(regexp_replace({c}, '^[\s\x0B\x{{85}}\pZ]+|[\s\x0B\x{{85}}\pZ]+$', '', 'g'))"

LOADED_CUSTOMERS_SQL = CLEAN_CUSTOMERS_CTE + "SELECT * FROM customers"

BOOLEAN_CODES_SQL = CLEAN_CUSTOMERS_CTE + f"""
SELECT ID,
  CASE {_NORM.format(c='Gender')} WHEN 'male' THEN 1 WHEN 'female' THEN 0 END AS Gender,
  CASE {_NORM.format(c='Ever_Married')} WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS Ever_Married,
  CASE {_NORM.format(c='Graduated')} WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS Graduated
FROM customers"""

BOOLEAN_MODES_SQL = f"""
WITH codes AS ({BOOLEAN_CODES_SQL}),
long AS (
  SELECT 'Gender' AS "column", Gender AS code FROM codes
  UNION ALL SELECT 'Ever_Married', Ever_Married FROM codes
  UNION ALL SELECT 'Graduated', Graduated FROM codes)
SELECT "column", count(*) FILTER (WHERE code = 0) AS zeros, count(*) FILTER (WHERE code = 1) AS ones,
  CASE WHEN count(*) FILTER (WHERE code = 1) > count(*) FILTER (WHERE code = 0) THEN 1 ELSE 0 END AS mode
FROM long GROUP BY "column"
"""

SPENDING_ORDINAL_SQL = CLEAN_CUSTOMERS_CTE + f"""
SELECT ID, CASE {_NORM.format(c='Spending_Score')} WHEN 'low' THEN 0 WHEN 'average' THEN 1
  WHEN 'high' THEN 2 ELSE -1 END AS Spending_Score_ordinal
FROM customers"""

LABEL_DICTIONARY_SQL = CLEAN_CUSTOMERS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY Segmentation) - 1 AS INTEGER) AS class_index,
  Segmentation AS class_name, count(*) AS rows
FROM customers GROUP BY Segmentation"""

LABEL_CODES_SQL = CLEAN_CUSTOMERS_CTE + """
, dict AS (SELECT Segmentation, CAST(row_number() OVER (ORDER BY Segmentation) - 1 AS INTEGER) AS label
           FROM (SELECT DISTINCT Segmentation FROM customers))
SELECT c.ID, c.Segmentation, d.label FROM customers c JOIN dict d USING (Segmentation)"""

_NUM = (r"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        r"THEN CAST(trim({c}) AS DOUBLE) "
        r"WHEN regexp_full_match(lower(trim({c})), '[+-]?(inf|infinity)') "
        r"THEN CASE WHEN starts_with(trim({c}), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END")

COERCED_NUMERICS_SQL = CLEAN_CUSTOMERS_CTE + f"""
SELECT ID, {_NUM.format(c='Age')} AS Age, {_NUM.format(c='Work_Experience')} AS Work_Experience,
  {_NUM.format(c='Family_Size')} AS Family_Size
FROM customers"""

NUMERIC_STATS_SQL = f"""
WITH nums AS ({COERCED_NUMERICS_SQL}),
long AS (
  SELECT 'Age' AS "column", Age AS x FROM nums
  UNION ALL SELECT 'Work_Experience', Work_Experience FROM nums
  UNION ALL SELECT 'Family_Size', Family_Size FROM nums),
med AS (
  SELECT "column", coalesce(median(x) FILTER (WHERE isfinite(x)), 0) AS median
  FROM long GROUP BY "column"),
imp AS (
  SELECT l."column", m.median, CASE WHEN l.x IS NULL THEN m.median WHEN isfinite(l.x) THEN l.x END AS v
  FROM long l JOIN med m USING ("column"))
SELECT "column", any_value(median) AS median, coalesce(avg(v), 0) AS mean,
  CASE WHEN stddev_pop(v) IS NULL OR stddev_pop(v) = 0 OR NOT isfinite(stddev_pop(v)) THEN 1
       ELSE stddev_pop(v) END AS std
FROM imp GROUP BY "column"
"""

CATEGORY_LEVELS_SQL = CLEAN_CUSTOMERS_CTE + """
, vals AS (
  SELECT 'Profession' AS "column", coalesce(Profession, 'Missing') AS v FROM customers
  UNION ALL SELECT 'Var_1', coalesce(Var_1, 'Missing') FROM customers),
lv AS (SELECT "column", list_sort(list(DISTINCT v)) AS levels FROM vals GROUP BY "column")
SELECT "column", CASE WHEN list_contains(levels, 'Missing') THEN levels
                      ELSE list_append(levels, 'Missing') END AS levels
FROM lv"""
