"""Jobs over the model registry manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.sources import registry as reg
from sparkclassify.sources.tables import read_table


def manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_manifest")


def artifact_version(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed version name per manifest row and whether it matches."""
    m = reg.distinct_manifest(manifest(spark, root))
    expected = F.concat(F.col("prefix"), F.lit("_"), reg.utc_text(F.col("created_at"), spark))
    return m.select("version", "prefix", expected.alias("expected"),
                    (expected == F.col("version")).alias("matches"))


def latest_artifact(spark: SparkSession, root: str) -> DataFrame:
    """Greatest version and its path per prefix (exact prefix match)."""
    return reg.latest_versions(manifest(spark, root))


def load_latest_models(spark: SparkSession, root: str,
                       check_paths: bool = False) -> DataFrame:
    """The version each tabular prefix serves, with features, classes and target.

    With ``check_paths`` a prefix whose model folder cannot be found is left
    out; that needs the registry's file system to be reachable.
    """
    rows = reg.loaded_models(manifest(spark, root)).select(
        "prefix", "version", "path", "target_name", "feature_columns", "classes")
    if check_paths:
        present = [r["path"] for r in rows.select("path").collect()
                   if reg.path_exists(spark, r["path"])]
        rows = rows.where(F.col("path").isin(present))
    return rows


def registry_status(spark: SparkSession, root: str) -> DataFrame:
    """One row: ok or no models loaded, the loaded prefixes and their paths."""
    loaded = reg.loaded_models(manifest(spark, root))
    agg = loaded.agg(
        F.array_sort(F.collect_list("prefix")).alias("loaded_models"),
        F.map_from_entries(F.collect_list(F.struct("prefix", "path"))).alias("artifacts"))
    return agg.select(
        F.when(F.size("loaded_models") > 0, "ok").otherwise("no models loaded").alias("status"),
        "loaded_models", "artifacts")


# ---------------------------------------------------------------- reference SQL

LATEST_ARTIFACT_SQL = """
SELECT prefix, max(version) AS version, arg_max(path, version) AS path
FROM (SELECT DISTINCT prefix, version, path FROM model_manifest) GROUP BY prefix"""

VERSION_CHECK_SQL = """
SELECT version, prefix, expected, expected = version AS matches FROM (
  SELECT DISTINCT version, prefix,
    prefix || '_' || strftime(timezone('UTC', created_at), '%Y%m%d_%H%M%S') AS expected
  FROM model_manifest)"""
