"""The model registry: versioned model folders plus a manifest table.

The manifest is a Parquet folder with one file per registered version
(``version=<version>.parquet``).  A version's model is written first, then its
manifest file; both are written to a staging folder and renamed into place.
Readers never see a row whose model is missing or incomplete, and a
registration that was stopped halfway can be retried.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = (
    "version string, prefix string, path string, created_at timestamp, algorithm string, "
    "target_name string, feature_columns array<string>, classes array<string>, "
    "cv_best_params array<struct<name:string,value:double>>, cv_best_score double, "
    "cv_n_splits int, scoring string, metadata array<struct<key:string,value:string>>")

VERSION_FORMAT = "yyyyMMdd_HHmmss"


def utc_text(ts: Column, spark: SparkSession, fmt: str = VERSION_FORMAT) -> Column:
    """A timestamp rendered in UTC whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(ts, tz), fmt)


def version_name(prefix: str, saved_at: dt.datetime) -> str:
    """<prefix>_YYYYMMDD_HHMMSS from a UTC save time."""
    if saved_at.tzinfo is not None:
        saved_at = saved_at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return f"{prefix}_{saved_at:%Y%m%d_%H%M%S}"


def distinct_manifest(manifest: DataFrame) -> DataFrame:
    """Manifest rows with retried appends counted once."""
    return manifest.dropDuplicates()


def latest_versions(manifest: DataFrame) -> DataFrame:
    """(prefix, version, path) of the greatest version (as text) per prefix."""
    return (distinct_manifest(manifest).groupBy("prefix")
            .agg(F.max("version").alias("version"), F.max_by("path", "version").alias("path")))


def latest_rows(manifest: DataFrame) -> DataFrame:
    """The whole manifest row of each prefix's greatest version."""
    m = distinct_manifest(manifest)
    cols = [c for c in m.columns]
    best = m.groupBy("prefix").agg(F.max_by(F.struct(*cols), "version").alias("r"))
    return best.select("r.*")


def tabular_prefixes(manifest: DataFrame) -> DataFrame:
    """Prefixes with at least one row naming a target: the tabular models."""
    return (manifest.where(F.col("target_name").isNotNull())
            .select("prefix").distinct())


def loaded_models(manifest: DataFrame) -> DataFrame:
    """Latest row of each tabular prefix, target defaulting to Segmentation."""
    rows = latest_rows(manifest).join(tabular_prefixes(manifest), "prefix", "left_semi")
    return rows.withColumn("target_name", F.coalesce("target_name", F.lit("Segmentation")))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the Hadoop file system of ``path`` has it; storage errors are raised."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def read_manifest(spark: SparkSession, registry_root: str) -> DataFrame:
    """The manifest table of a registry (empty when none was written yet)."""
    folder = f"{registry_root.rstrip('/')}/manifest"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(folder)


def _rename(spark: SparkSession, src: str, dst: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    return bool(s.getFileSystem(conf).rename(s, d))


def append_manifest_row(spark: SparkSession, registry_root: str, row: dict) -> bool:
    """Write one manifest row as its own file, atomically renamed into place.

    Returns False, and changes nothing, if the version already has a row.
    """
    folder = f"{registry_root.rstrip('/')}/manifest"
    final = f"{folder}/version={row['version']}.parquet"
    staging = _staging(registry_root)
    df = spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1)
    df.write.parquet(staging)
    part = [f for f in _list(spark, staging) if f.rsplit("/", 1)[-1].startswith("part-")][0]
    _mkdirs(spark, folder)
    return not path_exists(spark, final) and _rename(spark, part, final)


def _staging(registry_root: str) -> str:
    return f"{registry_root.rstrip('/')}/_staging/{uuid.uuid4().hex}"


def _list(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    return [s.getPath().toString() for s in p.getFileSystem(conf).listStatus(p)]


def _mkdirs(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    p.getFileSystem(conf).mkdirs(p)


def register_version(spark: SparkSession, registry_root: str, prefix: str,
                     saved_at: dt.datetime, fields: dict, write_model) -> dict:
    """Save a model under a new timestamped version and append its manifest row.

    ``write_model(path)`` writes the model to a new staging folder, which is then
    renamed to the version's own.  If an attempt for the same prefix and save time
    stopped between model and manifest row, its complete model is kept and only the
    row is added.  An existing version is refused and the manifest left as is.
    Returns the attempt: prefix, version, path, created_at and status.
    """
    version = version_name(prefix, saved_at)
    path = f"{registry_root.rstrip('/')}/{version}"
    created = saved_at.astimezone(dt.timezone.utc) if saved_at.tzinfo else \
        saved_at.replace(tzinfo=dt.timezone.utc)
    existing = read_manifest(spark, registry_root).where(F.col("version") == version)
    attempt = {"prefix": prefix, "version": version, "path": path, "created_at": created}
    if existing.limit(1).count() > 0:
        return {**attempt, "status": "refused"}
    if not path_exists(spark, path):
        staging = _staging(registry_root)
        write_model(staging)
        if not _rename(spark, staging, path):
            raise OSError(f"could not move the model to {path}")
    row = {"version": version, "prefix": prefix, "path": path, "created_at": created,
           "algorithm": fields.get("algorithm"), "target_name": fields.get("target_name"),
           "feature_columns": list(fields.get("feature_columns") or []),
           "classes": list(fields.get("classes") or []),
           "cv_best_params": [{"name": k, "value": float(v)}
                              for k, v in sorted((fields.get("cv_best_params") or {}).items())],
           "cv_best_score": fields.get("cv_best_score"),
           "cv_n_splits": fields.get("cv_n_splits"), "scoring": fields.get("scoring"),
           "metadata": [{"key": k, "value": str(v)}
                        for k, v in sorted((fields.get("metadata") or {}).items())]}
    added = append_manifest_row(spark, registry_root, row)
    return {**attempt, "status": "registered" if added else "refused"}
