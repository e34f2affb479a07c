"""Image-collection jobs: indexing the folder layout, decoding, resizing,
augmentation, pooling, batching and upload validation.

``image_files`` is a binary-file listing (path, modification_time, length,
content), as ``spark.read.format("binaryFile")`` produces for a folder of
``<split>/<class>/<file>`` images.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.operators import images as im
from sparkclassify.operators.splits import rank_by_hash, rank_within, seeded_hash
from sparkclassify.session import run_folder
from sparkclassify.sources.tables import read_table

LAYOUT = r"^.*/(train|validation|test)/([^/]+)/([^/]+)$"
SEED = 42
TRAIN = "train"


def files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_files")


def with_layout(df: DataFrame) -> DataFrame:
    """Add split and class_name from the path; rows off the layout get nulls."""
    return (df.withColumn("split", F.regexp_extract("path", LAYOUT, 1))
            .withColumn("class_name", F.regexp_extract("path", LAYOUT, 2))
            .withColumn("split", F.when(F.col("split") != "", F.col("split")))
            .withColumn("class_name", F.when(F.col("split").isNotNull(), F.col("class_name"))))


def train_classes(indexed: DataFrame) -> list[str]:
    """Sorted class folder names of the train split (a class dictionary)."""
    rows = indexed.where(F.col("split") == TRAIN).select("class_name").distinct().collect()
    return sorted((r[0] for r in rows), key=lambda s: s.encode("utf-8"))


def indexed_files(spark: SparkSession, root: str) -> DataFrame:
    """Layout rows with decodability checked: split, class_name, size, channels."""
    return decodable_files(files(spark, root))


def decodable_files(listing: DataFrame, split: str | None = None) -> DataFrame:
    """The decodable images of a file listing, of one split or all, with what their path and header say."""
    df = with_layout(listing).where(F.col("split") == split if split else F.col("split").isNotNull())
    return (df.withColumn("_info", im.image_info(F.col("content")))
            .where(F.col("_info.height").isNotNull())
            .select("path", "split", "class_name", F.col("_info.height").alias("height"),
                    F.col("_info.width").alias("width"), F.col("_info.channels").alias("channels"),
                    "content"))


def index_image_folder(spark: SparkSession, root: str) -> DataFrame:
    """Decodable files of the labelled layout with label, size and channels."""
    return label_images(indexed_files(spark, root))


def label_images(idx: DataFrame) -> DataFrame:
    """Indexed images with their class number: its place among the sorted classes of the train split."""
    classes = train_classes(idx)
    pairs = [x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(i))]
    label = F.try_element_at(F.create_map(*pairs), F.col("class_name")) if pairs else F.lit(None)
    return idx.select("path", "split", "class_name", label.cast("int").alias("label"),
                      "height", "width", "channels")


def image_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Decodable and skipped files per split and class folder."""
    df = with_layout(files(spark, root)).where(F.col("split").isNotNull())
    ok = im.image_info(F.col("content"))["height"].isNotNull()
    return df.groupBy("split", "class_name").agg(F.count_if(ok).alias("images"),
                                                 F.count_if(~ok).alias("skipped"))


def image_size_counts(spark: SparkSession, root: str) -> DataFrame:
    """Decodable images per original (width, height), undecodable ones left out."""
    info = files(spark, root).select(im.image_info(F.col("content")).alias("i"))
    return (info.where(F.col("i.height").isNotNull())
            .groupBy(F.col("i.width").alias("width"), F.col("i.height").alias("height"))
            .agg(F.count(F.lit(1)).alias("images")))


def collection_root(df: DataFrame) -> str:
    """The deepest folder containing every path (common prefix of min and max)."""
    r = df.agg(F.min("path").alias("lo"), F.max("path").alias("hi")).first()
    lo, hi = r["lo"] or "", r["hi"] or ""
    n = 0
    while n < min(len(lo), len(hi)) and lo[n] == hi[n]:
        n += 1
    return lo[:n].rsplit("/", 1)[0]


def list_files_under(df: DataFrame, folder: str) -> DataFrame:
    """Image files (.png, .jpg, .jpeg in any case) at or below ``folder``."""
    folder = folder.rstrip("/")
    under = (F.col("path") == folder) | F.startswith(F.col("path"), F.lit(folder + "/"))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    is_image = F.lower(name).rlike(r"\.(png|jpg|jpeg)$")
    return df.where(under & is_image).select("path", name.alias("file_name"), "length")


def list_image_files(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Unlabelled image files under a folder (default: the whole collection)."""
    df = files(spark, root)
    return list_files_under(df, folder or collection_root(df))


def decoded(spark: SparkSession, root: str, split: str | None = None) -> DataFrame:
    """Decodable layout images, of one split or all, with RGB pixels (0..255)."""
    idx = decodable_files(files(spark, root), split).select("path", "split", "content")
    return im.decode_images(idx, keep=["path", "split"])


def decode_images_rgb(spark: SparkSession, root: str) -> DataFrame:
    """RGB pixels and size of every decodable image of the collection."""
    return decoded(spark, root).select("path", "height", "width", "pixels")


def normalize_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Decoded pixels divided by 255."""
    return im.normalize_pixels(decode_images_rgb(spark, root))


def resize_images(spark: SparkSession, root: str, size=(224, 224), method="bilinear") -> DataFrame:
    """Every decoded image stretched to 224 x 224."""
    return im.resize_images(decode_images_rgb(spark, root), size, method).select(
        "path", "height", "width", "pixels")


def preprocess(df: DataFrame, size=(224, 224), method: str = "bilinear") -> DataFrame:
    return im.preprocess_images(df, size, method)


def preprocess_images(spark: SparkSession, root: str, method: str = "bilinear") -> DataFrame:
    """Serving input: RGB, resized with the model's filter, scaled to 0..1."""
    return preprocess(decode_images_rgb(spark, root), method=method).select("path", "pixels")


def global_average_pool(spark: SparkSession, root: str) -> DataFrame:
    """Per-channel mean of each decoded image."""
    return decode_images_rgb(spark, root).select(
        "path", im.average_pool(F.col("pixels")).alias("pooled"))


def _train_decoded(spark: SparkSession, root: str) -> DataFrame:
    return decoded(spark, root, TRAIN)


def random_flip(spark: SparkSession, root: str, seed: int = SEED, epoch: int = 0) -> DataFrame:
    """Training images mirrored left to right with probability one half."""
    df = _train_decoded(spark, root).withColumn("flipped", im.draws(seed, epoch, F.col("path"))["flipped"])
    return im.map_pixels(df, im.flip_image, params=["flipped"]).select(
        "path", "height", "width", "flipped", "pixels")


def random_rotation(spark: SparkSession, root: str, seed: int = SEED, epoch: int = 0) -> DataFrame:
    """Training images rotated by up to 0.05 turn, bilinear, reflected edges."""
    df = _train_decoded(spark, root).withColumn("angle", im.draws(seed, epoch, F.col("path"))["angle"])
    return im.map_pixels(df, im.rotate_image, params=["angle"]).select(
        "path", "height", "width", "angle", "pixels")


def random_zoom(spark: SparkSession, root: str, seed: int = SEED, epoch: int = 0) -> DataFrame:
    """Training images zoomed in or out by up to 10 percent."""
    df = _train_decoded(spark, root).withColumn("factor", im.draws(seed, epoch, F.col("path"))["zoom"])
    return im.map_pixels(df, im.zoom_image, params=["factor"]).select(
        "path", "height", "width", "factor", "pixels")


def random_contrast(spark: SparkSession, root: str, seed: int = SEED, epoch: int = 0) -> DataFrame:
    """Training images with contrast scaled by a factor in [0.9, 1.1]."""
    df = _train_decoded(spark, root).withColumn("factor", im.draws(seed, epoch, F.col("path"))["contrast"])
    return im.map_pixels(df, im.contrast_image, params=["factor"]).select(
        "path", "height", "width", "factor", "pixels")


def augment_images(spark: SparkSession, root: str, seed: int = SEED, epoch: int = 0) -> DataFrame:
    """All splits: train rows augmented with this epoch's draws, others unchanged."""
    return im.augment_images(decoded(spark, root), seed, epoch).select(
        "path", "height", "width", "split", "flipped", "angle",
        F.col("zoom").alias("zoom"), "contrast", "pixels")


def shuffle_batches(spark: SparkSession, root: str, batch_size: int = 32, seed: int = SEED,
                    epoch: int = 0) -> DataFrame:
    """Batch and position of every image for one epoch.

    Train is ordered by a hash of (seed, epoch, path); validation and test
    by (class_name, path).  Ranks are computed without a single-task window.
    """
    idx = index_image_folder(spark, root).select("path", "split", "class_name")
    train = rank_by_hash(idx.where(F.col("split") == TRAIN), ["split"],
                         seeded_hash(seed, f"batches:{epoch}", F.col("path")), "path")
    held = rank_within(idx.where(F.col("split") != TRAIN), ["split"], ["class_name", "path"])
    ranked = train.unionByName(held)
    slot = F.col("rank") - 1
    return ranked.select("path", "split", F.floor(slot / batch_size).cast("int").alias("batch"),
                         F.pmod(slot, F.lit(batch_size)).cast("int").alias("position"))


def class_list_json(indexed: DataFrame) -> DataFrame:
    """One row: JSON list of the sorted distinct train class names."""
    train = indexed.where(F.col("split") == TRAIN)
    return train.agg(F.to_json(F.array_sort(F.collect_set("class_name"))).alias("content"))


def write_class_names(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Write the ordered train class list as class_names.json beside a model."""
    content = class_list_json(index_image_folder(spark, root))
    folder = model_dir or run_folder(spark, "image-model")
    text = content.first()["content"]
    spark.createDataFrame([(json.dumps(json.loads(text), indent=2),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(f"{folder}/class_names")
    return spark.read.text(f"{folder}/class_names", wholetext=True).select(
        F.col("value").alias("content"))


UPLOAD_ERRORS = {
    "missing": "Missing 'file' in form-data.",
    "filename": "Uploaded file has no filename.",
    "empty": "Uploaded file is empty.",
    "failed": "Prediction failed.",
}


def upload_checks(df: DataFrame) -> DataFrame:
    """Add status and error in the service's order of checks."""
    decodable = im.image_info(F.col("content"))["height"].isNotNull()
    status = (F.when(F.col("content").isNull(), 400)
              .when(F.col("filename").isNull() | (F.col("filename") == ""), 400)
              .when(F.length("content") == 0, 400)
              .when(~decodable, 500).otherwise(200))
    error = (F.when(F.col("content").isNull(), UPLOAD_ERRORS["missing"])
             .when(F.col("filename").isNull() | (F.col("filename") == ""), UPLOAD_ERRORS["filename"])
             .when(F.length("content") == 0, UPLOAD_ERRORS["empty"])
             .when(~decodable, UPLOAD_ERRORS["failed"]))
    return df.withColumn("status", status).withColumn("error", error)


def validate_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Status and message for every image upload."""
    return upload_checks(read_table(spark, root, "image_uploads")).select(
        "upload_id", "status", "error")
