"""Images as files in folders, read at rest or as they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLITS = ("train", "validation", "test")
BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"


def _listing(files: DataFrame) -> DataFrame:
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def empty_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """``path`` of the files without bytes below ``folders``, which Spark's file sources pass over.

    Names are listed on the driver, as Spark itself does, and only those of empty files are kept.
    """
    found = []
    for folder in folders:
        place = spark._jvm.org.apache.hadoop.fs.Path(folder)
        files = place.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(place, True)
        while files.hasNext():
            file = files.next()
            if file.getLen() == 0 and not file.getPath().getName().startswith((".", "_")):
                found.append((file.getPath().toString(),))
    return spark.createDataFrame(found, "path string")


def read_image_folder(spark: SparkSession, folder: str, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Every file of ``<folder>/<split>/<class>/`` for the wanted splits, with its bytes.

    Files of other splits are not even listed, and jobs that don't use ``content``
    read no bytes.  A split without a folder is an error.  Files without bytes are
    left out; ``empty_files`` names them.
    """
    places = [f"{folder.rstrip('/')}/{split}" for split in splits]
    return _listing(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(places))


def arriving_images(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream of the files that land in ``folder`` or below it, each once; they must be moved there whole."""
    return _listing(spark.readStream.format("binaryFile").schema(BINARY_FILES).option("recursiveFileLookup", True)
                    .option("maxFilesPerTrigger", files_per_batch).load(folder))
