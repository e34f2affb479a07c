"""Class-name files stored beside image models."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_class_names(files: DataFrame, path_col: str = "path",
                      content_col: str = "content") -> DataFrame:
    """(path, class_index, class_name) from JSON lists or index-keyed objects.

    A list gives its elements in order.  An object's entries are ordered by
    the integer value of their keys and numbered by position, not by key.
    Content that is not a JSON list or object gives no rows.
    """
    v = F.try_parse_json(F.col(content_col))
    as_list = F.try_variant_get(v, "$", "array<string>")
    as_map = F.try_variant_get(v, "$", "map<string,string>")
    ordered = F.transform(
        F.array_sort(F.transform(F.map_entries(as_map), lambda e: F.struct(
            e["key"].try_cast("bigint").alias("k"), e["key"].alias("raw"),
            e["value"].alias("name")))),
        lambda s: s["name"])
    names = F.coalesce(as_list, ordered)
    return (files.select(F.col(path_col).alias("path"), names.alias("_names"))
            .select("path", F.posexplode("_names").alias("class_index", "class_name"))
            .withColumn("class_index", F.col("class_index").cast("int")))


def unreadable_class_name_files(files: DataFrame, path_col: str = "path",
                                content_col: str = "content") -> DataFrame:
    """Paths whose content is not a JSON list or object (a report)."""
    v = F.try_parse_json(F.col(content_col))
    ok = (F.try_variant_get(v, "$", "array<string>").isNotNull()
          | F.try_variant_get(v, "$", "map<string,string>").isNotNull())
    return files.where(~F.coalesce(ok, F.lit(False))).select(F.col(path_col).alias("path"))


def class_names_for(files: DataFrame, suffix: str) -> list[str]:
    """The ordered names of the file whose path ends in ``suffix``.

    Collected: a class dictionary is model-sized.
    """
    rows = (parse_class_names(files.where(F.col("path").endswith(suffix)))
            .orderBy("class_index").select("class_name").collect())
    return [r[0] for r in rows]


def class_names_json(names: list[str]) -> str:
    return json.dumps(names, indent=2)
