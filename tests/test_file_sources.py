"""Customer CSV files, image folders, and images that arrive in a folder."""

import csv
import os

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Observation
from sparkclassify.plans import segments, vegetables
from sparkclassify.sources.customers import load_customer_table, read_customer_csv
from sparkclassify.sources.image_folders import read_image_folder


def test_csv_gives_the_rows_of_the_table(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/segment_customers.parquet")
    rows = raw.collect()
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(raw.columns)
        writer.writerows(rows)
        # Broken lines, made up for the test: too few fields, too many, and no number as ID.
        file.write("77,Male\n" + ",".join(["78"] * 12) + "\n" + ",".join(["x"] * 11) + "\n")
    malformed, dropped = Observation(), Observation()
    got = load_customer_table(read_customer_csv(spark, str(tmp_path / "export.csv"), malformed), observation=dropped)
    expected = segments.load_customer_table(spark, sf001)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert malformed.get["malformed_lines"] == 3
    unlabelled = {r["ID"] for r in rows} - {r["ID"] for r in expected.select("ID").collect()}
    assert dropped.get["dropped_null_target"] == len(unlabelled) > 0


def test_csv_errors(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_customer_csv(spark, str(tmp_path / "missing.csv"))
    (tmp_path / "other.csv").write_text("ID,Age\n1,2\n")
    with pytest.raises(ValueError, match="columns"):
        read_customer_csv(spark, str(tmp_path / "other.csv"))


@pytest.fixture(scope="module")
def stored(spark, sf001):
    return spark.read.parquet(f"{sf001}/image_files.parquet").collect()


def place(path):
    return "/".join(path.rsplit("/", 3)[1:])


def test_folder_equals_the_stored_listing(spark, sf001, stored, tmp_path):
    for r in stored:
        if place(r["path"]).split("/")[0] in ("train", "validation", "test"):
            file = tmp_path / place(r["path"])
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_bytes(r["content"])
    folder = read_image_folder(spark, str(tmp_path))
    listed = {place(r["path"]): r["length"] for r in folder.select("path", "length").collect()}
    assert listed == {place(r["path"]): len(r["content"]) for r in stored} and any(" " in p for p in listed)

    def rows(images):
        return sorted((place(r["path"]), *r[1:]) for r in images.collect())

    assert rows(vegetables.label_images(vegetables.decodable_files(folder))) == rows(vegetables.index_image_folder(spark, sf001))
    only = read_image_folder(spark, str(tmp_path), ["test"])
    assert {place(p).split("/")[0] for p in only.inputFiles()} == {"test"}
