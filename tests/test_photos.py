"""JPEG reading against Spark's own image source, and photo classification."""

import os
from urllib.parse import unquote

import numpy as np
import pytest

from sparkclassify.functions import jpeg
from sparkclassify.operators.images import decode_picture, picture_info
from tests.conftest import DATA_DIR


@pytest.fixture(scope="module")
def photos(spark):
    return spark.read.parquet(os.path.join(DATA_DIR, "sf0.1", "photo_files.parquet"))


def test_pixels_equal_those_of_the_image_source(spark, photos, tmp_path):
    own = {}
    for i, r in enumerate(photos.collect()):
        found = decode_picture(r["content"])
        assert (found and found[:3]) == picture_info(r["content"]), r["path"]
        if found:
            (tmp_path / f"{i}.jpg").write_bytes(r["content"])
            own[f"{i}.jpg"] = found
    read = spark.read.format("image").load(str(tmp_path)).select("image.*").collect()
    assert len(read) == len(own) > 100
    for r in read:
        height, width, channels, rgb = own[unquote(r["origin"]).rsplit("/", 1)[-1]]
        theirs = np.frombuffer(r["data"], np.uint8).reshape(r["height"], r["width"], r["nChannels"])[:, :, :3][:, :, ::-1]
        assert (height, width) == (r["height"], r["width"])
        # Colour stored at half size may be smoothed when it is enlarged, so single pixels differ a little.
        away = np.abs(theirs.astype(int) - rgb)
        assert away.mean() < 4 and np.abs(theirs.mean((0, 1)) - rgb.mean((0, 1))).max() < 2


def test_photos_cut_off_anywhere_are_not_decoded(photos):
    whole = next(r["content"] for r in photos.orderBy("length").collect() if picture_info(r["content"]) and r["content"].startswith(jpeg.SIGNATURE))
    for end in range(0, len(whole) - 2, max(1, len(whole) // 60)):
        assert decode_picture(bytes(whole[:end])) is None and picture_info(bytes(whole[:end])) is None
    # Data that stop before the last blocks, although the end marker is there.
    assert decode_picture(bytes(whole[:len(whole) // 2]) + b"\xff\xd9") is None
