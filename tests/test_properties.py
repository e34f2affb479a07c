"""Laws and golden cases of the operators on small rows built here."""

import math
import struct
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkclassify.functions import png
from sparkclassify.functions.formatting import _percent_text
from sparkclassify.operators import features as fx
from sparkclassify.operators import images as im
from sparkclassify.operators.splits import split_quotas, stratified_folds, stratified_split
from sparkclassify.sources.class_names import parse_class_names


def make_png(img: np.ndarray, filt: int = 0) -> bytes:
    """Encode an 8-bit RGB image with one filter type on every row."""
    h, w, c = img.shape
    ctype = {1: 0, 3: 2, 4: 6}[c]
    raw = b""
    prev = np.zeros(w * c, np.int32)
    for y in range(h):
        line = img[y].reshape(-1).astype(np.int32)
        if filt == 0:
            out = line
        elif filt == 1:
            left = np.concatenate([np.zeros(c, np.int32), line[:-c]])
            out = line - left
        elif filt == 2:
            out = line - prev
        elif filt == 3:
            left = np.concatenate([np.zeros(c, np.int32), line[:-c]])
            out = line - (left + prev) // 2
        else:
            left = np.concatenate([np.zeros(c, np.int32), line[:-c]])
            ul = np.concatenate([np.zeros(c, np.int32), prev[:-c]])
            p = left + prev - ul
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - ul)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, ul))
            out = line - pred
        raw += bytes([filt]) + bytes((out % 256).astype(np.uint8))
        prev = line

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    return (png.SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


@pytest.mark.parametrize("filt", [0, 1, 2, 3, 4])
def test_png_round_trip_every_filter(filt):
    rng = np.random.default_rng(filt)
    img = rng.integers(0, 256, size=(7, 5, 3), dtype=np.uint8)
    h, w, ch, rgb = png.decode_rgb(make_png(img, filt))
    assert (h, w, ch) == (7, 5, 3)
    assert np.array_equal(rgb, img)


def test_png_grey_alpha_and_broken():
    grey = np.arange(12, dtype=np.uint8).reshape(3, 4, 1)
    _, _, ch, rgb = png.decode_rgb(make_png(grey))
    assert ch == 1 and np.array_equal(rgb[:, :, 0], grey[:, :, 0]) and np.array_equal(rgb[:, :, 2], grey[:, :, 0])
    rgba = np.full((2, 2, 4), 9, np.uint8)
    _, _, ch, rgb = png.decode_rgb(make_png(rgba))
    assert ch == 4 and rgb.shape == (2, 2, 3)
    data = make_png(np.zeros((4, 4, 3), np.uint8))
    assert png.decode_rgb(data[: len(data) // 2]) is None  # truncated on purpose
    assert png.decode_rgb(b"") is None
    assert png.decode_rgb(b"not an image") is None


def test_augmentation_identities():
    rng = np.random.default_rng(1)
    img = rng.uniform(0, 255, size=(6, 9, 3)).astype(np.float32)
    assert np.array_equal(im.flip_image(im.flip_image(img, True), True), img)
    assert np.allclose(im.rotate_image(img, 0.0), img)
    assert np.allclose(im.zoom_image(img, 0.0), img)
    assert np.allclose(im.contrast_image(img, 1.0), img)
    const = np.full((4, 4, 3), 77.0, np.float32)
    assert np.allclose(im.contrast_image(const, 1.1), const)
    assert np.allclose(im.resize_bilinear(img, 6, 9), img)
    assert im.resize_bilinear(img, 224, 224).shape == (224, 224, 3)


def test_percent_text_rounds_exact_values():
    import pandas as pd
    out = _percent_text(pd.Series([0.0547, 1.0, 0.0, 0.00049]))
    assert list(out) == ["5.5%", "100.0%", "0.0%", "0.0%"]


def test_split_quotas_and_determinism(spark):
    rows = [(i, "A" if i % 3 else ("B" if i % 2 else "C")) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "ID bigint, label string")
    counts = {}
    for _, lab in rows:
        counts[lab] = counts.get(lab, 0) + 1
    quotas = split_quotas(counts)
    out1 = {r["ID"]: r["split"] for r in stratified_split(df, "ID", "label", seed=45).collect()}
    out2 = {r["ID"]: r["split"] for r in
            stratified_split(df.repartition(7), "ID", "label", seed=45).collect()}
    assert out1 == out2
    for lab, (tr, va, te) in quotas.items():
        got = [out1[i] for i, l in rows if l == lab]
        assert (got.count("train"), got.count("validation"), got.count("test")) == (tr, va, te)
    assert sum(q[0] for q in quotas.values()) == 300 - math.ceil(0.2 * 300)


def test_split_rejects_tiny_class():
    with pytest.raises(ValueError):
        split_quotas({"A": 10, "B": 1})


def test_folds_are_balanced(spark):
    rows = [(i, "A" if i % 4 else "B") for i in range(1, 103)]
    df = spark.createDataFrame(rows, "ID bigint, label string")
    folds = stratified_folds(df, "ID", "label", k=5, seed=45).collect()
    sizes = np.bincount([r["fold"] for r in folds], minlength=5)
    assert sizes.max() - sizes.min() <= 1
    for lab in ("A", "B"):
        s = np.bincount([r["fold"] for r in folds if r["label"] == lab], minlength=5)
        assert s.max() - s.min() <= 1


def test_feature_golden_case(spark):
    rows = [  # made-up customers for the test
        (1, "Male", "10", "2", "Low", "Artist", "Z", None),
        (2, " FEMALE ", "20", "2", " HIGH", "Teacher", "A", None),
        (3, None, "30", "2", "average", None, "A", None),
        (4, "other", "100", "2", None, "Artist", "Z", None),
        (5, None, "abc", None, "huge", "Teacher", "A", None),
    ]
    df = spark.createDataFrame(rows, "ID bigint, Gender string, Age string, Family_Size string, "
                                     "Spending_Score string, Profession string, Var_1 string, "
                                     "Work_Experience string").repartition(3)
    spec = fx.FeatureSpec(booleans={"Gender": {"male": 1, "female": 0}})
    state = fx.fit_feature_state(df, spec)
    assert state.modes == {"Gender": 0}
    med, mean, std = state.stats["Age"]
    assert (med, mean) == (25.0, 37.0) and math.isclose(std, math.sqrt(1036))
    assert state.stats["Family_Size"] == (2.0, 2.0, 1.0)
    assert state.stats["Work_Experience"] == (0.0, 0.0, 1.0)
    assert state.levels == {"Profession": ["Artist", "Missing", "Teacher"], "Var_1": ["A", "Z", "Missing"]}
    out = {r["ID"]: r["features"] for r in fx.transform_features(df, state, ["ID"], spec).collect()}
    names = fx.feature_names(state, spec)
    assert [out[i][names.index("Gender")] for i in range(1, 6)] == [1, 0, 0, 0, 0]
    assert [out[i][names.index("Spending_Score_ordinal")] for i in range(1, 6)] == [0, 2, 1, -1, -1]
    assert math.isclose(out[5][names.index("Age_z")], -0.372822, abs_tol=1e-6)
    scoring = spark.createDataFrame([(9, "artist", "inf")], "ID bigint, Profession string, Age string") \
        .select("ID", "Profession", "Age", F.lit(None).cast("string").alias("Gender"),
                F.lit("A").alias("Var_1"), F.lit(None).cast("string").alias("Family_Size"),
                F.lit(None).cast("string").alias("Work_Experience"),
                F.lit(None).cast("string").alias("Spending_Score"))
    v = fx.transform_features(scoring, state, ["ID"], spec).first()["features"]
    assert [v[names.index(f"Profession_{x}")] for x in ("Artist", "Missing", "Teacher")] == [0, 0, 0]
    assert v[names.index("Age_z")] == 0.0


def test_class_names_object_and_broken(spark):
    files = spark.createDataFrame([
        ("x/list.json", '["b", "a"]'),
        ("x/obj.json", '{"10": "k", "2": "c", "1": "b"}'),
        ("x/broken.json", '["a",'),  # deliberately broken JSON
    ], "path string, content string")
    got = {(r["path"], r["class_index"]): r["class_name"] for r in parse_class_names(files).collect()}
    assert got == {("x/list.json", 0): "b", ("x/list.json", 1): "a",
                   ("x/obj.json", 0): "b", ("x/obj.json", 1): "c", ("x/obj.json", 2): "k"}


def _grown(bins, g, h, params, depth):
    """Leaf value of every row of one tree, grown node by node."""
    def score(rows):
        soft = np.sign(g[rows].sum()) * max(abs(g[rows].sum()) - params.reg_alpha, 0)
        return soft ** 2 / (h[rows].sum() + params.reg_lambda), -params.learning_rate * soft / (h[rows].sum() + params.reg_lambda)

    out = np.zeros(len(g))

    def grow(rows, left_levels):
        best = None
        for f in range(bins.shape[1]) if left_levels else ():
            for b in range(bins[:, f].max()):
                low, high = rows[bins[rows, f] <= b], rows[bins[rows, f] > b]
                if min(h[low].sum(), h[high].sum()) >= params.min_child_weight:
                    gain = score(low)[0] + score(high)[0] - score(rows)[0]
                    if gain > 1e-12 and (best is None or gain > best[0] + 1e-12):
                        best = gain, low, high
        if best is None:
            out[rows] = score(rows)[1]
        else:
            grow(best[1], left_levels - 1), grow(best[2], left_levels - 1)

    grow(np.arange(len(g)), depth)
    return out
