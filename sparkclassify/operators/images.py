"""Image columns: decoding, resizing, scaling, augmentation and pooling.

Pixel arrays are row-major (y, x, channel) RGB floats.  Work that needs
whole images (decoding, resampling, geometric augmentation) runs as NumPy
inside ``mapInArrow`` over flat Arrow arrays, emitting small record batches
so a 224 x 224 x 3 batch never grows large; scaling and pooling stay
JVM-side as higher-order array functions.  Random draws are columns of a
seeded hash of (seed, epoch, path), so they are reproducible and do not
depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkclassify.functions import jpeg, png
from sparkclassify.operators.splits import uniform_draw

# An emitted Arrow batch of pixel arrays ends at either of these.
OUT_ROWS = 64
OUT_BYTES = 32 << 20

INFO_TYPE = T.StructType([T.StructField("height", T.IntegerType()),
                          T.StructField("width", T.IntegerType()),
                          T.StructField("channels", T.IntegerType())])


def picture_info(data: bytes | None):
    """(height, width, stored channels) of PNG or JPEG bytes, else None.  The bytes decide, not a file name."""
    return (jpeg.jpeg_info if data and data.startswith(jpeg.SIGNATURE) else png.png_info)(data)


def decode_picture(data: bytes | None):
    """(height, width, stored channels, HxWx3 uint8 RGB) of PNG or JPEG bytes, else None."""
    return (jpeg.decode_rgb if data and data.startswith(jpeg.SIGNATURE) else png.decode_rgb)(data)


@F.pandas_udf(INFO_TYPE)
def _info_udf(content: pd.Series) -> pd.DataFrame:
    rows = [picture_info(bytes(b)) if b is not None else None for b in content]
    return pd.DataFrame({
        "height": pd.array([r[0] if r else None for r in rows], dtype="Int32"),
        "width": pd.array([r[1] if r else None for r in rows], dtype="Int32"),
        "channels": pd.array([r[2] if r else None for r in rows], dtype="Int32")})


def image_info(content: Column) -> Column:
    """(height, width, channels) of decodable image bytes; null fields otherwise."""
    return _info_udf(content)


# ---------------------------------------------------------------- Arrow plumbing

def _pixel_rows(batch: pa.RecordBatch, col: str = "pixels"):
    arr = batch.column(batch.schema.get_field_index(col))
    offsets = np.asarray(arr.offsets)
    flat = np.asarray(arr.values.to_numpy(zero_copy_only=False), dtype=np.float32)
    for i in range(batch.num_rows):
        yield flat[offsets[i]:offsets[i + 1]]


def _list_column(chunks: list[np.ndarray]) -> pa.Array:
    sizes = np.array([0] + [len(c) for c in chunks], dtype=np.int32)
    offsets = pa.array(np.cumsum(sizes, dtype=np.int32))
    flat = np.concatenate(chunks).astype(np.float32) if chunks else np.zeros(0, np.float32)
    return pa.ListArray.from_arrays(offsets, pa.array(flat, type=pa.float32()))


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches; each is handed on before the next one's images are made."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = ([row[f.name] for row in held] for f in schema)
        return pa.RecordBatch.from_arrays(
            [_list_column(c) if pa.types.is_list(f.type) else pa.array(c, type=f.type) for f, c in zip(schema, columns)],
            schema=schema)

    for row in rows:
        held.append(row)
        size += row["pixels"].nbytes
        if len(held) == OUT_ROWS or size >= OUT_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _spark_schema(df: DataFrame, keep: list[str], extra: list[tuple[str, str]]) -> str:
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keep]
    return ", ".join(fields + [f"`{n}` {t}" for n, t in extra])


# ---------------------------------------------------------------- decoding

def decode_images(df: DataFrame, content: str = "content", keep: list[str] | None = None) -> DataFrame:
    """Decode image bytes to RGB pixels (0..255 floats) with their size.

    Undecodable bytes give no row.  ``keep`` columns are carried along.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != content]
    schema = _spark_schema(df, keep, [("height", "int"), ("width", "int"),
                                      ("pixels", "array<float>")])
    arrow_schema = _arrow(schema)

    def decoded(batches):
        for b in batches:
            kept = {k: b[k].to_pylist() for k in keep}
            for i, raw in enumerate(b[content]):
                got = decode_picture(raw.as_py()) if raw.is_valid else None
                if got is None:
                    continue
                h, w, _, rgb = got
                yield {**{k: kept[k][i] for k in keep}, "height": h, "width": w,
                       "pixels": rgb.reshape(-1).astype(np.float32)}

    def run(batches):
        return _in_batches(decoded(batches), arrow_schema)

    return df.select(*keep, content).mapInArrow(run, schema)


def _arrow(ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(T._parse_datatype_string(ddl))


def map_pixels(df: DataFrame, fn, params: list[str] = (), out_size: tuple[int, int] | None = None,
               extra: list[tuple[str, str]] = ()) -> DataFrame:
    """Apply ``fn(image HxWx3, height, width, **params) -> image`` to each row.

    Other columns pass through; height and width follow the output image.
    """
    keep = [c for c in df.columns if c not in ("pixels", "height", "width")]
    schema = _spark_schema(df, keep, [("height", "int"), ("width", "int"),
                                      ("pixels", "array<float>"), *extra])
    arrow_schema = _arrow(schema)

    def mapped(batches):
        for b in batches:
            data = {k: b.column(b.schema.get_field_index(k)).to_pylist()
                    for k in [*keep, "height", "width"]}
            for i, flat in enumerate(_pixel_rows(b)):
                img = flat.reshape(data["height"][i], data["width"][i], 3)
                res = fn(img, **{p: data[p][i] for p in params})
                yield {**{k: data[k][i] for k in keep}, "height": res.shape[0], "width": res.shape[1],
                       "pixels": res.reshape(-1).astype(np.float32)}

    def run(batches):
        return _in_batches(mapped(batches), arrow_schema)

    return df.mapInArrow(run, schema)


# ---------------------------------------------------------------- resampling

def _axis_weights(n_in: int, n_out: int):
    pos = (np.arange(n_out) + 0.5) * n_in / n_out - 0.5
    pos = np.clip(pos, 0, n_in - 1)
    lo = np.floor(pos).astype(int)
    hi = np.minimum(lo + 1, n_in - 1)
    return lo, hi, (pos - lo).astype(np.float64)


def resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Half-pixel-centre bilinear stretch, no antialiasing, edges clamped."""
    h, w, _ = img.shape
    if (h, w) == (out_h, out_w):
        return img.copy()
    y0, y1, fy = _axis_weights(h, out_h)
    x0, x1, fx = _axis_weights(w, out_w)
    # Each row that is used is stretched once, however many output rows lie beside it.
    used, place = np.unique(np.concatenate([y0, y1]), return_inverse=True)
    src = img[used].astype(np.float64)
    wide = src[:, x0] * (1 - fx)[None, :, None] + src[:, x1] * fx[None, :, None]
    top, bot = wide[place[:out_h]], wide[place[out_h:]]
    return (top * (1 - fy)[:, None, None] + bot * fy[:, None, None]).astype(np.float32)


def _cubic(t: np.ndarray, a: float = -0.5) -> np.ndarray:
    t = np.abs(t)
    return np.where(t <= 1, (a + 2) * t ** 3 - (a + 3) * t ** 2 + 1,
                    np.where(t < 2, a * t ** 3 - 5 * a * t ** 2 + 8 * a * t - 4 * a, 0.0))


def _bicubic_matrix(n_in: int, n_out: int) -> np.ndarray:
    scale = n_in / n_out
    support = 2.0 * max(scale, 1.0)
    m = np.zeros((n_out, n_in))
    for i in range(n_out):
        centre = (i + 0.5) * scale
        lo, hi = int(math.floor(centre - support)), int(math.ceil(centre + support))
        js = np.arange(max(lo, 0), min(hi, n_in))
        wts = _cubic((js + 0.5 - centre) / max(scale, 1.0))
        if wts.sum() != 0:
            m[i, js] = wts / wts.sum()
    return m


def resize_bicubic(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Separable bicubic (a = -0.5) with antialiasing when shrinking."""
    my, mx = _bicubic_matrix(img.shape[0], out_h), _bicubic_matrix(img.shape[1], out_w)
    out = np.einsum("ij,jkc->ikc", my, img.astype(np.float64))
    out = np.einsum("lk,ikc->ilc", mx, out)
    return np.clip(out, 0, 255).astype(np.float32)


def resize_image(img: np.ndarray, size: tuple[int, int] = (224, 224), method: str = "bilinear") -> np.ndarray:
    return {"bilinear": resize_bilinear, "bicubic": resize_bicubic}[method](img, size[0], size[1])


def resize_images(df: DataFrame, size: tuple[int, int] = (224, 224),
                  method: str = "bilinear") -> DataFrame:
    """Stretch every image to ``size`` (aspect not kept)."""
    return map_pixels(df, lambda img: resize_image(img, size, method))


def preprocess_image(img: np.ndarray, size: tuple[int, int] = (224, 224), method: str = "bilinear") -> np.ndarray:
    """A model's input: the image stretched to ``size``, 0..255 scaled to 0..1."""
    return (resize_image(img, size, method) / np.float64(255)).astype(np.float32)


def preprocess_images(df: DataFrame, size: tuple[int, int] = (224, 224), method: str = "bilinear") -> DataFrame:
    """``preprocess_image`` of every image, in one pass."""
    return map_pixels(df, lambda img: preprocess_image(img, size, method))


def scale_pixels(df: DataFrame, factor: float = 1 / 255) -> DataFrame:
    """Multiply every pixel value (JVM-side)."""
    return df.withColumn("pixels", F.transform("pixels", lambda x: (x * F.lit(factor)).cast("float")))


def normalize_pixels(df: DataFrame) -> DataFrame:
    """0..255 to 0..1."""
    return df.withColumn("pixels", F.transform("pixels", lambda x: (x / F.lit(255.0)).cast("float")))


def average_pool(pixels: Column, channels: int = 3) -> Column:
    """Mean of each channel over height and width (JVM-side)."""
    n = F.size(pixels) / F.lit(channels)
    return F.array(*[
        F.aggregate(F.filter(pixels, lambda x, i: i % channels == c), F.lit(0.0),
                    lambda acc, x: acc + x.cast("double")) / n
        for c in range(channels)])


# ---------------------------------------------------------------- augmentation

def _reflect(coord: np.ndarray, n: int) -> np.ndarray:
    """Reflect coordinates about the outer pixel edge (d c b a | a b c d | d c b a)."""
    if n <= 1:
        return np.zeros_like(coord)
    period = 2 * n
    c = np.mod(coord + 0.5, period) - 0.5
    c = np.where(c > n - 0.5, period - 1 - c, c)
    return np.clip(c, 0, n - 1)


def _sample(img: np.ndarray, ys: np.ndarray, xs: np.ndarray) -> np.ndarray:
    h, w, _ = img.shape
    ys, xs = _reflect(ys, h), _reflect(xs, w)
    y0 = np.floor(ys).astype(int)
    x0 = np.floor(xs).astype(int)
    y1, x1 = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1)
    fy, fx = (ys - y0)[..., None], (xs - x0)[..., None]
    src = img.astype(np.float64)
    top = src[y0, x0] * (1 - fx) + src[y0, x1] * fx
    bot = src[y1, x0] * (1 - fx) + src[y1, x1] * fx
    return (top * (1 - fy) + bot * fy).astype(np.float32)


def flip_image(img: np.ndarray, flipped: bool) -> np.ndarray:
    return img[:, ::-1, :].copy() if flipped else img


def rotate_image(img: np.ndarray, angle: float) -> np.ndarray:
    """Rotate by ``angle`` turns (counter-clockwise), bilinear, reflected edges."""
    if angle == 0:
        return img
    h, w, _ = img.shape
    cy, cx = (h - 1) / 2, (w - 1) / 2
    t = 2 * math.pi * angle
    y, x = np.mgrid[0:h, 0:w].astype(np.float64)
    dy, dx = y - cy, x - cx
    xs = cx + math.cos(t) * dx - math.sin(t) * dy
    ys = cy + math.sin(t) * dx + math.cos(t) * dy
    return _sample(img, ys, xs)


def zoom_image(img: np.ndarray, factor: float) -> np.ndarray:
    """Sample at centre + (1 + factor)(p - centre): positive zooms out."""
    if factor == 0:
        return img
    h, w, _ = img.shape
    cy, cx = (h - 1) / 2, (w - 1) / 2
    y, x = np.mgrid[0:h, 0:w].astype(np.float64)
    return _sample(img, cy + (1 + factor) * (y - cy), cx + (1 + factor) * (x - cx))


def contrast_image(img: np.ndarray, factor: float) -> np.ndarray:
    """(x - channel mean) * factor + channel mean, clipped to [0, 255]."""
    if factor == 1:
        return img
    m = img.astype(np.float64).mean(axis=(0, 1), keepdims=True)
    return np.clip((img - m) * factor + m, 0, 255).astype(np.float32)


def draws(seed: int, epoch: int, key: Column) -> dict:
    """The four augmentation draws of an image for one epoch."""
    return {
        "flipped": uniform_draw(seed, f"flip:{epoch}", key) < 0.5,
        "angle": (uniform_draw(seed, f"rotation:{epoch}", key) * 2 - 1) * 0.05,
        "zoom": (uniform_draw(seed, f"zoom:{epoch}", key) * 2 - 1) * 0.1,
        "contrast": 0.9 + uniform_draw(seed, f"contrast:{epoch}", key) * 0.2,
    }


def _augment(img, flipped, angle, zoom, contrast):
    if flipped is None:
        return img
    return contrast_image(zoom_image(rotate_image(flip_image(img, flipped), angle), zoom), contrast)


def augment_images(df: DataFrame, seed: int = 42, epoch: int = 0, key: str = "path",
                   split_col: str = "split", train_value: str = "train") -> DataFrame:
    """Flip, rotation, zoom and contrast in that order on training rows, with
    fresh draws per epoch; other rows pass through with null draws."""
    d = draws(seed, epoch, F.col(key))
    is_train = F.col(split_col) == train_value
    out = df
    for name, expr in d.items():
        out = out.withColumn(name, F.when(is_train, expr))
    return map_pixels(out, _augment, params=["flipped", "angle", "zoom", "contrast"])
