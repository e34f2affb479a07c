"""Images leave a task while the next ones are still to be made, so memory does not grow with a task's rows."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T

from sparkclassify.operators import images as im


@pytest.mark.parametrize("side, most", [(8, im.OUT_ROWS), (1024, 3)])
def test_images_are_handed_on_in_small_batches(spark, side, most):
    made = []

    def enlarge(img):
        made.append(1)
        return np.zeros((side, side, 3), np.float32) + img[0, 0]

    schema = T.StructType().add("path", "string").add("height", "integer").add("width", "integer").add("pixels", T.ArrayType(T.FloatType()))
    table = SimpleNamespace(columns=schema.names, schema=schema, mapInArrow=lambda run, _: run)
    n = 100
    rows = pa.RecordBatch.from_pydict({
        "path": [str(i) for i in range(n)], "height": pa.array([1] * n, pa.int32()), "width": pa.array([1] * n, pa.int32()),
        "pixels": pa.array([[float(i)] * 3 for i in range(n)], pa.list_(pa.float32()))})
    batches = im.map_pixels(table, enlarge)(iter([rows]))
    first = next(batches)
    assert first.num_rows == len(made) <= most
    paths = first["path"].to_pylist() + [p for b in batches for p in b["path"].to_pylist()]
    assert paths == [str(i) for i in range(n)]
