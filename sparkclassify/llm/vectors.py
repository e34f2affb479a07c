"""Nearest vectors by inner product, with randomly rotated one-bit codes.

Every vector is rotated at random and reduced to the signs of its components,
its length, and a correction: how much of its direction the signs keep.  From
these, inner products are estimated together with a bound of the error.  Only
candidates that may still belong to the nearest are scored on the original
vectors.  Queries meet all candidates in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkclassify.session import checkpoint_root
from sparkclassify.sources.tables import read_table

CANDIDATES_A_TILE, QUERIES_A_TILE, ROWS_A_STEP = 16_384, 1024, 2048
INDEX = "vec_id long, size int, norm double, kept double, code binary, vector binary"


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same for every vector of this size."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def index_vectors(vectors: DataFrame) -> DataFrame:
    """Codes and corrections of ``vec_id`` and ``embedding``.

    Null, empty and zero vectors, and those with null or non-finite components,
    are left out; so are rows without ``vec_id``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.asarray(batch["embedding"].value_lengths())
            values = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype("<f8")
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                turn = rotations.setdefault(int(size), rotation(int(size)))
                rows = np.flatnonzero(sizes == size)
                table = values[starts[rows][:, None] + np.arange(size)]
                norm = np.sqrt((table * table).sum(1))
                turned = (table / norm[:, None]) @ turn
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"].take(pa.array(rows)), "size": pa.array(np.full(len(rows), size, np.int32)),
                    "norm": pa.array(norm), "kept": pa.array(np.abs(turned).sum(1) / np.sqrt(size)),
                    "code": pa.array([c.tobytes() for c in np.packbits(turned > 0, axis=1)], pa.binary()),
                    "vector": pa.array([v.tobytes() for v in table], pa.binary())})

    values = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & (F.size(values) > 0) & F.exists(values, lambda x: x != 0)
              & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding")).mapInArrow(encode, INDEX)


def _nearest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search_tile(queries: pd.DataFrame, rows: pd.DataFrame, k: int, confidence: float) -> pd.DataFrame:
    """The ``k`` nearest rows of each query within a tile, never the query's own."""
    size = int(rows["size"].iloc[0])
    ids, query_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    table = np.frombuffer(b"".join(rows["vector"]), "<f8").reshape(-1, size)
    wanted = np.frombuffer(b"".join(queries["vector"]), "<f8").reshape(-1, size)
    norms, kept = rows["norm"].to_numpy(), rows["kept"].to_numpy()
    error = norms * np.sqrt(np.maximum(0, 1 / kept ** 2 - 1)) * confidence / np.sqrt(max(1, size - 1))
    # Queries are brought to length 1, which single precision always holds.
    lengths = queries["norm"].to_numpy()
    turned = (wanted / lengths[:, None] @ rotation(size)).astype(np.float32)
    best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in query_ids]
    for at in range(0, len(ids), ROWS_A_STEP):
        part = slice(at, at + ROWS_A_STEP)
        packed = np.frombuffer(b"".join(rows["code"].iloc[part]), np.uint8).reshape(-1, -(-size // 8))
        signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
        likely = lengths[:, None] * ((turned @ signs.T) * (norms[part] / kept[part] / np.sqrt(size)) + error[part])
        for i, query in enumerate(query_ids):
            scores, found = best[i]
            least = scores[-1] if len(scores) == k else -np.inf
            near = np.flatnonzero(likely[i] >= least - 1e-6 * abs(least)) + at if len(scores) == k \
                else np.arange(at, min(at + ROWS_A_STEP, len(ids)))
            near = near[ids[near] != query]
            scores = np.concatenate([scores, (table[near] * wanted[i]).sum(1)])
            found = np.concatenate([found, ids[near]])
            order = _nearest(scores, found, k)
            best[i] = scores[order], found[order]
    return pd.DataFrame({"query_id": np.repeat(query_ids, [len(s) for s, _ in best]),
                         "vec_id": np.concatenate([f for _, f in best]).astype(np.int64),
                         "score": np.concatenate([s for s, _ in best])})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, confidence: float = 4.0) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows of every query.

    ``is_query`` selects queries by ``vec_id``; candidates are all rows of the same
    size but the query's own id; repeated rows count once.  Equal scores rank by
    ``vec_id``.  ``confidence`` is the error bound in standard deviations.
    """
    checkpoint_root(vectors.sparkSession)
    index = index_vectors(vectors).checkpoint()
    rows = index.count()
    tiles = max(1, -(-rows // CANDIDATES_A_TILE))
    blocks = max(1, -(-index.where(is_query).count() // QUERIES_A_TILE))

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int, salt: int) -> DataFrame:
        # Both sides need keys of one type: equal numbers of different types are sent to different tasks.
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    candidates = dealt(index, "tile", tiles, "block", blocks, 1)
    queries = dealt(index.where(is_query), "block", blocks, "tile", tiles, 2).select(
        "vec_id", "size", "norm", "vector", "tile", "block")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        # All copies of a row are in the same tile.
        return search_tile(*(side.drop_duplicates(["vec_id", "vector"]) for side in (left, right)), k, confidence)

    keys = ("size", "tile", "block")
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_neighbours_of_sample(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
