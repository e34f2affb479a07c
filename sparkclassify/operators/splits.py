"""Reproducible stratified splits, stratified folds and epoch batches.

Rows are ordered within their class by a seeded hash of their id, so the
assignment depends only on the seed and the ids, never on partitioning.
Ranks come from :func:`rank_by_hash`, which cuts each class into hash
buckets so that even a class holding a third of all rows is spread over
many tasks; only per-(class, bucket) counts travel to a broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkclassify.session import checkpoint_root, shuffle_partitions


def seeded_hash(seed: int, purpose: str, key: Column) -> Column:
    """md5 of 'seed:purpose:key' as hex text; a uniform, portable sort key."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key.cast("string")))


def uniform_draw(seed: int, purpose: str, key: Column) -> Column:
    """A draw in [0, 1) from the first 8 hex digits of the seeded hash."""
    head = F.conv(F.substring(seeded_hash(seed, purpose, key), 1, 8), 16, 10).cast("double")
    return head / F.lit(float(2 ** 32))


def rank_by_hash(df: DataFrame, group_cols: list[str], hash_col: Column, id_col: str,
                 rank_col: str = "rank", bucket_digits: int = 3) -> DataFrame:
    """1-based position of each row within its group, ordered by (hash, id).

    The leading hex digits of the (uniform) hash cut every group into
    16**bucket_digits buckets whose order agrees with the row order.  A row's
    rank is the rows of earlier buckets of its group (a small count table,
    broadcast back) plus its row number inside its own bucket, so no task ever
    holds more than one bucket of one group, and the result does not depend
    on partitioning or on the order rows arrive in.
    """
    hashed = (df.withColumn("_h", hash_col)
              .withColumn("_b", F.conv(F.substring("_h", 1, bucket_digits), 16, 10).cast("int")))
    counts = hashed.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_b")
    # one row per (group, bucket): at most groups x 16**bucket_digits rows
    offsets = counts.withColumn("_offset", F.sum("_n").over(w) - F.col("_n")).drop("_n")
    local = Window.partitionBy(*group_cols, "_b").orderBy("_h", id_col)
    ranked = hashed.withColumn("_local", F.row_number().over(local))
    return (ranked.join(F.broadcast(offsets), [*group_cols, "_b"])
            .withColumn(rank_col, F.col("_local") + F.col("_offset"))
            .drop("_h", "_b", "_local", "_offset"))


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[str],
                rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """1-based position of each row within its group for any total order.

    The (narrow) input is checkpointed first, so range bounds, partition
    contents and hence positions are identical in every branch and after a
    lost executor.  Rows are range-partitioned on (group, order) and sorted;
    a row's position inside its partition is ``monotonically_increasing_id``
    minus the first id of its (group, partition), and earlier partitions'
    counts come from a small broadcast table.  The fixed partition count keeps
    adaptive execution from regrouping partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or shuffle_partitions(spark)
    keys = [F.col(c) for c in [*group_cols, *order_cols]]
    stable = df.checkpoint(eager=True)
    ranged = (stable.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.spark_partition_id())).checkpoint(eager=True)
    counts = ranged.groupBy(*group_cols, "_pid").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_pid")
    # one row per (group, partition): bounded by groups x partitions
    offsets = counts.withColumn("_offset", F.sum("_n").over(w) - F.col("_n")).drop("_n")
    joined = ranged.join(F.broadcast(offsets), [*group_cols, "_pid"])
    return (joined.withColumn(rank_col, F.col("_mid") - F.col("_first") + 1 + F.col("_offset"))
            .drop("_mid", "_pid", "_first", "_offset"))


def largest_remainder(counts: dict, total: int) -> dict:
    """Share ``total`` over classes in proportion to ``counts``.

    Each class gets floor(total * n_c / N); the leftover goes one each to the
    largest exact remainders, ties to the smaller label (code-point order).
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (total * k) // n for c, k in counts.items()}
    rem = {c: (total * k) % n for c, k in counts.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-rem[c], c.encode("utf-8")))
    for c in order[:left]:
        base[c] += 1
    return base


def split_quotas(counts: dict, temp_size: float = 0.2, val_ratio: float = 0.5) -> dict:
    """label -> (train, validation, test) row counts for the two-cut split."""
    n = sum(counts.values())
    small = [c for c, k in counts.items() if k < 2]
    if small:
        raise ValueError(f"classes with fewer than 2 rows cannot be split: {small}")
    temp = math.ceil(temp_size * n)
    train = largest_remainder(counts, n - temp)
    rest = {c: counts[c] - train[c] for c in counts}
    test_total = math.ceil((1 - val_ratio) * temp)
    val = largest_remainder(rest, temp - test_total)
    return {c: (train[c], val[c], rest[c] - val[c]) for c in counts}


def class_counts(df: DataFrame, label_col: str) -> dict:
    """label -> rows; one small aggregate (labels are a dictionary)."""
    return {r[0]: int(r[1]) for r in df.groupBy(label_col).count().collect()}


def _lookup(mapping: dict, key: Column, dtype: str = "bigint") -> Column:
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.element_at(F.create_map(*pairs), key).cast(dtype) if pairs else F.lit(None)


def stratified_split(df: DataFrame, id_col: str, label_col: str, seed: int = 45,
                     temp_size: float = 0.2, val_ratio: float = 0.5,
                     counts: dict | None = None) -> DataFrame:
    """Add ``split`` (train, validation, test) with per-class counts fixed by
    the largest-remainder quotas; rows chosen by a seeded hash of the id."""
    if counts is None:
        counts = class_counts(df, label_col)
    if any(k is None for k in counts):
        raise ValueError("null labels cannot be split")
    quotas = split_quotas(counts, temp_size, val_ratio)
    ranked = rank_by_hash(df, [label_col], seeded_hash(seed, "split", F.col(id_col)),
                          id_col, rank_col="_r")
    lab = F.col(label_col)
    tr = _lookup({c: q[0] for c, q in quotas.items()}, lab)
    va = _lookup({c: q[1] for c, q in quotas.items()}, lab)
    split = (F.when(F.col("_r") <= tr, "train").when(F.col("_r") <= tr + va, "validation")
             .otherwise("test"))
    return ranked.withColumn("split", split).drop("_r")


def stratified_folds(df: DataFrame, id_col: str, label_col: str, k: int = 5,
                     seed: int = 45, counts: dict | None = None) -> DataFrame:
    """Add ``fold``: class c's j-th row (seeded order) goes to (s_c + j) mod k,
    s_c being the rows of earlier classes, so folds differ by at most one row
    overall and within each class."""
    if counts is None:
        counts = class_counts(df, label_col)
    starts, s = {}, 0
    for c in sorted(counts, key=lambda x: x.encode("utf-8")):
        starts[c] = s
        s += counts[c]
    ranked = rank_by_hash(df, [label_col], seeded_hash(seed, "kfold", F.col(id_col)),
                          id_col, rank_col="_r")
    fold = F.pmod(_lookup(starts, F.col(label_col)) + F.col("_r") - 1, F.lit(k)).cast("int")
    return ranked.withColumn("fold", fold).drop("_r")
