"""Mixing sources to target weights, with better documents drawn first.

Every source gets a budget of words.  Whole epochs of the source come first;
the rest of the budget is a weighted sample without replacement: each document
draws an exponential key divided by its quality weight, and documents are taken
in key order until the budget is full.  No source is sorted as a whole: sums
over key ranges find the range where the budget ends, and only its rows are
ordered.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkclassify.session import checkpoint_root
from sparkclassify.sources.tables import read_table

WORDS = r"[^\x20\x09-\x0D]+"
#: How likely labelled documents are drawn, against 1 for those without a label.
QUALITY_WEIGHTS = {0: 0.5, 1: 2.0}
ROWS_A_RANGE = 50_000

PLAN_SCHEMA = ("source string, source_size long, target double, epochs int, "
               "last_range long, last_key double")


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def share_budget(sizes: Sequence[int], weights: Sequence[float], budget: float,
                 most_epochs: float = 3.0) -> list[float]:
    """Targets in proportion to ``weights``, none above ``most_epochs`` times its size.

    What a capped source can't take is shared among the others by weight, again
    and again until no target is above its cap.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i, n in enumerate(sizes) if n > 0]
    while open_:
        total = sum(weights[i] for i in open_)
        capped = [i for i in open_ if budget * weights[i] / total >= most_epochs * sizes[i]]
        if not capped:
            for i in open_:
                targets[i] = budget * weights[i] / total
            break
        for i in capped:
            targets[i] = most_epochs * sizes[i]
            budget -= targets[i]
        open_ = [i for i in open_ if i not in set(capped)]
    return targets


def sampling_key(doc_id: Column, quality: Column, seed: int) -> Column:
    """An exponential draw divided by the quality weight; the same on every run."""
    uniform = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(uniform) / quality


def plan_mixture(keyed: DataFrame, weight: Callable[[int], float], share: float = 1.0,
                 most_epochs: float = 3.0) -> DataFrame:
    """One row per source: its target, whole epochs, and the key up to which documents are added.

    ``keyed`` has ``source``, ``size`` and ``key``.  ``weight`` gives the weight
    of the n-th source by code point, null last.  Sources are few enough to list
    on the driver; their documents never reach it.
    """
    spark = keyed.sparkSession
    sources = sorted(keyed.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect(),
                     key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    targets = share_budget(sizes, [weight(i) for i in range(len(sources))], share * sum(sizes), most_epochs)
    epochs = [math.floor(t / n) if n else 0 for t, n in zip(targets, sizes)]
    plan = [(r["source"], n, t, e, t - e * n) for r, n, t, e in zip(sources, sizes, targets, epochs)]
    rest = F.broadcast(spark.createDataFrame(
        plan, "source string, source_size long, target double, epochs int, rest double"))

    ranges = max(64, math.ceil(sum(r["n"] for r in sources) / ROWS_A_RANGE))
    ranged = keyed.select("source", "size", "key", key_range(F.col("key"), ranges).alias("range"))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    ends = (sums.withColumn("before", before).alias("s")
            .join(rest.alias("r"), F.expr("s.source <=> r.source AND s.before < r.rest AND r.rest <= s.before + s.words"))
            .select("s.source", "s.range", "s.before", "r.rest"))
    inside = ranged.alias("d").join(
        F.broadcast(ends).alias("e"), F.expr("d.source <=> e.source AND d.range = e.range")) \
        .select("d.source", "d.range", "d.size", "d.key", "e.before", "e.rest")
    ordered = Window.partitionBy("source").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("before") + F.coalesce(F.sum("size").over(ordered), F.lit(0)) + F.col("size") / 2
    last = {r["source"]: r for r in inside.withColumn("middle", middle).groupBy("source").agg(
        F.max("range").alias("range"),
        F.max(F.when(F.col("middle") <= F.col("rest"), F.col("key"))).alias("key")).collect()}
    rows = [(s, n, t, e, last[s]["range"] if s in last else -1,
             last[s]["key"] if s in last and last[s]["key"] is not None else -1.0) for s, n, t, e, _ in plan]
    return spark.createDataFrame(rows, PLAN_SCHEMA).withColumn("ranges", F.lit(ranges))


def key_range(key: Column, ranges: int | Column) -> Column:
    """Which of ``ranges`` consecutive parts of the key axis a key falls into."""
    return F.floor((1 - F.exp(-key)) * ranges)


def copies(key: Column) -> Column:
    """How often a document is taken, from its key and the columns of its source's plan."""
    part = key_range(key, F.col("ranges"))
    added = (part < F.col("last_range")) | ((part == F.col("last_range")) & (key <= F.col("last_key")))
    return F.col("epochs") + added.cast("int")


def keyed_documents(documents: DataFrame, labels: DataFrame | None, seed: int) -> DataFrame:
    """``doc_id``, ``source``, word count and sampling key of each document, stored once.

    The text is read a single time; later passes use the stored small rows.  A
    document without label, or without id, has the weight 1.
    """
    checkpoint_root(documents.sparkSession)
    sized = documents.select("doc_id", "source", word_count("text").alias("size"))
    quality: Column = F.lit(1.0)
    if labels is not None:
        sized = sized.join(labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
            F.max("quality").alias("quality")), "doc_id", "left")
        for label, weight in QUALITY_WEIGHTS.items():
            quality = F.when(F.col("quality") == label, weight).otherwise(quality)
    return sized.select("doc_id", "source", "size",
                        sampling_key(F.col("doc_id"), quality, seed).alias("key")).checkpoint()


def mix_documents(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Each document with the number of times the mixture holds it, 0 included."""
    return (keyed.alias("d").join(F.broadcast(plan).alias("p"), F.expr("d.source <=> p.source"))
            .select("d.doc_id", "d.size", "p.source_size", "p.target", "d.source",
                    copies(F.col("key")).alias("copies")))


def cycle_weights(*weights: float) -> Callable[[int], float]:
    return lambda i: weights[i % len(weights)]


def mixture_report(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mixture as large as the corpus takes of every document.

    The sources, in order, weigh 5, 2 and 1 in turn.
    """
    keyed = keyed_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"), seed=7)
    mixed = mix_documents(keyed, plan_mixture(keyed, cycle_weights(5, 2, 1)))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source")
