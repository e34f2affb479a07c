"""Benchmark passages in training documents, found by spaced seeds.

A seed is the hash of some of the words in a short window, at the positions a
fixed mask keeps; the words it skips may differ.  Seeds of documents are joined
with those of the benchmark.  Around each hit, document and item are aligned,
and the words on both sides are compared.  The best passage around the hit
counts as leaked when most of its words agree.  Everything is built-in column
functions, and texts are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.session import checkpoint_root
from sparkclassify.sources.tables import read_table

WORD = r"[\p{L}\p{N}]+"
#: Word offsets that each seed looks at.
MASKS = ((0, 1, 2, 5, 6), (0, 2, 3, 4, 7))
PASSAGE_WORDS, LEAST_SHARE = 25, 0.8
#: Seeds sent to every executor at once; a larger benchmark takes several passes over the documents.
MOST_SENT_SEEDS = 500_000
MOST_PARTITIONS = 1 << 20
#: Compared words that one number holds, a bit each.
BITS = 60


def words_of(text: Column | str) -> Column:
    """Lower-case words of letters and digits; empty for null."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _seeded(table: DataFrame) -> DataFrame:
    """The rows of ``table``, which has ``text``, once for each seed, with its place ``at``.

    ``text`` becomes ``words``, a hash for each word: all later work compares
    numbers.  Windows that leave the text have no seed.
    """
    columns = [c for c in table.columns if c != "text"]
    # Merging no partitions, coalesce() keeps the optimizer from splitting the text again at every place.
    words = (table.select(*columns, F.transform(words_of("text"), lambda w: F.xxhash64(w)).alias("words"))
             .coalesce(MOST_PARTITIONS))
    placed = words.select("*", F.posexplode("words").alias("at", "word"))

    def seed(number: int, mask: tuple[int, ...]) -> Column:
        picked = [F.get("words", F.col("at") + offset) for offset in mask]
        return F.when(F.col("at") + mask[-1] < F.size("words"), F.xxhash64(F.lit(number), *picked))

    seeds = F.explode(F.array(*(seed(number, mask) for number, mask in enumerate(MASKS))))
    return placed.select(*columns, "words", "at", seeds.alias("seed")).where("seed IS NOT NULL")


def leaked_passages(documents: DataFrame, benchmark: DataFrame, passage_words: int = PASSAGE_WORDS,
                    least_share: float = LEAST_SHARE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``matched``, the largest share of agreeing words, for every leak.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  A leak is a passage of ``passage_words`` words, or a whole item that
    is shorter, of which at least ``least_share`` stand at the same places in the
    document; case and punctuation don't count.  Items with fewer than seven words,
    which no seed fits, are no evidence and never match.  Whole items from seven
    words on are always found unchanged; with a fifth of the words replaced, some
    places leave no seed whole: 71 % of them in items of 7 words, 20 % of 10, at
    most 9 % from 11 on, 2 % from 13 on and none in passages of 25.  Rows that repeat an
    id are judged together.  Null and empty texts match nothing, an empty table on
    either side gives no rows, and other columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    reach = 2 * passage_words - 1
    first = F.greatest(F.lit(0), F.col("at") - passage_words + 1)
    seeds = (_seeded(benchmark.select("item_id", F.col("text").alias("text")))
             .select("item_id", "seed", F.slice("words", first + 1, F.lit(reach)).alias("around"),
                     (F.col("at") - first).alias("lead"),
                     F.least(F.lit(passage_words), F.size("words")).alias("length")).checkpoint())
    passes = max(1, math.ceil(seeds.count() / MOST_SENT_SEEDS))
    texts = _seeded(documents.select("doc_id", F.col("text").alias("text")))

    def agreeing(start: int) -> Column:
        """Which of the compared words from ``start`` on agree, as bits."""
        return sum((F.when(F.get("around", F.lit(i)) == F.get("beside", F.lit(i)),
                           F.lit(1 << (i - start))).otherwise(F.lit(0)).cast("long")
                    for i in range(start, min(start + BITS, reach))), F.lit(0).cast("long"))

    starts = range(0, reach, BITS)

    def matches(window: int) -> Column:
        """How many words agree among those whose bits are set in ``window``."""
        return sum((F.bit_count(F.col(f"agree_{a}").bitwiseAND(F.lit(window >> a & (1 << BITS) - 1).cast("long")))
                    for a in starts), F.lit(0))

    passage = (1 << passage_words) - 1
    found = None
    for part in range(passes):
        sent = F.broadcast(seeds.where(F.pmod("seed", F.lit(passes)) == part))
        # Where the document starts amid the words around the seed, both sides begin with its first word.
        cut = F.greatest(F.lit(0), F.col("lead") - F.col("at"))
        hits = (texts.join(sent, "seed")
                .select("doc_id", "item_id", "length", F.slice("around", cut + 1, F.lit(reach)).alias("around"),
                        F.slice("words", F.col("at") - F.col("lead") + cut + 1, F.lit(reach)).alias("beside")))
        found = hits if found is None else found.unionByName(hits)
    best = F.array_max(F.array(*(matches(passage << i) for i in range(passage_words))))
    # The comparison is long code, which the JVM would not compile together with the join that every word passes:
    # coalesce(), merging nothing, keeps them apart.  A filter here would move below it.
    compared = found.coalesce(MOST_PARTITIONS).select(
        "doc_id", "item_id", "length", *(agreeing(a).alias(f"agree_{a}") for a in starts))
    return (compared.groupBy("doc_id", "item_id").agg(F.max(best / F.col("length")).alias("matched"))
            .where(F.col("matched") >= least_share))


def leak_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item it leaks."""
    return leaked_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
