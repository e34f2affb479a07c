"""Ranked word search: the best documents for each of many search items.

A document is a vector of impacts, one for each word of the items that it holds,
and its score for an item is the sum of the impacts of the item's words.  The
vectors are ordered by length and dealt into buckets.  By the Cauchy-Schwarz
inequality a bucket of short vectors can't hold a score above the tenth best known
so far and is skipped for that item.  Inside a bucket, the largest impact of each
word in the bucket tells which words a good document must hold at least one of;
only documents with such a word are looked at, and bounded again.  What remains
is scored exactly, in integers, so no result depends on the bounds.

Items are searched in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkclassify.session import checkpoint_root
from sparkclassify.sources.tables import read_table

#: Upper-case A to Z to lower case, all other ASCII but letters and digits to a space.  Bytes above ASCII stay.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
ROWS_A_BUCKET = 8_192
ITEM_BYTES = 8_000_000

VECTORS = "doc_id long, n long, words array<int>, counts array<long>"
FOUND = "item_id long, doc_id long, score long"


def terms(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a text in UTF-8: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(FOLD).split()


def _count_words(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Length of each document that has words, and how often it holds each word of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                found = terms(text.as_py())
                if found:
                    held = [(vocabulary[w], k) for w, k in Counter(found).items() if w in vocabulary]
                    rows.append((doc_id, len(found), [w for w, _ in held], [k for _, k in held]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), kind) for c, kind in zip(zip(*rows) if rows else [[]] * 4, (
                    pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())))],
                ["doc_id", "n", "words", "counts"])

    return documents.select("doc_id", "text").mapInArrow(run, VECTORS)


@dataclass(frozen=True)
class Ranking:
    """Word weights, and the numbers of documents and words that normalise a document's length."""

    weights: np.ndarray
    documents: int
    words: int

    def impacts(self, n: np.ndarray, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What each counted word adds to the score of its document of ``n`` words."""
        m = 10 + 90 * n * self.documents // max(1, self.words)
        return self.weights[words] * (1_000_000_000 * counts // (1000 * counts + 8 * m))


def word_weights(holders: np.ndarray, documents: int) -> np.ndarray:
    """floor(1000 ln((2 N + 2) / (2 df + 1))) for words that ``holders`` of N documents hold."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)


class _Bucket:
    """Impact vectors of similar length, with one list of documents for each word."""

    def __init__(self, batch: pa.RecordBatch, ranking: Ranking):
        self.doc_id = batch["doc_id"].to_numpy()
        sizes = np.diff(batch["words"].offsets.to_numpy())
        words, counts = batch["words"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
        row = np.repeat(np.arange(len(sizes)), sizes)
        impacts = ranking.impacts(np.repeat(batch["n"].to_numpy(), sizes), words, counts)
        self.squares = np.bincount(row, impacts.astype(float) ** 2, len(sizes))
        order = np.argsort(words, kind="stable")
        words, self.row, self.impact = words[order], row[order], impacts[order]
        self.word, self.start = np.unique(words, return_index=True)
        self.end = np.append(self.start[1:], len(words))
        self.most = np.maximum.reduceat(self.impact, self.start) if len(words) else np.zeros(0, np.int64)
        self.longest = math.sqrt(self.squares.max(initial=0))

    def search(self, item: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that score ``least`` or more for the words of an item, and maybe others."""
        slack = 1 + 1e-9
        if math.sqrt(len(item)) * self.longest * slack < least:
            return self.doc_id[:0], self.impact[:0]
        at = np.searchsorted(self.word, item)
        at = at[(at < len(self.word))]
        at = at[np.isin(self.word[at], item)]
        at = np.unique(at)
        at = at[np.argsort(-self.most[at], kind="stable")]
        # rest[i]: the most that words from i on can add; documents with none of the words before can't reach ``least``.
        rest = np.append(np.cumsum(self.most[at][::-1])[::-1], 0)
        needed = int(np.count_nonzero(rest >= max(1, least)))
        score, square = np.zeros(len(self.doc_id), np.int64), np.zeros(len(self.doc_id))
        for i in at[:needed]:
            part = slice(self.start[i], self.end[i])
            score[self.row[part]] += self.impact[part]
            square[self.row[part]] += self.impact[part].astype(float) ** 2
        open_ = len(at) - needed
        by_length = np.sqrt(np.maximum(0, self.squares - square) * open_) * slack
        rows = np.flatnonzero((score > 0) & (score + np.minimum(rest[needed], by_length) >= least))
        for i in at[needed:] if len(rows) else ():
            held = self.row[self.start[i]:self.end[i]]
            near = np.minimum(np.searchsorted(held, rows), len(held) - 1)
            score[rows] += np.where(held[near] == rows, self.impact[self.start[i] + near], 0)
        return self.doc_id[rows], score[rows]


def _best_in_buckets(vectors: DataFrame, ranking: Ranking, items: Sequence[tuple[int, np.ndarray]],
                     least: dict[int, int], k: int) -> DataFrame:
    """The k best documents of each task for each item; ``least`` holds scores that k documents are known to reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {number: [] for number in range(len(items))}
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_A_BUCKET):
                bucket = _Bucket(batch.slice(at, ROWS_A_BUCKET), ranking)
                for number, (_, words) in enumerate(items):
                    top = best[number]
                    bound = max(1, least.get(number, 1), top[0][0] if len(top) == k else 1)
                    ids, scores = bucket.search(words, bound)
                    if len(ids):
                        keep = np.lexsort([ids, -scores])[:k]
                        top = heapq.nlargest(k, [*top, *zip(scores[keep].tolist(), (-ids[keep]).tolist())])
                        best[number] = sorted(top)
        rows = [(items[number][0], -minus, score) for number, top in best.items() for score, minus in top]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)],
                                         ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(run, FOUND)


def _search_block(documents: DataFrame, items: Sequence[tuple[int, list[bytes]]], k: int) -> DataFrame:
    spark = documents.sparkSession
    vocabulary = {w: i for i, w in enumerate(sorted({w for _, words in items for w in words}))}
    numbered = [(item_id, np.unique([vocabulary[w] for w in words])) for item_id, words in items if words]
    vectors = _count_words(documents, vocabulary).checkpoint()
    total = vectors.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for r in vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holders[r["word"]] = r["count"]
    ranking = Ranking(word_weights(holders, total["documents"]), total["documents"], total["words"])

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                squares = _Bucket(batch, ranking).squares
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.sqrt(squares))], [*batch.schema.names, "length"])

    named = vectors.where("doc_id IS NOT NULL")
    measured = named.mapInArrow(lengths, VECTORS + ", length double").where("length > 0")
    # Copies have equal lengths; the id keeps a large group of them from filling one bucket.
    buckets = max(1, math.ceil(total["documents"] / ROWS_A_BUCKET))
    ordered = measured.repartitionByRange(buckets, F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length")) \
        .drop("length")
    # Scores that k documents of a small sample reach let the whole search skip most buckets from the start.
    share = max(1, total["documents"] // (4 * ROWS_A_BUCKET))
    drawn = named.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    known = _ranked(_best_in_buckets(drawn, ranking, _by_number(numbered), {}, k), k).where(F.col("rank") == k).collect()
    least = {r["item_id"]: r["score"] for r in known}
    found = _ranked(_best_in_buckets(ordered, ranking, _by_number(numbered), least, k), k)
    ids = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(numbered)], "number int, item_id long")
    return found.withColumnRenamed("item_id", "number").join(F.broadcast(ids), "number") \
        .select("item_id", "rank", "doc_id", "score")


def _by_number(items: Sequence[tuple[int, np.ndarray]]) -> list[tuple[int, np.ndarray]]:
    """The items under their positions, so that items which share an id, or have none, stay apart."""
    return [(number, words) for number, (_, words) in enumerate(items)]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Equal scores are ordered by ``doc_id``.
    Texts that are null, empty or without words are never found and find nothing.
    Every row counts as a document or an item of its own, also when it repeats
    another.  Documents without ``doc_id`` count for the word weights but aren't
    returned.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / ITEM_BYTES)
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        words = [(r["item_id"], terms((r["text"] or "").encode())) for r in rows]
        if any(w for _, w in words):
            result = result.unionByName(_search_block(documents, words, k))
    return result


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
