"""Spelling variants: words one edit apart, and the frequent form behind each rare one.

Two words one edit apart agree before the edit and behind it, so they share their
first half or their second half.  Words are therefore grouped by halves; a group
that is still large is halved again inside the part that may differ, until every
group is small.  Alphabets are finite, so that always ends.

A group's words are scanned in sorted order.  The edit matrix of a word against all
others is kept as a band of three cells a row, and a word reuses the rows of the
prefix that it shares with the word before.  Words that are more than one edit
away from a prefix are passed over for the whole range that starts with it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.session import checkpoint_root
from sparkclassify.sources.tables import read_table

SHORTEST = 6
#: Runs of letters that are long enough to give a word.
RUN = re.compile("[A-Za-zÀ-ÿ]{%d,}" % SHORTEST)
LOWER = {c: c + 32 for c in range(65, 91)}
DELETES_ONE_IN = 199
ROWS_AT_ONCE = 400_000
GROUP_ROWS = 2_000
FAR = 9  # more than any distance that matters


def document_words(doc_id: int | None, text: str | None) -> Counter:
    """Words of a text with their counts; one in ``DELETES_ONE_IN`` distinct words loses a letter.

    Only A to Z are lower-cased.  Which words are changed, and where, follows
    from the checksum of the document's id and the word.
    """
    words: Counter = Counter()
    start = zlib.crc32(f"{doc_id}:".encode())
    for run, times in Counter(RUN.findall((text or "").translate(LOWER))).items():
        drawn = zlib.crc32(run.encode(), start)
        if drawn % DELETES_ONE_IN == 0:
            at = drawn % len(run)
            run = run[:at] + run[at + 1:]
        if len(run) >= SHORTEST:
            words[run] += times
    return words


def count_words(documents: DataFrame, least: int = 5) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts, for words with ``least`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def drain() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for word, times in document_words(doc_id, text.as_py()).items():
                    held[word] += times
                if len(held) > ROWS_AT_ONCE:
                    yield drain()
        yield drain()

    counted = documents.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def pairs_one_edit_apart(words: list[str]) -> Iterator[tuple[int, int]]:
    """Positions (i, j), i < j, in a sorted list of distinct words that differ by exactly one edit."""
    lengths = np.array([len(w) for w in words])
    width = int(lengths.max(initial=0))
    # Letters of all words, with two empty cells on either side so that the band never leaves the table.
    letters = np.zeros((len(words), width + 4), np.uint32)
    for i, w in enumerate(words):
        letters[i, 2:2 + len(w)] = np.frombuffer(w.encode("utf-32-le"), np.uint32)
    everyone = np.arange(len(words))
    # rows[d]: the words that are at most one edit from the first d letters of the current word, and their
    # distances to that prefix after d - 1, d and d + 1 letters of their own.
    rows = [(everyone, np.stack([np.full(len(words), FAR), np.zeros(len(words), int), np.where(lengths > 0, 1, FAR)]))]
    before = ""
    for at, word in enumerate(words):
        shared = 0
        while shared < min(len(before), len(word)) and before[shared] == word[shared]:
            shared += 1
        del rows[shared + 1:]
        for d in range(shared + 1, len(word) + 1):
            who, (less, even, more) = rows[-1]
            own, size, letter = letters[who], lengths[who], ord(word[d - 1])
            a = np.minimum(less + (own[:, d] != letter), even + 1) if d > 1 else np.minimum(even + 1, FAR)
            b = np.minimum(np.minimum(even + (own[:, d + 1] != letter), more + 1), a + 1)
            c = np.minimum(more + (own[:, d + 2] != letter), b + 1)
            band = np.stack([np.where(d - 1 <= size, a, FAR), np.where(d <= size, b, FAR), np.where(d + 1 <= size, c, FAR)])
            near = band.min(0) <= 1
            rows.append((who[near], band[:, near]))
        who, band = rows[-1]
        shift = lengths[who] - len(word) + 1
        fits = (who > at) & (shift >= 0) & (shift <= 2)
        for j in who[fits][band[shift[fits], np.flatnonzero(fits)] == 1].tolist():
            yield at, j
        before = word


def _halved(groups: DataFrame) -> DataFrame:
    """Every word under the two keys that its group splits into.

    ``least`` is the length of the shorter word of the pairs looked for in a
    group, whose words share ``head`` letters at the start and ``tail`` at the end.
    """
    open_ = F.col("least") - F.col("head") - F.col("tail")
    first = F.floor(open_ / 2).cast("int")
    parts = F.array(F.struct((F.col("head") + first).alias("head"), F.col("tail").alias("tail")),
                    F.struct(F.col("head").alias("head"), (F.col("tail") + open_ - first).alias("tail")))
    return groups.select("word", "n", "least", F.explode(parts).alias("p")).select(
        "word", "n", "least", "p.head", "p.tail", F.concat_ws(
            ":", "least", "p.head", "p.tail", F.expr("left(word, p.head)"), F.expr("right(word, p.tail)")).alias("key"))


def _pairs_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs inside each group; the rows of a group follow one another, with its words in order."""
    def search(words: list[str], counts: list[int], least: int, head: int, tail: int) -> list[tuple]:
        middles = [w[head:len(w) - tail] for w in words]
        return [pair for i, j in pairs_one_edit_apart(middles) if min(len(words[i]), len(words[j])) == least
                for pair in ((words[i], counts[i], words[j], counts[j]), (words[j], counts[j], words[i], counts[i]))]

    def write(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), kind) for c, kind in zip(columns, (pa.string(), pa.int64()) * 2)], ["word", "n", "near", "near_n"])

    key, words, counts, shape, found = None, [], [], (), []
    for batch in batches:
        for k, word, n, *own in zip(*(batch[c].to_pylist() for c in ("key", "word", "n", "least", "head", "tail"))):
            if k != key:
                found += search(words, counts, *shape) if len(words) > 1 else []
                key, words, counts, shape = k, [], [], own
                if len(found) > ROWS_AT_ONCE:
                    yield write(found)
                    found = []
            words.append(word)
            counts.append(n)
    found += search(words, counts, *shape) if len(words) > 1 else []
    yield write(found)


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of words one edit apart, in both directions: ``word``, ``n``, ``near``, ``near_n``.

    ``words`` holds distinct words with their counts ``n``.
    """
    # A word of length l is the shorter one of its pairs, or the longer one of pairs whose shorter one has l - 1.
    each = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1)).alias("least")
    groups = _halved(words.select("word", "n", each).withColumns({"head": F.lit(0), "tail": F.lit(0)}))
    pairs = None
    while True:
        groups = groups.checkpoint()
        large = groups.groupBy("key").count().where(F.col("count") > GROUP_ROWS).select("key").checkpoint()
        # Two open letters leave at most a few thousand words, so such groups need no further halving.
        splits = F.col("least") - F.col("head") - F.col("tail") > 2
        any_large = large.count() > 0
        small = groups.join(large, "key", "left_anti").unionByName(groups.join(large, "key", "left_semi").where(~splits)) \
            if any_large else groups
        # Dealt by a hash of the key: Spark may drop a repartitioning by the key itself as a repetition of the join's,
        # and then read that join's rows where they lie, which tears groups apart.
        found = small.repartition(F.xxhash64("key")).sortWithinPartitions("key", "word").mapInArrow(
            _pairs_in_groups, "word string, n long, near string, near_n long")
        pairs = found if pairs is None else pairs.unionByName(found)
        if not any_large:
            return pairs.distinct()
        groups = _halved(groups.join(large, "key", "left_semi").where(splits))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form behind each word of ``forms`` (``word``, ``form``): ``word``, ``root``.

    Each pass doubles the number of steps taken, so long chains need few passes.
    A form must never lead back to its word.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                              F.col("next").isNotNull().alias("moved")).checkpoint()
        reached = joined.select("word", "root")
        if not joined.where("moved").limit(1).count():
            return reached


def spelling_variants(documents: DataFrame, least: int = 5, factor: int = 5) -> DataFrame:
    """Each word with its more frequent form, if it has one, and the last form that forms lead to.

    A word's form is the most frequent word one edit away, the first by code point
    among equals, if it occurs at least ``factor`` times as often.  Only words of
    six letters that occur ``least`` times or more are compared.  Null and empty
    texts hold no words; repeated rows count again.
    """
    checkpoint_root(documents.sparkSession)
    words = count_words(documents, least).checkpoint()
    found = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= factor * F.col("n")
    near = found.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"),
                        F.when(frequent, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = follow_forms(near.where("form IS NOT NULL"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def variants_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(read_table(spark, root, "documents"))
