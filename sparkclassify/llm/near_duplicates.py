"""Near-duplicate documents: MinHash bands, sequential Bayesian checks, exact confirmation.

Documents with the same set of word shingles are one class from the start.  For
the others, equal bands of a MinHash signature propose pairs.  A pair's
signatures are compared in batches, and after each batch the pair is dropped
when the posterior probability that it is similar enough falls below a chosen
miss probability.  What survives is confirmed on the full shingle sets.

A document is first compared with the lowest one it shares a bucket with, not with
all others.  In buckets whose members then still belong to several components,
one member at a time is drawn and compared with those outside its component.  What
stays apart is compared in full across the components, in tiles of bounded size, so
no component is missed and a large group of copies does not produce the square of
its size in pairs.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.llm.components import connected_components
from sparkclassify.session import checkpoint_root
from sparkclassify.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
BATCH = 32
TILE_ROWS, REMEMBERED_SETS = 1024, 512
#: Times that each bucket draws a member before its components are compared in full.
DRAWS = 2
#: Up to so many ids are sent to every executor, to drop texts without a partner before they are shuffled.
MOST_SENT_IDS = 2_000_000

SIGNED = "doc_id long, n_shingles long, set_id binary, buckets array<long>, signature binary"


def shingles(text: str | None, width: int) -> set[str]:
    """The distinct runs of ``width`` words; a shorter text is one shingle, an empty one has none."""
    words = WORD.findall((text or "").translate(UPPER))
    if not words:
        return set()
    if len(words) <= width:
        return {" ".join(words)}
    return set(map(" ".join, zip(*(words[i:] for i in range(width)))))


def similar(a: set[str], b: set[str], percent: int) -> bool:
    """Whether 100 * intersection >= percent * union."""
    if not a or not b or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(a & b)
    return 100 * common >= percent * (len(a) + len(b) - common)


def band_plan(percent: int, miss: float = 1e-4, rows: int = 6) -> tuple[int, int]:
    """Bands and rows a band for which a pair at the threshold shares no band with probability ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** rows)), rows


def _permutations(length: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(12345)
    return (rng.integers(1, 1 << 32, length, dtype=np.uint32) | np.uint32(1),
            rng.integers(0, 1 << 32, length, dtype=np.uint32))


def minhash(found: set[str], permutations: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Signature of a non-empty set, one 32-bit value for each permutation."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)).astype(np.uint32)
    factors, offsets = permutations
    least = np.full(len(factors), ~np.uint32(0))
    for part in range(0, len(hashes), 256):
        mixed = hashes[part:part + 256, None] * factors
        mixed += offsets
        np.minimum(least, mixed.min(0), out=least)
    return least * np.uint32(0x9E3779B1)


def band_hashes(values: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One number for each band of a signature; equal bands have equal numbers."""
    table = values[:bands * rows].reshape(bands, rows).astype(np.uint64)
    out = np.arange(bands, dtype=np.uint64)
    for r in range(rows):
        out = (out ^ table[:, r]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out.astype(np.int64)


def least_matches(batches: int, percent: int, miss: float) -> list[int]:
    """After each batch, the matches below which a pair is dropped.

    With a uniform prior, the similarity's posterior after m matches in n values
    is Beta(m + 1, n - m + 1).  Its mass above the threshold equals the chance of
    at most m successes in n + 1 draws at the threshold.
    """
    p, out = percent / 100, []
    for n in (BATCH * (i + 1) for i in range(batches)):
        mass, m = 0.0, 0
        for m in range(n + 2):
            mass += math.comb(n + 1, m) * p ** m * (1 - p) ** (n + 1 - m)
            if mass >= miss:
                break
        out.append(m)
    return out


def plausible(a: np.ndarray, b: np.ndarray, limits: list[int]) -> np.ndarray:
    """Which rows of two signature tables survive all batches."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for i, limit in enumerate(limits):
        part = slice(BATCH * i, BATCH * (i + 1))
        matches[alive] += (a[alive, part] == b[alive, part]).sum(1)
        alive = alive[matches[alive] >= limit]
    out = np.zeros(len(a), bool)
    out[alive] = True
    return out


def _signatures(column: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, length)


def sign_documents(documents: DataFrame, width: int, bands: int, rows: int, length: int) -> DataFrame:
    """Set size, a digest of the shingle set, the band hashes and the signature of each document.

    Of each signature value only the highest byte is stored.  Different values then
    agree once in 256 times, which can keep a pair for confirmation but never drop one.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permutations = _permutations(length)
        for batch in batches:
            sizes, sets, buckets, signatures = [], [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py(), width)
                sizes.append(len(found))
                sets.append(hashlib.blake2b("\n".join(sorted(found)).encode("utf-8", "surrogatepass"),
                                            digest_size=16).digest() if found else None)
                values = minhash(found, permutations) if found else None
                buckets.append(band_hashes(values, bands, rows) if found else None)
                signatures.append((values >> np.uint32(24)).astype(np.uint8).tobytes() if found else None)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                "set_id": pa.array(sets, pa.binary()), "buckets": pa.array(buckets, pa.list_(pa.int64())),
                "signature": pa.array(signatures, pa.binary())})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, SIGNED)


def _check_signatures(pairs: DataFrame, classes: DataFrame, length: int, limits: list[int]) -> DataFrame:
    """The pairs (a, b) whose signatures leave them plausible."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keep = plausible(_signatures(batch["left"], length), _signatures(batch["right"], length), limits)
                yield pa.RecordBatch.from_pydict({"a": batch["a"], "b": batch["b"]}).filter(pa.array(keep))

    left = classes.select(F.col("doc_id").alias("a"), F.col("signature").alias("left"))
    right = classes.select(F.col("doc_id").alias("b"), F.col("signature").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


def _confirm(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar on their full shingle sets."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, set()
        for batch in batches:
            keep = []
            for a, one, two in zip(batch["a"].to_pylist(), batch["left"], batch["right"]):
                if a != last:
                    last, left = a, shingles(one.as_py(), width)
                keep.append(similar(left, shingles(two.as_py(), width), percent))
            yield pa.RecordBatch.from_pydict({"a": batch["a"], "b": batch["b"]}).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if ids.count() <= MOST_SENT_IDS:
        ids = F.broadcast(ids)
    texts = documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return (pairs.join(texts.toDF("b", "right"), "b").join(texts.toDF("a", "left"), "a")
            .select("a", "b", "left", "right").mapInArrow(confirm, "a long, b long"))


def _place(members: DataFrame, components: DataFrame) -> DataFrame:
    """``bucket``, ``doc_id`` and ``component`` of the members of buckets that hold several components."""
    placed = (members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low <> high").select("bucket")
    return placed.join(split, "bucket")


def _drawn_pairs(placed: DataFrame, draw: int) -> DataFrame:
    """Pairs (a, b) of one member drawn from each bucket and those outside its component."""
    order = F.xxhash64("doc_id", "bucket", F.lit(draw))
    drawn = placed.groupBy("bucket").agg(F.min_by(F.struct("doc_id", "component"), order).alias("drawn"))
    return (placed.join(drawn, "bucket").where("component <> drawn.component")
            .select(F.least("doc_id", "drawn.doc_id").alias("a"), F.greatest("doc_id", "drawn.doc_id").alias("b"))
            .distinct())


#: The columns that name a pair of tiles.
TILE = ("bucket", "one", "two")


def _tiles(members: DataFrame) -> DataFrame:
    """The members of each bucket, dealt to pairs of tiles of a bounded number of rows.

    A group has one ``bucket``, ``one`` and ``two``; ``own`` is the tile a row
    belongs to.  Members of the bucket's largest component only meet those of others.
    """
    held = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    sizes = held.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"),
        F.ceil(F.max("n") / TILE_ROWS).cast("int").alias("inner"),
        F.ceil((F.sum("n") - F.max("n")) / TILE_ROWS).cast("int").alias("outer"))
    inside, number = F.col("component") == F.col("largest"), F.xxhash64("doc_id")
    own = F.when(inside, F.col("outer") + F.pmod(number, F.col("inner"))).otherwise(F.pmod(number, F.col("outer")))
    tiles = F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner"))
    return (members.join(sizes, "bucket").withColumn("own", own.cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
            .select(*members.columns, "own", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))


class _TilePair:
    """The rows of one pair of tiles, as arrays."""

    def __init__(self, rows: pa.RecordBatch, length: int):
        self.rows, self.doc_id = rows, rows["doc_id"].to_numpy()
        self.bucket, self.one, self.two = (rows[c][0].as_py() for c in TILE)
        self.own, self.component = rows["own"].to_numpy(), rows["component"].to_numpy().copy()
        self.signatures = _signatures(rows["signature"], length)
        self.buckets = rows["buckets"].flatten().to_numpy().reshape(rows.num_rows, -1)

    def partners(self, limits: list[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Rows with those that their signatures may link them to in other components.

        ``component`` may change on the way.  A pair that shares several buckets only
        counts in the first one.
        """
        candidates = np.flatnonzero(self.own == self.two)
        for i in np.flatnonzero(self.own == self.one):
            js = candidates[(self.component[candidates] != self.component[i]) & ((candidates > i) | (self.one != self.two))]
            if len(js):
                js = js[self.buckets[i][(self.buckets[js] == self.buckets[i]).argmax(1)] == self.bucket]
            if len(js):
                js = js[plausible(np.broadcast_to(self.signatures[i], (len(js), self.signatures.shape[1])), self.signatures[js], limits)]
            if len(js):
                yield i, js


def _tile_pairs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[_TilePair]:
    """The pairs of tiles in a partition that is sorted by them; most are a few rows."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        held = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()[0]
        keys = np.stack([held[c].to_numpy() for c in TILE], 1)
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist()]
        for start, end in zip(starts, starts[1:]):
            yield _TilePair(held.slice(start, end - start), length)
        held = held.slice(starts[-1])
    if held:
        yield _TilePair(held, length)


def _with_partners(members: DataFrame, length: int, limits: list[int]) -> DataFrame:
    """``bucket`` and ``doc_id`` of the members that a signature leaves a possible link to another component.

    ``members`` has ``bucket``, ``component``, ``doc_id``, ``signature`` and ``buckets``.
    """
    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in _tile_pairs(batches, length):
            found = {int(x) for i, js in pair.partners(limits) for x in (i, *js)}
            if found:
                yield pair.rows.select(["bucket", "doc_id"]).take(pa.array(sorted(found)))

    return _tiles(members).repartition(*TILE).sortWithinPartitions(*TILE) \
        .mapInArrow(screen, "bucket long, doc_id long").distinct()


def _links_across(members: DataFrame, length: int, limits: list[int], width: int, percent: int) -> DataFrame:
    """Links (a, b) that join all components which have a link within a bucket.

    ``members`` has ``text`` besides the columns that ``_with_partners`` takes.  Once
    a link has joined two components, a pair of tiles skips their other pairs, so it
    returns fewer links than it has rows.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in _tile_pairs(batches, length):
            component, texts, found, sets = pair.component, pair.rows["text"], [], {}
            for i, js in pair.partners(limits):
                mine = shingles(texts[int(i)].as_py(), width)
                for j in js.tolist():
                    if component[j] == component[i]:
                        continue
                    if j not in sets:
                        if len(sets) >= REMEMBERED_SETS:
                            sets.clear()
                        sets[j] = shingles(texts[j].as_py(), width)
                    if similar(mine, sets[j], percent):
                        component[component == component[j]] = component[i]
                        found.append((pair.doc_id[i], pair.doc_id[j]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    return _tiles(members).repartition(*TILE).sortWithinPartitions(*TILE).mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, miss: float = 1e-4) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the lowest
    id reachable over links, the document's own included.  ``miss`` bounds both the
    chance that a similar pair shares no band and that the signatures reject it.
    Empty and null texts have no shingles and no links.  Rows without ``doc_id``
    are returned with a null component.  Of rows that repeat an id, each counts;
    they share their component if their texts are alike.  Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bands, rows = band_plan(percent, miss)
    length = -(-bands * rows // BATCH) * BATCH
    limits = least_matches(length // BATCH, percent, miss / 10)
    signed = sign_documents(documents, width, bands, rows, length).checkpoint()
    named = signed.where("doc_id IS NOT NULL AND set_id IS NOT NULL")
    lowest = named.groupBy("set_id").agg(F.min("doc_id").alias("class_id"))
    classes = named.join(lowest, "set_id").where("doc_id = class_id") \
        .dropDuplicates(["set_id"]).select("doc_id", "buckets", "signature").checkpoint()
    buckets = classes.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = (buckets.groupBy("bucket").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("n"))
              .where("n > 1").select("bucket", "lowest"))
    members = buckets.join(shared, "bucket").checkpoint()

    def confirmed(pairs: DataFrame) -> DataFrame:
        return _confirm(_check_signatures(pairs, classes, length, limits).checkpoint(), documents, width, percent)

    starred = members.groupBy(F.col("doc_id").alias("b")).agg(F.min("lowest").alias("a")).where("a <> b")
    components = connected_components(confirmed(starred.select("a", "b")))
    for draw in range(DRAWS):
        found = confirmed(_drawn_pairs(_place(members, components).checkpoint(), draw))
        components = connected_components(components.toDF("a", "b").union(found))
    apart = _place(members, components).join(classes, "doc_id").checkpoint()
    # Few members have a possible link left, and only their texts are needed.
    open_ = apart.join(_with_partners(apart, length, limits).checkpoint(), ["bucket", "doc_id"], "left_semi")
    found = _links_across(open_.join(documents, "doc_id"), length, limits, width, percent)
    components = connected_components(components.toDF("a", "b").union(found)).withColumnRenamed("node", "class_id")

    placed = lowest.join(components, "class_id", "left").select(
        "set_id", F.coalesce("component", "class_id").alias("component"))
    return signed.join(placed, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, by three-word shingles and a similarity of 0.85."""
    found = near_duplicates(read_table(spark, root, "documents"), width=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
