"""Toxic passages: maximum-scoring segments of per-word log-odds.

Words are weighed by how much more often they (or words with the same
beginning) occur in documents labelled toxic, as log-odds under an
informative Dirichlet prior.  A linear scan finds every maximal run of words
whose total weight stands out; extreme-value statistics turn a run's weight
into evidence that chance would not produce it in a text of that length, and
a one-variable logistic curve turns a document's evidence into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
PREFIX_LENGTHS = (4, 5, 6, 7)
ALL_WORDS = ""
MEMO_LIMIT = 500_000

ASSESSMENT = ("struct<score: double, evidence: double, "
              "passages: array<struct<start: int, end: int, weight: double>>>")


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights and the calibration learned from labelled documents.

    ``weights`` maps a word, or a beginning followed by ``*``, to its log-odds.
    Every other word costs ``gap``.  ``decay`` is the rate at which the weight
    of chance segments falls off in harmless text.
    """

    weights: dict[str, float]
    gap: float
    decay: float
    intercept: float
    slope: float


def word_features(word: str) -> list[str]:
    """The word and its beginnings, so that inflected forms share evidence."""
    return [word, *(word[:n] + "*" for n in PREFIX_LENGTHS if len(word) >= n)]


def maximal_segments(steps: Iterable[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, last, score) in linear time.

    ``steps`` yields (position, score) in order.  A segment is maximal when no
    extension or part of it scores higher; the segments found don't overlap.
    """
    found: list[list] = []  # first, last, total before, total after, nearest earlier with a lower start
    total = 0.0
    for at, score in steps:
        before, total = total, total + score
        if score <= 0:
            continue
        first, j = at, len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                break
            first, before = found[j][0], found[j][2]
            del found[j:]
            j -= 1
        found.append([first, at, before, total, j])
    return [(a, b, after - start) for a, b, start, after, _ in found]


class _Scorer:
    """Scores texts in a task; remembers the weight of words it has seen."""

    def __init__(self, model: ToxicityModel):
        self.model, self.memo = model, {}

    def weight(self, word: str) -> float:
        return max((self.model.weights.get(f, 0.0) for f in word_features(word)), default=0.0)

    def evidence(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Total evidence of a text and its significant passages, as word positions."""
        words = WORD.findall((text or "").lower())
        memo = self.memo
        if len(memo) > MEMO_LIMIT:
            memo.clear()
        for w in set(words).difference(memo):
            memo[w] = self.weight(w)
        hits = [(i, memo[w]) for i, w in enumerate(words) if memo[w]]
        if not hits:
            return 0.0, []
        passages = []
        for first, last, weight in maximal_segments(self._steps(hits)):
            surprise = self.model.decay * weight - math.log(len(words))
            if surprise > 0:
                passages.append((first, last, surprise))
        return sum(p[2] for p in passages), passages

    def _steps(self, hits: list[tuple[int, float]]) -> Iterator[tuple[int, float]]:
        last = -1
        for at, weight in hits:
            if at - last > 1:
                yield at - 1, -self.model.gap * (at - last - 1)
            yield at, weight
            last = at

    def assess(self, text: str | None) -> dict:
        evidence, passages = self.evidence(text)
        spans = []
        if passages:
            # Lower-casing can change a text's length, so offsets come from the text itself.
            at = [m.span() for m in WORD.finditer(text)]
            lowered = len(WORD.findall(text.lower()))
            if len(at) == lowered:
                spans = [{"start": at[a][0], "end": at[b][1], "weight": w} for a, b, w in passages]
            else:
                spans = [{"start": 0, "end": len(text), "weight": evidence}]
        x = self.model.intercept + self.model.slope * math.log1p(evidence)
        return {"score": 1 / (1 + math.exp(-x)), "evidence": evidence, "passages": spans}


def assess_text(model: ToxicityModel, text: Column | str) -> Column:
    """Toxicity of a text: probability, evidence and passages (code-point offsets).

    Null and empty texts hold no words and get the probability of a text
    without evidence.  The passages are every segment that is significant for
    the text's length, in order.
    """
    @F.arrow_udf(ASSESSMENT)
    def assess(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model)
        passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("weight", pa.float64())])
        kind = pa.struct([("score", pa.float64()), ("evidence", pa.float64()),
                          ("passages", pa.list_(passage))])
        for batch in texts:
            yield pa.array([scorer.assess(t.as_py()) for t in batch], kind)

    return assess(text)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each word feature, by label; a partial count per task."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}

    def drain() -> pa.RecordBatch:
        names = list(counts[0].keys() | counts[1].keys())
        out = pa.RecordBatch.from_pydict({
            "feature": pa.array(names, pa.string()),
            "toxic": pa.array([counts[1][f] for f in names], pa.int64()),
            "clean": pa.array([counts[0][f] for f in names], pa.int64())})
        counts[0].clear(), counts[1].clear()
        return out

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            words = WORD.findall((text.as_py() or "").lower())
            counts[toxic][ALL_WORDS] += len(words)
            counts[toxic].update({f for w in set(words) for f in word_features(w)})
            if len(counts[0]) + len(counts[1]) > 4 * MEMO_LIMIT:
                yield drain()
    yield drain()


def _chance_decay(weights: dict[str, float], rates: dict[str, float], gap: float) -> float:
    """The positive root x of  sum(rate * exp(x * weight)) = 1  for harmless text."""
    rest = max(0.0, 1 - sum(rates.values()))

    def excess(x: float) -> float:
        return sum(r * math.exp(x * weights[f]) for f, r in rates.items()) + rest * math.exp(-x * gap) - 1

    low, high = 1e-6, 20 / max([1.0, *weights.values()])
    if excess(low) > 0:
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def _logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly penalised logistic regression on one variable."""
    design, beta = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    penalty = np.diag([1e-3, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + penalty
        step = np.linalg.solve(hessian, design.T @ (y - p) - penalty @ beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), max(0.0, float(beta[1]))


def fit_toxicity(labelled: DataFrame, prior_share: float = 0.1, least_z: float = 3.5,
                 least_share: float = 0.002, gap: float = 0.1) -> ToxicityModel:
    """Learn a model from ``text`` and ``toxic`` (0 or 1); rows without a label are ignored.

    The prior holds the pooled counts of both classes times ``prior_share``.  A
    feature is kept when its log-odds exceed ``least_z`` standard deviations and
    at least ``least_share`` of the toxic documents have it, which bounds the
    vocabulary by the words in a document, however many documents there are.
    ``labelled`` must be of bounded size: one number per row reaches the driver.
    Without toxic documents no word has weight and every score is low.
    """
    rows = labelled.select(F.col("text").alias("text"), F.col("toxic").cast("int").alias("toxic")) \
        .where("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    counts = (rows.mapInArrow(_count_features, "feature string, toxic long, clean long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    least = max(2, math.ceil(least_share * sizes.get(1, 0)))
    kept = counts.where((F.col("toxic") >= least) | (F.col("feature") == ALL_WORDS)).collect()
    words = next(((r["toxic"], r["clean"]) for r in kept if r["feature"] == ALL_WORDS), (0, 0))
    prior = prior_share * sum(words)
    weights, rates = {}, {}
    for r in kept:
        if r["feature"] == ALL_WORDS:
            continue
        own = prior_share * (r["toxic"] + r["clean"])
        a, b = r["toxic"] + own, r["clean"] + own
        odds = math.log(a / (words[0] + prior - a)) - math.log(b / (words[1] + prior - b)) \
            if words[0] + prior > a and words[1] + prior > b else 0.0
        if odds > least_z * math.sqrt(1 / a + 1 / b):
            weights[r["feature"]] = odds
            rates[r["feature"]] = (r["clean"] + 0.5) / (words[1] + 1)
    model = ToxicityModel(weights, gap, _chance_decay(weights, rates, gap), 0.0, 1.0)
    seen = rows.select("toxic", assess_text(model, "text")["evidence"].alias("evidence")).toPandas()
    if not len(seen):
        return ToxicityModel(weights, gap, model.decay, -5.0, 0.0)
    curve = _logistic_curve(np.log1p(seen["evidence"].to_numpy(float)), seen["toxic"].to_numpy(float))
    return ToxicityModel(weights, gap, model.decay, *curve)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept for measuring: a fifth, by the checksum of its id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """Texts with a toxicity label, without the held-out fifth: about ``most`` rows.

    Labels are drawn by a hash of the id, so the sample is the same on every
    run.  It is small enough to be sent to each executor, and the documents are
    filtered where they are read.  If an id is labelled twice, toxic wins.
    """
    usable = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out("doc_id"))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = min(1.0, most / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: probability, decision and the passages behind it."""
    documents = read_table(spark, root, "documents")
    model = fit_toxicity(labelled_sample(documents, read_table(spark, root, "labels")))
    scored = documents.select("doc_id", assess_text(model, "text").alias("found"))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.col("found.passages").alias("passages"))
