"""Text quality learned from trusted documents and unlabelled web text.

Only good examples are labelled with confidence; the rest of the corpus is a
mixture of good and bad text.  The class prior, the share of good text in that
mixture, is estimated first.  The classifier then minimises the non-negative
unbiased risk of positive-unlabelled learning: what unlabelled text costs as a
bad example, less what its good share would cost, never counted below zero.  With
the logistic loss the result is a probability.

A text is described by its characters, words and lines as a whole, so the model
is small and knows neither languages nor topics.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.sources.tables import read_table

FEATURES = (
    "letters", "capitals", "digits", "line feeds", "sentence marks", "other marks", "bytes above ASCII",
    "log words", "word length", "short words", "long words", "words without letters", "words ending in other marks",
    "capital words", "most frequent word", "words like the last", "repeated pairs", "repeated lines", "line length",
)
SENTENCE_MARKS = b".,;:?!'\"()-"
KNOTS = 8


def _byte_classes() -> np.ndarray:
    """Class of each byte: 0 space, 1 small letter, 2 capital, 3 digit, 4 line feed, 5 sentence mark, 6 other mark, 7 above ASCII."""
    kinds = np.full(256, 6, np.int8)
    kinds[[9, 11, 12, 13, 32]] = 0
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[10] = 1, 2, 3, 4
    kinds[list(SENTENCE_MARKS)] = 5
    kinds[128:] = 7
    return kinds


BYTE_CLASS = _byte_classes()
LETTER_OR_DIGIT = np.isin(np.arange(8), [1, 2, 3, 7])


def describe(text: bytes | None) -> list[float]:
    """The values of ``FEATURES`` for a whole text in UTF-8; all 0 for null and white space."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(FEATURES)
    data = np.frombuffer(text, np.uint8)
    kinds = BYTE_CLASS[data]
    _, small, capital, digit, feed, sentence, other, above = np.bincount(kinds, minlength=8).tolist()
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (kinds != 0) & (kinds != 4), [0]])))
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    plain, capitals = (np.diff(np.concatenate([[0], np.cumsum(has, dtype=np.int32)])[np.stack([starts, ends])], axis=0)[0]
                       for has in (LETTER_OR_DIGIT[kinds], kinds == 2))  # letters or digits, and capitals, of each word
    last, before = data[ends - 1], data[np.maximum(ends - 2, starts)]
    shouted = (lengths > 1) & (last == before) & (kinds[ends - 1] >= 5) & (kinds[ends - 1] < 7)
    size, n, pairs = len(text), len(words), max(1, len(words) - 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        (small + capital + above) / size, capital / max(1, small + capital), digit / size, feed / size,
        sentence / size, other / size, above / size, math.log(n), float(lengths.mean()),
        float((lengths < 4).mean()), float((lengths > 14).mean()), float((plain == 0).mean()),
        float((shouted | (kinds[ends - 1] == 6)).mean()),
        float(((capitals > 1) & (capitals == plain)).mean()),
        max(Counter(words).values()) / n, sum(map(bytes.__eq__, words, words[1:])) / pairs,
        1 - len(set(zip(words, words[1:]))) / pairs if n > 1 else 0.0, 1 - len(set(lines)) / len(lines),
        math.log(size / len(lines))]


def _describe_all(texts: pa.Array) -> np.ndarray:
    return np.array([describe(t.as_py()) for t in texts.cast(pa.binary())], float).reshape(-1, len(FEATURES))


@dataclass(frozen=True)
class QualityModel:
    """Piecewise linear curves, one for each feature, whose sum is the log-odds of good text.

    ``knots`` holds the places of each curve's corners, ``heights`` its values
    there.  ``prior`` is the estimated share of good text.
    """

    knots: np.ndarray
    heights: np.ndarray
    intercept: float
    prior: float

    def score(self, described: np.ndarray) -> np.ndarray:
        odds = self.intercept + sum(np.interp(x, k, h) for x, k, h in zip(described.T, self.knots, self.heights))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _corners(described: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Weights of the curves' corners for each row, and a constant: a curve's value is linear in its heights."""
    columns = [np.interp(x, k, unit) for x, k in zip(described.T, knots) for unit in np.eye(len(k))]
    return np.stack([*columns, np.ones(len(described))], 1).astype(np.float32)


def _descend(gradient, size: int, steps: int = 400, rate: float = 0.2) -> np.ndarray:
    """Adam from zero, with a rate that falls to a tenth."""
    w, first, second = np.zeros(size, np.float32), np.zeros(size, np.float32), np.zeros(size, np.float32)
    for t in range(1, steps + 1):
        g = gradient(w)
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        w -= rate * 0.1 ** (t / steps) * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
    return w


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def estimate_prior(good: np.ndarray, mixed: np.ndarray, doubt: float = 0.1) -> float:
    """Share of good text in a mixture, from the scores of good and of mixed texts.

    Above any threshold the mixture holds at least its good share of what the good
    texts have there, so each threshold bounds the share from above.  The bound
    with the least sum of value and sampling error is taken.
    """
    if not len(good) or not len(mixed):
        return 0.5
    at = np.unique(good)
    above_good = 1 - np.searchsorted(np.sort(good), at) / len(good)
    above_mixed = 1 - np.searchsorted(np.sort(mixed), at) / len(mixed)
    error = sum(math.sqrt(math.log(4 / doubt) / (2 * len(x))) for x in (good, mixed))
    best = np.argmin((above_mixed + error) / above_good)
    return float(np.clip(above_mixed[best] / above_good[best], 0.01, 0.99))


def _unbiased_weights(good: np.ndarray, mixed: np.ndarray, prior: float, penalty: float) -> np.ndarray:
    """Minimise  prior * R(good as good) + max(0, R(mixed as bad) - prior * R(good as bad))  for the logistic loss."""
    def gradient(w: np.ndarray) -> np.ndarray:
        of_good, of_mixed = good @ w, mixed @ w
        as_bad = np.logaddexp(0, of_mixed).mean() - prior * np.logaddexp(0, of_good).mean()
        g = -prior * (good.T @ _sigmoid(-of_good)) / len(good)
        rest = mixed.T @ _sigmoid(of_mixed) / len(mixed) - prior * (good.T @ _sigmoid(of_good)) / len(good)
        # A negative risk is overfitting: it is raised again before anything else is learned.
        return (g + rest if as_bad >= 0 else -rest) + penalty * w

    return _descend(gradient, good.shape[1])


def fit_quality(examples: DataFrame, penalty: float = 1e-5) -> QualityModel:
    """Learn from ``text`` with the booleans ``trusted`` (a good text) and ``drawn`` (one of the unlabelled mixture).

    A row may be both.  ``examples`` must be of bounded size: a few numbers for
    each row reach the driver.  Without trusted or unlabelled texts nothing can be
    learned, and every score is 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _describe_all(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.list_(pa.float64())), batch["trusted"], batch["drawn"]],
                ["x", "trusted", "drawn"])

    rows = examples.select("text", "trusted", "drawn").mapInArrow(
        run, "x array<double>, trusted boolean, drawn boolean").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    # Rows arrive in any order; sorting them makes reruns agree.
    order = np.lexsort(x.T)
    x, trusted, drawn = x[order], rows["trusted"].to_numpy(bool)[order], rows["drawn"].to_numpy(bool)[order]
    if not trusted.any() or not drawn.any():
        flat = np.zeros((len(FEATURES), 2))
        return QualityModel(flat + [0, 1], flat, 0.0, 0.5)
    knots = np.quantile(x, np.linspace(0, 1, KNOTS), axis=0).T
    # Values that many texts share give equal quantiles; spreading them over the range keeps corners apart.
    low, high = knots[:, :1], np.maximum(knots[:, -1:], knots[:, :1] + 1e-9)
    even = low + (high - low) * np.linspace(0, 1, KNOTS)
    knots = np.sort(np.concatenate([knots, even[:, 1:-1]], 1), 1)
    knots += np.arange(knots.shape[1]) * 1e-9 * (high - low)
    corners = _corners(x, knots)

    half = np.arange(len(x)) % 2 == 0
    contrast = _unbiased_weights(corners[trusted & half], corners[drawn & half], 0.5, penalty) \
        if (trusted & half).any() and (drawn & half).any() else np.zeros(corners.shape[1], np.float32)
    prior = estimate_prior(corners[trusted & ~half] @ contrast, corners[drawn & ~half] @ contrast)
    weights = _unbiased_weights(corners[trusted], corners[drawn], prior, penalty).astype(float)
    return QualityModel(knots, weights[:-1].reshape(knots.shape), float(weights[-1]), prior)


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """Probability that a whole text is good; null and empty texts get that of a text without words."""
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(model.score(_describe_all(batch)), pa.float64())

    return score(text)


def kept_for_measuring(doc_id: Column | str) -> Column:
    """Whether a document's label is never learned from: a quarter, by the checksum of its id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def example_texts(documents: DataFrame, labels: DataFrame, most: int = 10_000) -> DataFrame:
    """About ``most`` trusted texts and as many of the whole corpus, without the documents kept for measuring.

    Both are drawn by a hash of the id, so the sample is the same on every run.
    An id that is also labelled bad isn't trusted.
    """
    def share(rows: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < int(min(1.0, most / max(1, rows)) * 1_000_000)

    good = (labels.where(F.col("doc_id").isNotNull() & ~kept_for_measuring("doc_id"))
            .groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id"))
    trusted = good.where(share(good.count())).withColumn("trusted", F.lit(True))
    learned = documents.where(~kept_for_measuring("doc_id")).select("doc_id", "text")
    return (learned.join(F.broadcast(trusted), "doc_id", "left")
            .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"),
                    F.coalesce(share(documents.count()), F.lit(False)).alias("drawn"))
            .where("trusted OR drawn"))


def score_documents(spark: SparkSession, root: str, least: float = 0.7) -> DataFrame:
    """Quality of every document: probability, and decision at ``least``."""
    documents = read_table(spark, root, "documents")
    model = fit_quality(example_texts(documents, read_table(spark, root, "labels")))
    scored = documents.select("doc_id", kept_for_measuring("doc_id").alias("held_out"),
                              quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
