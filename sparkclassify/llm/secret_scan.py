"""Secrets in text: known credential shapes, and strings too random to be words.

Three patterns find assignments of passwords and tokens, cloud access keys and
long hexadecimal strings.  In all other long strings, a sliding window
measures Shannon entropy per character class; the counts are updated as the
window moves, so a string costs linear time.  Each class has the threshold that
nearly all random strings of its characters reach.  Keys that are all letters of
one case can't be told from long words this way and are not reported.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.sources.tables import read_table

KINDS = ("assign", "access", "hex", "entropy")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ASSIGNMENT_WORDS = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEXADECIMAL = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
LEAST_ASSIGNED = 8

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
WINDOW, SHORT_WINDOW = 20, 16
#: Share of random windows that may stay below the threshold of their class.
MISSED = 0.02
DIGITS, LOWER, UPPER = map(frozenset, (string.digits, string.ascii_lowercase, string.ascii_uppercase))
#: Random-looking strings that give nothing away: UUIDs, alphabets and well-known placeholders.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[^/]*(abcdefghijklm|0123456789abcdef|example|placeholder)[^/]*",
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
)
_LOGS = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]


def _partitions(n: int, most: int) -> Iterator[list[int]]:
    """The ways to write ``n`` as a sum of falling numbers up to ``most``."""
    if n == 0:
        yield []
    for first in range(min(n, most), 0, -1):
        for rest in _partitions(n - first, first):
            yield [first, *rest]


def least_entropy(symbols: int, window: int, missed: float = MISSED) -> float:
    """The entropy that all but a share ``missed`` of random strings over ``symbols`` characters reach."""
    chances = []
    for counts in _partitions(window, window):
        if len(counts) <= symbols:
            ways = math.factorial(window) * math.perm(symbols, len(counts))
            for n in (*counts, *Counter(counts).values()):
                ways //= math.factorial(n)
            chances.append((math.log2(window) - sum(_LOGS[n] for n in counts) / window, ways / symbols ** window))
    below = 0.0
    for entropy, chance in sorted(chances):
        below += chance
        if below > missed:
            return entropy - 1e-9
    return 0.0


#: Character classes: name, characters, least entropy of a window in bits a character, window, then the
#: marks, how many of them and of others a window needs, and how often the two must change: names and
#: links have their numbers and capitals in few places.
CLASSES = (
    ("hex", frozenset(string.hexdigits), least_entropy(16, SHORT_WINDOW), SHORT_WINDOW, DIGITS, 2, 3),
    ("base64", LOWER | UPPER | DIGITS | frozenset("+/_-"), least_entropy(64, WINDOW), WINDOW, UPPER, 6, 4),
    ("letters", LOWER | UPPER | DIGITS, least_entropy(62, SHORT_WINDOW), SHORT_WINDOW, UPPER, 5, 4),
    ("both cases", LOWER | UPPER | DIGITS, least_entropy(62, SHORT_WINDOW), SHORT_WINDOW, DIGITS, 2, 3),
    ("lower case", LOWER | DIGITS, least_entropy(36, SHORT_WINDOW), SHORT_WINDOW, DIGITS, 2, 3),
    ("upper case", UPPER | DIGITS, least_entropy(36, SHORT_WINDOW), SHORT_WINDOW, DIGITS, 2, 3),
)


def random_windows(text: str, alphabet: frozenset[str], least: float, window: int = WINDOW,
                   marks: frozenset[str] = DIGITS, fewest: int = 2, changes: int = 1) -> list[tuple[int, int]]:
    """Merged spans of the windows within ``alphabet`` whose entropy reaches ``least``.

    A window needs ``fewest`` characters of ``marks`` and as many others, with
    ``changes`` between the two: words and plain numbers are not random.
    """
    spans: list[tuple[int, int]] = []
    counts: dict[str, int] = {}
    spread = marked = turns = start = 0
    for i, c in enumerate(text):
        if c not in alphabet:
            counts.clear()
            spread, marked, turns, start = 0, 0, 0, i + 1
            continue
        if i - start == window:
            old = text[start]
            n = counts[old]
            counts[old] = n - 1
            spread += _LOGS[n - 1] - _LOGS[n]
            marked -= old in marks
            turns -= (old in marks) != (text[start + 1] in marks)
            start += 1
        n = counts.get(c, 0)
        counts[c] = n + 1
        spread += _LOGS[n + 1] - _LOGS[n]
        marked += c in marks
        turns += i > start and (c in marks) != (text[i - 1] in marks)
        if i - start == window - 1 and fewest <= marked <= window - fewest and turns >= changes \
                and math.log2(window) - spread / window >= least:
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def _unlisted(word: str, allowed: re.Pattern | None) -> Iterator[tuple[int, str]]:
    """The pieces of ``word``, with their places, between those parts of its path that are allowed."""
    if allowed is None or not allowed.fullmatch(word):
        start = at = 0
        for part in word.split("/"):
            if allowed and allowed.fullmatch(part):
                yield start, word[start:max(start, at - 1)]
                start = at + len(part) + 1
            at += len(part) + 1
        yield start, word[start:]


def find_secrets(text: str | None, allowed: re.Pattern | None = None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; offsets are code points.

    The allow-list applies to strings found by entropy alone, whole or between
    slashes, and these are left out where a known shape already covers them.
    """
    if not text:
        return []
    found = []
    lowered = text.lower()
    if any(w in lowered for w in ASSIGNMENT_WORDS):
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text)
                  if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)]
    # Both these and the windows below are in order, so one walk over each finds what they share.
    known: list[tuple[int, int]] = []
    for _, a, b in sorted(found, key=lambda s: s[1]):
        if known and a < known[-1][1]:
            known[-1] = known[-1][0], max(b, known[-1][1])
        else:
            known.append((a, b))
    passed = 0
    for m in CANDIDATE.finditer(text):
        word = m[0]
        if word.isalpha() and (word[1:].islower() or word.isupper()):
            continue
        spans = sorted({(m.start() + at + a, m.start() + at + b) for at, piece in _unlisted(word, allowed)
                        for _, *rule in CLASSES for a, b in random_windows(piece, *rule)})
        merged: list[tuple[int, int]] = []
        for a, b in spans:
            while passed < len(known) and known[passed][1] <= a:
                passed += 1
            if passed < len(known) and known[passed][0] < b:
                continue
            if merged and a < merged[-1][1]:
                merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
            else:
                merged.append((a, b))
        found += [("entropy", a, b) for a, b in merged]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column | str, allowed: Sequence[str] = ALLOWED) -> Column:
    """The secrets of a text as an array of (kind, start, end); empty for null.

    ``allowed`` holds patterns of whole strings, or parts between slashes, that entropy must not report.
    """
    pattern = "|".join(f"(?:{p})" for p in allowed)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        allow = re.compile(pattern, re.IGNORECASE) if pattern else None
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in texts:
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py(), allow)]
                            for t in batch], pa.list_(span))

    return find(text)


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the known shapes."""
    found = read_table(spark, root, "documents").select("doc_id", secret_spans("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listing(known), 256).alias("base_sha256"),
                        _listing(F.col("found")).alias("spans"), count("entropy"))
