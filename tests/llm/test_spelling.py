"""Spelling variants against a direct comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

import pytest

from sparkclassify.llm.spelling import DELETES_ONE_IN, follow_forms, near_words, pairs_one_edit_apart, spelling_variants


def one_edit(a, b):
    """Whether two different words agree once a letter is changed, added or left out."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("letters, longest", [("ab", 4), ("abc", 7), ("aéÿ", 5)])
def test_scan_finds_the_pairs_of_a_direct_comparison(letters, longest):
    draw = random.Random(longest)
    words = sorted({"".join(draw.choices(letters, k=draw.randint(0, longest))) for _ in range(200)})
    pairs = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if i < j and one_edit(a, b)}
    assert pairs and set(pairs_one_edit_apart(words)) == pairs


def test_large_groups_are_split_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr("sparkclassify.llm.spelling.GROUP_ROWS", 5)
    draw = random.Random(3)
    words = sorted({"".join(draw.choices("ab", k=draw.randint(6, 10))) for _ in range(150)})
    found = near_words(spark.createDataFrame([(w, 5) for w in words], "word string, n long")).collect()
    assert sorted((r["word"], r["near"]) for r in found) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_groups_stay_whole_across_many_tasks(spark, monkeypatch):
    monkeypatch.setattr("sparkclassify.llm.spelling.GROUP_ROWS", 6)
    draw = random.Random(4)
    words = sorted({"".join(draw.choices("abcd", k=draw.randint(6, 7))) for _ in range(600)})
    rows = spark.createDataFrame([(w, 5) for w in words], "word string, n long").repartition(4)
    # Joins are planned as for large tables, and changed to broadcasts once their sizes are known.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = near_words(rows).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sorted((r["word"], r["near"]) for r in found) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def expected_variants(rows):
    count = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            count[run[:h % len(run)] + run[h % len(run) + 1:] if h % DELETES_ONE_IN == 0 else run] += 1
    count = {w: n for w, n in count.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in count if one_edit(w, v)] for w in count}
    best = {w: min(v, key=lambda x: (-count[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if count[v] >= 5 * count[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items())


def test_variants_equal_a_direct_count(spark):
    rows = [(i, "Kitchen, KITCHEN kitchén " + "garden " * (i % 3)) for i in range(200)]
    rows += [(300 + i, "kitchn kitchan gardenn") for i in range(6)]
    rows += [(400, None), (401, ""), (402, "short"), (403, "Évident " * 20_000), (404, "évident " * 5), (404, "évident " * 5)]
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n int, word string")
    got = spelling_variants(documents).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert sorted(map(tuple, got)) == expected_variants(rows)
    assert {r["word"]: r["root"] for r in got}["kitchn"] == "kitchen"


def test_chains_of_forms_and_empty_tables(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(11)]
    roots = follow_forms(spark.createDataFrame(chain, "word string, form string")).collect()
    assert len(roots) == 11 and {r["root"] for r in roots} == {"w11"}
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
