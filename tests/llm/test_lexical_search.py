"""Ranked word search against a direct computation of all scores."""

import math
import random
import re
from collections import Counter

import pytest

from sparkclassify.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, score int, words string"


def expected(documents, items, k=10):
    def words(text):
        return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))

    held = [(i, Counter(words(t))) for i, t in documents if words(t)]
    n = len(held)
    total = sum(sum(c.values()) for _, c in held)
    holders = Counter(w for _, c in held for w in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in held:
            m = 100 - 90 + (90 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m))
                        for w in set(words(text)) if w in c)
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("bucket", [7, 8_192])
def test_best_documents_equal_a_full_scoring(spark, monkeypatch, bucket):
    monkeypatch.setattr(lexical_search, "ROWS_A_BUCKET", bucket)
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "été", "A-b", "x_y", "日本"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    documents = [(i, " ".join(draw.choices(vocabulary, weights, k=draw.choice([1, 5, 40, 300])))) for i in range(250)]
    documents += [(1000 + i, documents[3][1]) for i in range(30)]  # equal scores
    documents += [(2000, None), (2001, ""), (2002, "-- !!"), (2003, "w5 " * 100_000), (2004, "w59"), (2004, "w59")]
    items = [(i, " ".join(draw.choices(vocabulary, k=12))) for i in range(25)] + [(90, None), (91, "?"), (92, "unheard"), (93, "W59 w59")]
    found = lexical_search.search_documents(
        spark.createDataFrame([(*d, 1, "x") for d in documents], DOCUMENTS), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()) == expected(documents, items)


def test_blocks_of_items_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 10)
    rows = [(i, f"one{i} two") for i in range(6)]
    documents, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(rows, "item_id long, text string")
    found = lexical_search.search_documents(documents, items, 1).collect()
    assert {r["item_id"]: r["doc_id"] for r in found} == {i: i for i in range(6)}
    assert lexical_search.search_documents(documents.limit(0), items).count() == 0
    assert lexical_search.search_documents(documents, items.limit(0)).count() == 0
