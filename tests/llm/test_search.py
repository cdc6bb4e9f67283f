"""Search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from panelbeta.llm import search


def terms_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def plain(docs, items, top):
    held = [(i, terms_of(t)) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, all_terms = len(held), sum(c.total() for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 10 + 90 * c.total() * n_docs // all_terms
            score = 0
            for t in terms_of(text):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                score += w * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def random_text(rng, words, most):
    return " ".join(rng.choice(words) for _ in range(rng.randint(0, most)))


@pytest.mark.parametrize("block, long", [(3, 512), (64, 512), (8, 10)])
def test_equals_scoring_all(spark, monkeypatch, block, long):
    """With small and large blocks, and with most documents scored at once."""
    monkeypatch.setattr(search, "BLOCK_DOCS", block)
    monkeypatch.setattr(search, "LONG", long)
    rng = random.Random(block)
    words = ["The", "of", "9a", "Ärger"] * 8 + [f"w{n}" for n in range(80)]
    docs = [(n, random_text(rng, words, rng.choice([3, 30, 200]))) for n in range(400)]
    docs += [(rng.randint(0, 900), docs[5][1]) for _ in range(60)] + [(901, None), (902, "--"), (None, "w1 w2"), (7, docs[7][1])]
    items = [(n, random_text(rng, words, 12)) for n in range(25)] + [(50, None), (51, "absent"), (52, "w1"), (52, "w1"), (53, docs[5][1])]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, query string").repartition(4)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, search.search(frame, asked, 10).collect()), key=str) == plain(docs, items, 10)


def test_queries_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BYTES", 20)
    docs = [(n, f"a{n % 5} b{n % 3} c") for n in range(40)]
    items = [(n, f"a{n} b{n}") for n in range(9)]
    frame, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, search.search(frame, asked, 3).collect()), key=str) == plain(docs, items, 3)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(none, items).count() == 0
    assert search.search(items.withColumnRenamed("item_id", "doc_id"), items.where("false")).count() == 0
