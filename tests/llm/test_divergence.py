"""Source comparison against a direct count in Python's unbounded whole numbers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelbeta.llm import divergence


def plain(rows, min_docs, top):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in [[v or "" for v in row[:3]] for row in rows]:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def share(count, n):
            return {t: 1 + 10**9 * (count[t] + 2) // (n + 2 * len(kept)) for t in kept}

        p = {s: share(counts[lang, s], sum(counts[lang, s][t] for t in kept)) for s in sources}
        q = share(whole, sum(whole[t] for t in kept))

        def apart(a, b):
            return (a - b) ** 2 // (a + b)

        for s in sources:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            own = [(-apart(p[s][t], q[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return out


def texts(rng, n):
    words = [f"{a}{b}" for a in "abcdéZ" for b in "xyzÅ"]
    for i in range(n):
        lang = rng.choice(["en", "en", "fr", None])
        text = " ".join(rng.choice(words[: rng.choice([3, 24])]) for _ in range(rng.choice([1, 5, 80])))
        yield rng.choice([text, text + "-1A_b\x00c", None, ""]), lang, rng.choice(["s1", "s2", "s3", "s4", None, "S"]), i


@pytest.mark.parametrize("block_terms", [4, 4096])
def test_equals_direct_count(spark, monkeypatch, block_terms):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block_terms)
    rows = [*texts(random.Random(5), 300), ("no kept terms here", "xx", "a", 1), (None, "xx", "b", 2), ("", "alone", "a", 3)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, number int").repartition(6)
    found = divergence.divergence(docs, 10, 5).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain(rows, 10, 5)


def test_empty_table(spark):
    assert divergence.divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_tree_comparison_of_sparse_counts():
    rng = np.random.default_rng(2)
    for groups, terms in [(1, 5), (2, 1), (7, 300), (20, 33)]:
        counts = rng.integers(0, 9, (groups, terms)) * (rng.random((groups, terms)) < 0.1)
        totals = counts.sum(axis=1) + 2 * terms
        p = [[1 + 10**9 * (int(c) + 2) // int(n) for c in row] for row, n in zip(counts, totals)]
        wanted = [[sum((x - y) ** 2 // (x + y) for x, y in zip(a, b)) for b in p] for a in p]
        assert divergence.pair_distances(counts, totals).tolist() == wanted


def test_shares_of_counts_beyond_64_bits():
    count, total = 8 * 10**12, 9 * 10**12 + 7
    assert divergence.shares(np.array([count]), np.array([total]))[0] == 1 + 10**9 * count // total
