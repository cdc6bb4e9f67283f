"""SimHash groups against a brute-force comparison of all fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from panelbeta.llm import simhash


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_components(prints):
    parent = {d: d for d in prints}

    def find(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {d: find(d) for d in ids}


def test_fingerprint_by_definition():
    rng = random.Random(1)
    texts = ["", None, "one", "Two words", "É é x y z", "a\tb\x0bc\r\nd", "same same same same"]
    texts += [" ".join(rng.choice("abcdeÄF") for _ in range(n)) for n in (3, 4, 50, 400)]
    for text in texts:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_codewords_link_every_pair_within_two_bits():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    other = base.copy()
    for _ in range(2):
        other ^= np.uint64(1) << rng.integers(0, 64, len(base), dtype=np.uint64)
    one, many = simhash._keys(base, False), simhash._keys(other, True)
    assert set(zip(*one)) & set(zip(*many)) and {r for r, _ in set(zip(*one)) & set(zip(*many))} == set(range(3000))


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = {}
    for group in range(12):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice((1, 5, 300)))]
        for _ in range(9):
            copy = list(words)
            for _ in range(rng.choice((0, 0, 1, 2, 4))):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            texts[len(texts) * 7 + 3] = " ".join(copy)
    texts |= {1000: None, 1001: "", 1002: " \n"}
    rows = [(d, t, "clash") for d, t in texts.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(5)
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(df).collect()}
    prints = {d: plain_fingerprint(t) for d, t in texts.items()}
    assert {d: int(r.fingerprint, 16) for d, r in got.items()} == prints
    assert {d: r.component_id for d, r in got.items()} == plain_components(prints)
    assert len({r.component_id for r in got.values()}) < len(texts) - 20


def test_empty_table_and_missing_id(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = simhash.near_duplicate_groups(spark.createDataFrame([(None, "a b c"), (4, "a b c")], schema)).collect()
    assert {(r.doc_id, r.component_id) for r in rows} == {(None, None), (4, 4)}
    with pytest.raises(ValueError):
        simhash.near_duplicate_groups(spark.createDataFrame([], schema), max_bits=3)
