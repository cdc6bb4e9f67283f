"""Benchmark passages against a direct edit-distance search."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from panelbeta.llm import leaks
from panelbeta.llm.bytescan import pieces


def fewest_edits(text, passage):
    """Sellers' algorithm over the whole text."""
    cost = list(range(len(passage) + 1))
    best = cost[-1]
    for c in text:
        before, cost[0] = cost[0], 0
        for i, p in enumerate(passage, 1):
            before, cost[i] = cost[i], min(cost[i] + 1, cost[i - 1] + 1, before + (p != c))
        best = min(best, cost[-1])
    return best


def edited(rng, text, edits):
    letters = list(text)
    for _ in range(edits):
        i = rng.randrange(len(letters))
        rng.choice((lambda: letters.__setitem__(i, "q"), lambda: letters.pop(i), lambda: letters.insert(i, "k")))()
    return "".join(letters)


def test_equals_direct_search(spark):
    rng = random.Random(11)
    made = lambda n: "".join(rng.choice("abcde fgh") for _ in range(n))
    items = [(i, made(n)) for i, n in enumerate((60, 81, 100, 30, 12, 200))] + [(6, "tiny"), (7, None)]
    docs = []
    for i in range(60):
        _, passage = items[i % 6]
        docs.append((i, made(rng.randrange(150)) + edited(rng, passage, rng.choice((0, 1, 4, 9, 20))).upper() + made(40)))
    docs += [(90, None), (91, ""), (None, items[0][1])]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, start int").repartition(4)
    got = {(r.doc_id, r.item_id): r.edits for r in leaks.find_leaks(df, spark.createDataFrame(items, "item_id long, text string"), 0.1).collect()}
    known = leaks.passages([t for _, t in items[:6]], 0.1)
    fold = lambda t: bytes(leaks.FOLD[np.frombuffer(t.encode(), np.uint8)])
    expected = {}
    for doc_id, text in docs:
        for i in range(6):
            edits = fewest_edits(fold(text or ""), bytes(known.data[i]))
            if edits <= known.budget[i]:
                expected[doc_id, i] = edits
    assert got == expected and len(got) > 20


def test_long_passages_texts_and_empty_tables(spark):
    rng = random.Random(4)
    long = " ".join(str(rng.randrange(10**6)) for _ in range(3000))
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "x " * 700000 + long), (2, long[:3000])], schema)
    items = spark.createDataFrame([(5, long)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.edits) for r in leaks.find_leaks(docs, items).collect()] == [(1, 5, 0)]
    assert leaks.find_leaks(docs, items.limit(0)).count() == 0
    assert leaks.find_leaks(docs.limit(0), items).count() == 0


def test_runs_of_one_character_equal_direct_search(monkeypatch):
    """Rulers and table gaps, also when their counts are spread over many slices."""
    rng = random.Random(8)
    word = lambda: rng.choice(["alpha", "beta", " " * rng.randrange(1, 30), "-" * rng.randrange(1, 30), "0 1 ", "delta"])
    passages = ["".join(word() for _ in range(9)) + "the end" for _ in range(6)]
    texts = []
    for i in range(30):
        texts.append("".join(word() for _ in range(12)) + edited(rng, passages[i % 6], rng.choice((0, 2, 5, 12))) + " " * 40)
    known = leaks.passages(passages, 0.1)
    expected = {}
    for row, text in enumerate(texts):
        for i, passage in enumerate(passages):
            edits = fewest_edits(text.encode(), passage.encode())
            if edits <= known.budget[i]:
                expected[row, i] = edits
    assert len(expected) > 15
    for size in (11, leaks.SLICE):
        monkeypatch.setattr(leaks, "SLICE", size)
        got = {}
        for piece in pieces(pa.array(texts), 4 * leaks.SEGMENT_BYTES):
            for row, item, _, _, edits in leaks._matches(piece, known):
                got[row, item] = min(edits, got.get((row, item), edits))
        assert got == expected


def test_memory_stays_bounded_on_a_megabyte_of_blanks():
    rng = random.Random(5)
    passages = [" ".join(str(rng.randrange(999)) for _ in range(20)) + " " * 200 + "end" for _ in range(20)]
    known = leaks.passages(passages, 0.1)
    (piece,) = pieces(pa.array([" " * 900_000 + passages[3]]), 4 * leaks.SEGMENT_BYTES)
    tracemalloc.start()
    assert {item for _, item, *_ in leaks._matches(piece, known)} == {3}
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 200 << 20
