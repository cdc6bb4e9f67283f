"""Removed passages against a direct search of every window in all earlier texts."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from panelbeta.llm import bytescan, repeats


def plain(texts, width):
    seen, out = {}, {}
    for doc, text in texts.items():
        data = (text or "").encode()
        for i in range(len(data) - width + 1):
            seen[data[i : i + width]] = min(doc, seen.get(data[i : i + width], doc))
    for doc, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if seen[data[i : i + width]] < doc:
                gone[i : i + width] = b"\1" * width
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans)
    return out


def corpus(rng):
    passages = ["".join(rng.choice("abcdé \n") for _ in range(rng.choice((20, 49, 50, 51, 90, 300)))) for _ in range(12)]
    texts = {}
    for i in range(80):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choice("abcdefghij ") for _ in range(rng.randrange(120))) for _ in range(rng.randrange(7))]
        texts[i * 13 % 97] = "".join(parts)
    return texts | {200: None, 201: "", 202: "x" * 300, 203: "x" * 70, 204: "ab" * 90, 205: texts[13]}


def test_pieces_hold_every_window_once(monkeypatch):
    monkeypatch.setattr(bytescan, "PIECE_BYTES", 173)
    texts = [t or "" for t in corpus(random.Random(8)).values()]
    found = []
    for piece in bytescan.pieces(pa.array(texts), 49):
        for row, a, b, skipped in zip(*piece[1:]):
            found += [(row, skipped + i, piece.data[a + i : a + i + 50].tobytes()) for i in range(b - a - 49)]
    data = [t.encode() for t in texts]
    assert sorted(found) == [(r, i, d[i : i + 50]) for r, d in enumerate(data) for i in range(len(d) - 49)]


@pytest.mark.parametrize("width", [12, 50, 100])
def test_equals_direct_search(spark, width):
    texts = corpus(random.Random(width))
    df = spark.createDataFrame([(d, t, "clash", 1) for d, t in texts.items()], "doc_id long, text string, kept string, start int")
    got = {r[0]: (bytes(r[1]), *r[2:]) for r in repeats.remove_repeats(df.repartition(6), width).collect()}
    assert got == plain(texts, width)


def test_shuffled_ranges_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BROADCAST_BYTES", -1)
    texts = corpus(random.Random(5))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r[0]: (bytes(r[1]), *r[2:]) for r in repeats.remove_repeats(df).collect()} == plain(texts, 50)


def test_empty_table_and_missing_id(spark):
    schema = "doc_id long, text string"
    assert repeats.remove_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = repeats.remove_repeats(spark.createDataFrame([(None, "a" * 90), (3, "a" * 90)], schema)).collect()
    assert {(r.doc_id, r.n_removed) for r in rows} == {(None, 0), (3, 0)}


def test_common_line_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_STRINGS", 20, raising=False)
    rng = random.Random(3)
    own = lambda: "".join(rng.choice("abcdefghij ") for _ in range(80))
    line = "Licensed under the terms that stand in the file next to this one, without any warranty."
    texts = {i: own() + line + own() for i in range(200)} | {i + 1000: t for i, t in corpus(rng).items()}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    largest, earliest = [], repeats._earliest

    def watched(strings, width):
        held = Counter()
        for row in strings.collect():
            held[row.bucket] += len(row.low) // 8
        largest.append(max(held.values()))
        return earliest(strings, width)

    monkeypatch.setattr(repeats, "_earliest", watched)
    assert {r[0]: (bytes(r[1]), *r[2:]) for r in repeats.remove_repeats(df).collect()} == plain(texts, 50)
    assert largest[0] < 200
