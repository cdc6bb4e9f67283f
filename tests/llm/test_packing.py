"""Packed pieces rebuild the exact token stream of every document."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from panelbeta.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


def texts():
    rng = random.Random(4)
    alphabet = "aab cde ÉßΣς ﬁ 中文\n\t\r\x1c\x85 　'st'll12.,!é ́<|>%"
    made = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(200))) for _ in range(300)]
    made += ["".join(rng.choice("aZéÀßÿ×÷µªſ.,!'`_<|>-~1 ") for _ in range(rng.randrange(60))) for _ in range(500)]
    marks = ["<|endoftext|>", "a<|startoftext|>b c", "x <|endoftext|>y"]
    return [None, "", " ", "\n", "Hello  World\nagain", "ΟΔΟΣ ΟΔΟΣ.", *marks, *made, "word " * 6000, "z" * 5000]


def test_words_encode_like_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "SLICE_BYTES", 999)
    with open(FILE, encoding="utf-8") as file:
        own = packing.WordTokenizer(file.read())
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts()]
    assert [x.tolist() for x in own.encode(pa.array(texts()))] == expected


def test_round_trip(spark, tokenizer):
    rows = [(i, t, 0) for i, t in enumerate(texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(7)
    pieces = packing.pack(df, FILE, length=256).orderBy("sequence_id", "offset").collect()
    place, streams = 0, {}
    for p in pieces:
        assert (p.sequence_id, p.offset) == divmod(place, 256)
        assert p.start == len(streams.setdefault(p.doc_id, []))
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        streams[p.doc_id] += ids
        place += p.length
    assert streams == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows}
    assert all(p.doc_tokens == len(streams[p.doc_id]) for p in pieces)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert packing.pack(spark.createDataFrame([], schema), FILE).count() == 0
    rows = packing.pack(spark.createDataFrame([(None, None), (1, "a"), (1, "a")], schema), FILE).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 1), (1, 2), (1, 2)]
