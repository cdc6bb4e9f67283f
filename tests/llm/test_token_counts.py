"""Token counts against the tokenizer itself."""

import os
import random

import pytest
from tokenizers import Tokenizer

from panelbeta.llm import token_counts
from panelbeta.llm.queries import tokenizer_file

TEXTS = [
    None,
    "",
    " \n\t ",
    "It's one TEST, isn't it? Ünïcode é ́x 12345",
    "a b c　d\x1ce\x85f",
    "<|endoftext|> joined<|startoftext|>words <|endof text|>",
    "漢字かな交じり文、空白なし。" * 300,
    "=" * 5000,
    "same same same same",
]


@pytest.mark.parametrize("common_bytes", [1, 400_000, 32 << 20])
def test_equals_the_tokenizer(spark, monkeypatch, common_bytes):
    """With all words rare, some common, and all common."""
    monkeypatch.setattr(token_counts, "COMMON_BYTES", common_bytes)
    rng = random.Random(3)
    texts = TEXTS + [" ".join(rng.choice(["the", "of", "Zebra", "x1", "naïve,"]) for _ in range(60)) for _ in range(30)]
    rows = [(i // 2, t, "extra") for i, t in enumerate(texts + texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string").repartition(5)
    found = token_counts.count_tokens(docs, tokenizer_file())
    plain = Tokenizer.from_file(tokenizer_file())
    wanted = [(i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_empty_table(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file()).count() == 0


def test_refuses_tokens_with_blanks(spark):
    other = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError):
        token_counts.count_tokens(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), other)
