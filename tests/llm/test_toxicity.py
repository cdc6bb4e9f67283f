"""Toxicity chain: accuracy on texts kept from training, and odd rows."""

import random

import numpy as np
import pyarrow as pa

from panelbeta.llm import toxicity


def made_texts(count, seed):
    """Made-up word sequences; the ones marked toxic hold an invented insult in some form."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeilmnorst") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    rows = []
    for i in range(count):
        text = [rng.choice(words) for _ in range(rng.choice((5, 60, 900)))]
        good, toxic = rng.random() < 0.7, rng.random() < 0.25
        if not good:
            text = [w + "%%%" for w in text]
        if toxic:
            text[rng.randrange(len(text))] = "Zwuxig" + rng.choice(("", "er", "s!", "keit"))
        rows.append((i, " ".join(text), int(good), int(toxic)))
    return rows


def test_finds_one_word_in_texts_of_any_length(spark):
    schema = "doc_id long, text string, good int, toxic int"
    rows = made_texts(1200, 3)
    chain = toxicity.train(spark.createDataFrame(rows[:800], schema), ["good", "toxic"])
    got = {r.doc_id: r for r in toxicity.score(spark.createDataFrame(rows[800:], schema).repartition(3), chain).collect()}
    wrong = [i for i, _, good, toxic in rows[800:] if (got[i].p_toxic > 0.5) != toxic or (got[i].p_good > 0.5) != good]
    assert len(got) == 400 and len(wrong) <= 8


def test_odd_rows_and_empty_tables(spark):
    schema = "doc_id long, text string, toxic int, p_toxic string"
    rows = [(i, t, int(t == "bad word"), "x") for i, t in enumerate(["bad word", "good word"] * 60)]
    chain = toxicity.train(spark.createDataFrame([*rows, (900, None, 1, ""), (901, "bad", None, "")], schema), ["toxic"])
    odd = [(1, None, 0, ""), (None, "", 0, ""), (3, "bad " * 200000, 0, ""), (3, "good", 0, "")]
    got = toxicity.score(spark.createDataFrame(odd, schema), chain).collect()
    assert len(got) == 4 and all(0 <= r.p_toxic <= 1 for r in got)
    assert max(r.p_toxic for r in got if r.doc_id == 3) > 0.5
    empty = spark.createDataFrame([], schema)
    assert toxicity.score(empty, toxicity.train(empty, ["toxic"])).count() == 0


def test_words_are_read_to_their_end():
    def slots(text):
        return set(np.concatenate(toxicity._rows(pa.array([text]))).tolist())

    long = "a" * 20
    assert slots(long + "insult" + "xyz") != slots(long + "flower" + "xyz")
    assert slots("\u4e00" * 500 + "\u4e8c" + "\u4e00" * 500) != slots("\u4e00" * 1001)
