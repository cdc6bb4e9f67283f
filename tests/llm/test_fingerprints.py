"""I-Match fingerprints and the global order they are compared in."""

import hashlib
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from panelbeta.llm import imatch, queries
from panelbeta.llm.neighbours import BUCKET, GUEST, PLACE, in_order


def test_successors_in_global_order(spark):
    rng = random.Random(5)
    for ids in ([], [7], [None, 3, 3, 10**15], rng.sample(range(10**12), 400) + [-5, 0]):
        df = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "id long, n long").repartition(5)
        placed = in_order(df, "id", "n").withColumn("next", F.lead("id").over(Window.partitionBy(BUCKET).orderBy(PLACE)))
        got = sorted((r.id is not None, r.id or 0, r.n, r.next) for r in placed.where(~F.col(GUEST)).collect())
        order = sorted(ids, key=lambda i: (i is not None, i or 0))
        assert [r[3] for r in got] == order[1:] + order[:1]


def test_edited_texts_and_likeness(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    got = {r.doc_id: r for r in queries.document_fingerprints(spark, tables).collect()}
    ids = sorted(docs)
    same = {}
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, half = docs[i], len(docs[i]) // 2
        changed = text[: len(text) - half] + docs[following][:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert same.setdefault(text, got[i].fingerprint) == got[i].fingerprint
        assert text != changed or got[i].near_edited == 1
    mean = lambda name: sum(getattr(r, name) for r in got.values()) / len(got)
    assert mean("near_edited") > 0.1 + mean("near_next")


def test_lexicon_and_odd_texts(spark):
    rows = [(i, f"common word{i % 5} only{i}") for i in range(50)] + [(90, None), (91, ""), (92, "COMMON, word1!"), (92, "Word1 common")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, term string")
    words = imatch.lexicon(docs, 0.05, 0.5)
    assert words.count() == 5
    got = imatch.fingerprints(docs.withColumn("n", F.monotonically_increasing_id()), words, ["doc_id", "n"]).collect()
    signatures = {}
    for r in got:
        signatures.setdefault(r.doc_id, []).append(tuple(r.signature))
    assert len(got) == 54 and signatures[92][0] == signatures[92][1] == signatures[1][0] == signatures[6][0] != signatures[2][0]
    assert signatures[90] == signatures[91] and set(signatures[90][0]) == {imatch.NO_TERM}
    assert imatch.lexicon(docs.limit(0)).count() == 0


def test_much_copied_and_rare_texts_are_told_apart(spark):
    # Made-up words: two texts that make up most of the rows, near copies of a third, and texts that share no term.
    copied = [" ".join(f"{side}{i}" for i in range(40)) for side in ("left", "right")]
    near = [" ".join(f"near{i}" for i in range(40)) + f" own{i}" for i in range(20)]
    rare = ["alone", "single", "?!", "...", ""]
    texts = 60 * copied + [f"{text} more" for text in copied] + near + rare
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = imatch.lexicon(docs)
    assert words.count() == 81
    prints = imatch.fingerprints(docs, words, ["doc_id"])
    pairs = prints.alias("a").join(prints.alias("b"), F.col("a.doc_id") < F.col("b.doc_id"))
    alike = {(r[0], r[1]): r[2] for r in pairs.select("a.doc_id", "b.doc_id", imatch.likeness(F.col("a.signature"), F.col("b.signature"))).collect()}
    assert alike[0, 2] == alike[1, 3] == 1 and alike[0, 1] == 0
    assert 0.5 < alike[122, 123] < 1
    assert all(alike[i, j] == 0 for j in range(142, 147) for i in range(122, j) if i >= 142 or i == 122)
