"""Language model: held-out accuracy on the sample tables and defined results for odd texts."""

import os

from pyspark.sql import functions as F

from panelbeta.llm import language, queries

TABLES = f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def test_held_out_accuracy(spark):
    found = queries.document_languages(spark, TABLES)
    docs = spark.read.parquet(f"{TABLES}/documents.parquet").select("doc_id", "lang")
    row = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert row[0] > 0.98 and row[1] > 100
    assert found.count() == docs.count()


def test_grams_of_cut_texts_are_those_of_whole_ones(monkeypatch):
    text = "Étude des langues naturelles " * 40
    whole = next(language.grams([text]))
    monkeypatch.setattr(language, "CHUNK", 97)
    cut = list(language.grams(["x", text]))
    for n in range(len(language.ORDERS)):
        parts = [g.slots[n][a:b].tolist() for g in cut for r, a, b in zip(g.row, g.start, g.end) if r == 1]
        assert sum(parts, []) == whole.slots[n][: len(text)].tolist()


def test_odd_rows(spark):
    rows = [(1, "the cat sat on the mat", "en", 0.1), (2, "le chat est sur le tapis", "fr", 0.2), (3, None, "en", 0.3), (None, "the dog", None, 0.4)]
    rows += [(10 + i, t, l, 0.0) for i in range(30) for t, l in (("the dog and the cow ran", "en"), ("la vache et le chien", "fr"))]
    schema = "doc_id long, text string, lang string, score double"
    model = language.train(spark.createDataFrame(rows, schema))
    texts = [(1, "the dog", "", 9.0), (2, None, "", 9.0), (3, "", "", 9.0), (4, "123 !?", "", 9.0), (5, "le chien", "", 9.0)]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(texts, schema), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "und", "und", "und", "fr"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[2].score == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.train(empty)
    assert language.identify(empty, model).count() == 0
    some = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    assert language.identify(some, model).first().lang_pred == "und"
