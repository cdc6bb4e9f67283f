"""The staged pipeline on the sample tables: each stage's decision takes effect."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from panelbeta.llm import leaks, repeats, simhash

TABLES = f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def test_stages_in_turn(spark, tmp_path):
    docs = spark.read.parquet(f"{TABLES}/documents.parquet")
    columns = docs.columns
    extra = [(10**6, None, "en", "s", 0), (10**6 + 1, "12 ?!", "en", "s", 5)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, TABLES).write.parquet(str(tmp_path / name))
        docs = kept[name] = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or docs.columns == columns
    assert kept["language"].where("doc_id >= 1000000").count() == 0
    one = simhash.near_duplicate_groups(kept["near duplicates"])
    assert one.groupBy("component_id").count().where("count > 1").count() == 0
    assert repeats.remove_repeats(kept["repeated passages"]).agg(F.sum("n_removed")).first()[0] < 2000
    benchmark = spark.read.parquet(f"{TABLES}/benchmark.parquet")
    assert leaks.find_leaks(kept["benchmark passages"], benchmark).count() == 0
    left = kept["benchmark passages"].count()
    assert kept["packing"].select("doc_id").distinct().count() == left > 0
    full = kept["packing"].groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert full.where("n <> 2048").count() <= 1
