"""Preparation of a text corpus for language-model training, stage by stage.

Each stage works on the documents that the one before it kept. Rows without an id stay until
packing, repeated rows are treated like copies, an empty table gives an empty result, and all
columns of ``documents`` are carried up to the last stage. The table between two
stages is written to shared storage, so a stage never runs again because a later one
lost an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbeta.llm import language, leaks, packing, repeats, simhash
from panelbeta.llm.queries import tokenizer_file
from panelbeta.llm.sizes import without_documents
from panelbeta.session import shared_path
from panelbeta.sources.tables import read_table

# Below this chance a text is as good as in no known language.
LEAST_CHANCE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose most likely language has a chance below ``LEAST_CHANCE``."""
    found = language.identify(docs.select("doc_id", "text"), language.train(docs))
    rejected = (F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < LEAST_CHANCE)
    return without_documents(docs, found.where(rejected))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    groups = simhash.near_duplicate_groups(docs, 3, 2)
    return without_documents(docs, groups.where("doc_id <> component_id"))


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes and more that an earlier document holds already.

    Characters that a cut has split are left out as well, and so are replacement characters
    (U+FFFD) of a text that loses a passage.
    """
    carried = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = repeats.remove_repeats(docs, 50, carried)
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(whole)
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_documents(docs, leaks.find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences of 2048 token ids."""
    return packing.pack(docs, tokenizer_file(), 2048)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", new_passages),
    ("benchmark passages", no_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages and return the packed sequences."""
    folder = shared_path(spark, "corpus_pipeline", uuid.uuid4().hex)
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
