"""Corpus jobs over a folder of tables: ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each job applies one operator of this package to a whole table and reduces texts and
files in its result to lengths and digests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelbeta.llm import (
    archive,
    divergence,
    html_text,
    imatch,
    language,
    leaks,
    packing,
    repeats,
    search,
    simhash,
    token_counts,
    toxicity,
    urls,
)
from panelbeta.llm.neighbours import BUCKET, GUEST, PLACE, in_order
from panelbeta.llm.samples import bounded_sample
from panelbeta.session import shared_path
from panelbeta.sources.tables import read_table

URL_RULES = [
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]

# Chance from which a document counts as toxic; missing one is worse than a second look.
TOXIC_CHANCE = 0.35


def tokenizer_file() -> str:
    """The tokenizer of the corpus jobs, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 token ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file(), 2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups: three-word shingles, links of at most two fingerprint bits."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), 3, 2)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page; pages of one host share a template."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    host = urls.host_of(F.col("url"))
    texts = html_text.extract(pages, F.when(host != "", host))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with up to a tenth of it edited."""
    return leaks.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), 0.1)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """I-Match fingerprints of every document and of an edited version, and how alike they are.

    The edited text has its second half replaced by the beginning of the next document, which
    shows how far a fingerprint withstands edits; the likeness to the next document itself
    shows how well it tells different texts apart.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed = in_order(docs.withColumn("hash", F.xxhash64("text")), "doc_id", "hash")
    following = Window.partitionBy(BUCKET).orderBy(PLACE)
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.left("text", size - half), F.left("next", half))
    versions = F.array(F.struct(F.lit(0).alias("version"), "text"), F.struct(F.lit(1).alias("version"), edited.alias("text")))
    texts = placed.withColumn("next", F.coalesce(F.lead("text").over(following), F.lit(""))).select(
        BUCKET, PLACE, GUEST, "doc_id", F.inline(versions)
    )
    carried = {"n_chars": F.char_length("text").cast("long"), "sha256": F.when(F.col("version") == 1, F.sha2("text", 256))}
    prints = imatch.fingerprints(texts, imatch.lexicon(docs), [BUCKET, PLACE, GUEST, "doc_id", "version"], carried)
    rows = Window.partitionBy(BUCKET).orderBy(PLACE, "version")
    later = {
        "edited": F.lead("signature").over(rows),
        "edited_sha256": F.lead("sha256").over(rows),
        "next": F.lead("signature", 2).over(rows),
    }
    return prints.withColumns(later).where(~F.col(GUEST) & (F.col("version") == 0)).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        imatch.written(F.col("signature")).alias("fingerprint"),
        imatch.written(F.col("edited")).alias("edited_fingerprint"),
        imatch.likeness(F.col("signature"), F.col("edited")).alias("near_edited"),
        imatch.likeness(F.col("signature"), F.col("next")).alias("near_next"),
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, so that it can test the model: one in five."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a model that has learned from the others' labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so, if any."""
    judged = urls.judge(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "p_allow")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that the chain of quality and toxicity models takes for toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("good"), "toxic").dropna()
    # The sample is drawn from the labels, so that only the texts it needs leave their tasks.
    chosen = F.broadcast(bounded_sample(labels, "doc_id", toxicity.MAX_ROWS))
    chain = toxicity.train(docs.join(chosen, "doc_id"), ["good", "toxic"])
    return toxicity.score(docs, chain).where(F.col("p_toxic") >= TOXIC_CHANCE).select("doc_id", "p_toxic", "p_good")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record, read the archive back and describe its records."""
    path = shared_path(spark, "page_archive", uuid.uuid4().hex)
    archive.write(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), path)
    records = archive.read(spark, path)
    return records.select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        archive.base32(F.sha1("payload")).alias("payload_digest"),
        archive.header_field("WARC-Type").alias("record_type"),
        "refers_to",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when 50-byte strings of earlier documents are cut out."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), 50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and which words set each apart."""
    return divergence.divergence(read_table(spark, tables_dir, "documents"), min_docs=10, top=10)


def documents_like_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by their terms."""
    return search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), 10)
