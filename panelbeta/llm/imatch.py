"""I-Match document fingerprints, made with DataFrame operations only.

Terms that very many or very few documents use say little about what a document is a copy
of. The lexicon keeps the terms between, by their inverse document frequency. A document's
distinct lexicon terms are sorted and hashed, once for each of several random subsets of
the lexicon: an edit changes only the hashes of subsets that hold an edited term, so the
share of equal hashes tells how alike two documents are. A document without any lexicon
term is told by all of its terms instead, in the same subsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbeta.llm.sizes import broadcast_if_small
from panelbeta.session import cut_lineage

# A subset keeps one lexicon term in so many; documents of any length have some that suit them.
SUBSET_RATES = (8, 32, 128, 512)
SUBSETS_PER_RATE = 8
# Hash of an empty list of terms.
NO_TERM = 42
# Stands for a document as such, so that documents without lexicon terms keep their row.
ANY_TERM = 0
# Characters of a subset's hash in a written fingerprint.
DIGITS = 8


def terms(text: Column) -> Column:
    """Distinct words of a text in lower case, and an empty one."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower(text), r"[^\p{L}\p{N}]+")))


def term_id(term: Column) -> Column:
    return F.when(term == "", F.lit(ANY_TERM).cast("long")).otherwise(F.xxhash64(term))


def lexicon(docs: DataFrame, least_share: float = 0.001, most_share: float = 0.1) -> DataFrame:
    """``term`` (hashed) of every term that the given shares of all different texts hold.

    Copies of a text count as one, so that a much copied text keeps its terms. Null texts
    are empty ones. A term must be in two different texts at least. The lexicon has at most
    (mean distinct terms of a text) / ``least_share`` rows, however large the corpus is.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))
    copied = cut_lineage(texts.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1"))
    # The shares of all copies of a text add up to one.
    share = F.coalesce(1 / F.col("copies"), F.lit(1.0)).alias("share")
    shared = texts.join(broadcast_if_small(copied, 16), "digest", "left").select("text", share)
    held = shared.select("share", F.explode(terms(F.col("text"))).alias("term")).select("share", term_id(F.col("term")).alias("term"))
    counts = cut_lineage(held.groupBy("term").agg(F.round(F.sum("share")).cast("long").alias("texts")))
    everything = counts.where(F.col("term") == ANY_TERM).agg(F.coalesce(F.sum("texts"), F.lit(0))).first()[0]
    inside = F.col("texts").between(max(2, least_share * everything), max(2, most_share * everything))
    return counts.where(inside & (F.col("term") != ANY_TERM)).select("term")


def signature(found: Column) -> Column:
    """A hash of the given sorted terms for each lexicon subset; ``NO_TERM`` where it has none."""

    def held(rate: int, number: int, bit: int) -> Column:
        return F.filter(found, lambda term: F.shiftright(term, bit).bitwiseAND(F.lit(rate - 1)) == number)

    # Subsets of one rate are disjoint; each rate looks at bits of its own.
    return F.array(
        *(F.xxhash64(held(rate, k, 10 * i)) for i, rate in enumerate(SUBSET_RATES) for k in range(SUBSETS_PER_RATE))
    )


def fingerprints(texts: DataFrame, words: DataFrame, keys: list[str], carried: dict[str, Column] | None = None) -> DataFrame:
    """Signatures of the whole ``text`` of every row: ``keys``, ``carried`` columns, ``signature``.

    ``keys`` name columns that tell the rows apart (rows equal in all of them are taken
    together), ``words`` is a ``lexicon``. A null text is an empty one. The signature of a text
    with no term of the lexicon is made from all of its terms, or from the text as it stands
    if that has no terms; only empty texts have ``NO_TERM`` everywhere.
    """
    carried = carried or {}
    split = texts.select(*keys, F.coalesce("text", F.lit("")).alias("text")).withColumn("words", terms(F.col("text")))
    exploded = split.select(*keys, "text", "words", F.explode("words").alias("word"))
    every = F.when(F.size("words") == 1, F.array("text")).otherwise(F.col("words"))
    carried = carried | {"every": every}
    # What is carried is worked out on one row of each text, so the others stay narrow.
    once = {name: F.when(F.col("word") == "", value) for name, value in carried.items()}
    rows = exploded.select(*keys, term_id(F.col("word")).alias("term"), *(value.alias(name) for name, value in once.items()))
    known = words.union(words.sparkSession.range(1).select(F.lit(ANY_TERM).cast("long")))
    kept = rows.join(broadcast_if_small(cut_lineage(known), 16), "term")
    grouped = kept.groupBy(*keys).agg(
        F.array_sort(F.collect_set(F.when(F.col("term") != ANY_TERM, F.col("term")))).alias("found"),
        *(F.max(name).alias(name) for name in carried),
    )
    hashed = F.array_sort(F.transform(F.array_remove("every", ""), lambda term: F.xxhash64(term)))
    chosen = F.when(F.size("found") == 0, hashed).otherwise(F.col("found"))
    told = grouped.withColumn("found", chosen)
    return told.withColumn("signature", signature(F.col("found"))).drop("found", "every")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either text has terms in; 1 for equal texts."""
    pairs = F.zip_with(a, b, lambda x, y: F.when((x == NO_TERM) & (y == NO_TERM), None).otherwise((x == y).cast("int")))
    told = F.filter(pairs, lambda p: p.isNotNull())
    equal = F.size(F.filter(told, lambda p: p == 1))
    return F.when(F.size(told) == 0, F.lit(1.0)).otherwise(equal / F.size(told))


def written(found: Column) -> Column:
    """A signature as text: eight hexadecimal digits for each subset."""
    return F.concat_ws("", F.transform(found, lambda h: F.lower(F.lpad(F.right(F.hex(h), F.lit(DIGITS)), DIGITS, "0"))))
