"""URL filtering: explicit host and path rules first, gradient-boosted trees for the rest.

The trees see lexical features of a URL only and are trained from URLs whose verdict is
known, here those that a rule decides.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbeta.llm.samples import bounded_sample
from panelbeta.llm.sizes import broadcast_if_small
from panelbeta.session import cut_lineage

FEATURES = (
    "url_length host_length path_length depth labels digit_ratio host_digit_ratio hyphens entropy parameters "
    "query_length fragment suffix_share suffix_count"
).split()
# A suffix's share of allowed URLs starts from this many URLs of the overall share.
PRIOR_URLS = 20


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to a slash, question mark or hash, in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    cases = []
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        cases.append(F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*cases) if cases else F.lit(None).cast("struct<rule: string, verdict: string>")


def _entropy(text: Column) -> Column:
    """Bits per character of a text."""
    size = F.greatest(F.char_length(text), F.lit(1)).cast("double")
    count = lambda c: (F.char_length(text) - F.char_length(F.replace(text, c))) / size
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, c: total - F.when(c == "", 0.0).otherwise(count(c) * F.log2(count(c))))


def _lexical(urls: DataFrame) -> DataFrame:
    """``urls`` (``url``, ``host``, ``path``) with every feature but the suffix statistics."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    digits = lambda c: F.char_length(F.regexp_replace(c, "[^0-9]", "")) / F.greatest(F.char_length(c), F.lit(1))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    features = {
        "url_length": F.char_length(url),
        "host_length": F.char_length(host),
        "path_length": F.char_length(path),
        "depth": F.size(F.filter(F.split(path, "/"), lambda p: p != "")),
        "labels": F.size(F.split(host, r"\.")),
        "digit_ratio": digits(url),
        "host_digit_ratio": digits(host),
        "hyphens": F.char_length(url) - F.char_length(F.replace(url, F.lit("-"))),
        "entropy": _entropy(url),
        "parameters": F.size(F.filter(F.split(query, "&"), lambda p: p != "")),
        "query_length": F.char_length(query),
        "fragment": url.contains("#"),
    }
    columns = {name: value.cast("double") for name, value in features.items()}
    return urls.withColumns(columns | {"suffix": F.substring_index("host", ".", -1)})


class UrlModel(NamedTuple):
    """Trees, the statistics of each host suffix and the values of unseen suffixes.

    ``trees`` is None if the known verdicts were all alike; ``only`` is then the answer.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame | None
    share: float
    only: str


def _with_suffixes(urls: DataFrame, suffixes: DataFrame, share: float) -> DataFrame:
    joined = urls.join(broadcast_if_small(suffixes, 64), "suffix", "left")
    return joined.fillna({"suffix_share": share, "suffix_count": 0.0})


def train(known: DataFrame, max_rows: int = 10000, rounds: int = 15) -> UrlModel:
    """Fit trees on rows with ``url``, ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).

    Suffix statistics cover all rows; the trees are grown on about ``max_rows`` of them.
    """
    suffix = F.substring_index("host", ".", -1).alias("suffix")
    allowed = (F.col("verdict") == "allow").cast("double")
    counts = cut_lineage(known.groupBy(suffix).agg(F.sum(allowed).alias("allowed"), F.count("*").cast("double").alias("suffix_count")))
    good, total = counts.agg(F.sum("allowed"), F.sum("suffix_count")).first()
    if not total or good in (0, total):
        return UrlModel(None, None, 0.0, "block" if total and not good else "allow")
    share = good / total
    suffixes = counts.select(
        "suffix", ((F.col("allowed") + PRIOR_URLS * share) / (F.col("suffix_count") + PRIOR_URLS)).alias("suffix_share"), "suffix_count"
    )
    sample = _with_suffixes(_lexical(bounded_sample(known, "url", max_rows)), suffixes, share)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample.withColumn("label", allowed))
    trees = GBTClassifier(maxIter=rounds, maxDepth=4, seed=7).fit(cut_lineage(assembled.select("features", "label")))
    return UrlModel(trees, suffixes, share, "")


def judge(urls: DataFrame, rules: list[Rule], max_rows: int = 10000) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and ``p_allow`` for every row.

    A fitting rule decides; the longest one wins and is named in ``rule``. All other URLs
    are judged by trees trained on those with a rule. Null, empty and malformed URLs have an
    empty host and path and are judged like any other. Columns named like the new ones are
    replaced; if no rule fits any URL, all are allowed.
    """
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict", "p_allow")]
    parts = urls.select(F.struct(*kept).alias("row"), "url").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    known = ruled.where("fit is not null").select("url", "host", "path", F.col("fit.verdict").alias("verdict"))
    model = train(known, max_rows)
    if model.trees is None:
        chance = F.lit(1.0 if model.only == "allow" else 0.0)
        scored = ruled
    else:
        features = _with_suffixes(_lexical(ruled), model.suffixes, model.share)
        scored = model.trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features))
        chance = vector_to_array("probability")[1]
    verdict = F.coalesce("fit.verdict", F.when(chance >= 0.5, "allow").otherwise("block"))
    return scored.select("row.*", "host", "path", "fit.rule", verdict.alias("verdict"), chance.alias("p_allow"))
