"""How the sources of each language differ in their words, compared exactly for all pairs.

The counts form a matrix of sources and terms for each language, most of it zero. It is cut
into blocks of terms, and each block becomes a K-squared tree: a quadrant without counts is
one empty node. Two sources are compared by walking their parts of the tree together. Where
both are empty, all terms below have the same value, so it is computed once and multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbeta.llm.sizes import broadcast_if_small
from panelbeta.llm.terms import LETTERS, slices, split
from panelbeta.session import cut_lineage

SCALE = 1_000_000_000
# Terms of a block, and pairs of sources times terms that a block may hold.
BLOCK_TERMS = 4096
BLOCK_CELLS = 1 << 22


# ---------------------------------------------------------------------------
# One block


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * count / total) in whole numbers; three digits at a time, nothing overflows."""
    out = np.zeros(np.broadcast(count, total).shape, np.int64)
    rest = count
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def tree(filled: np.ndarray) -> list[np.ndarray]:
    """Levels of the K-squared tree (K = 2) of a matrix, from the cells to the root: which nodes hold a count."""
    levels = [filled]
    while levels[-1].size > 1:
        level = levels[-1]
        level = np.pad(level, [(0, n % 2) for n in level.shape])
        levels.append(level.reshape(level.shape[0] // 2, 2, level.shape[1] // 2, 2).any(axis=(1, 3)))
    return levels


def pair_distances(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Summed distance of all pairs of rows of ``counts``, as a symmetric matrix of whole numbers."""
    groups, terms = counts.shape
    out = np.zeros((groups, groups), np.int64)
    if not terms:
        return out
    both_empty = out.copy()
    share = shares(counts + 2, totals[:, None])
    number = np.arange(groups)
    levels = tree(counts > 0)
    # Nodes to visit: rows a and b, with a <= b, in columns c.
    a = b = c = np.zeros(1, np.int64)
    for height in range(len(levels) - 1, -1, -1):
        level = levels[height]
        busy = level[a, c] | level[b, c]
        width = np.minimum(terms, c + 1 << height) - (c << height)
        empty = np.zeros((level.shape[0],) * 2, np.int64)
        np.add.at(empty, (a[~busy], b[~busy]), width[~busy])
        both_empty += empty[np.ix_(number >> height, number >> height)]
        a, b, c = a[busy], b[busy], c[busy]
        if height:
            steps = np.array(np.meshgrid([0, 1], [0, 1], [0, 1])).reshape(3, 1, 8)
            a, b, c = (2 * np.stack([a, b, c])[:, :, None] + steps).reshape(3, -1)
            rows, columns = levels[height - 1].shape
            inside = (a <= b) & (b < rows) & (c < columns)
            a, b, c = a[inside], b[inside], c[inside]
    np.add.at(out, (a, b), distance(share[a, c], share[b, c]))
    unseen = shares(np.full(groups, 2), totals)
    out = np.triu(out + both_empty * distance(unseen[:, None], unseen), 1)
    return out + out.T


def _compare(key: tuple, rows: pa.Table) -> pa.Table:
    """Pair distances of one block: rows without a term list the sources, the others hold counts."""
    lang, _ = key
    listed = rows.filter(pc.is_null(rows.column("term")))
    cells = rows.filter(pc.is_valid(rows.column("term")))
    totals = np.empty(listed.num_rows, np.int64)
    totals[listed.column("number").to_numpy()] = listed.column("n").to_numpy()
    terms = cells.column("term").combine_chunks().dictionary_encode()
    counts = np.zeros((listed.num_rows, len(terms.dictionary)), np.int64)
    counts[cells.column("number").to_numpy(), terms.indices.to_numpy()] = cells.column("n").to_numpy()
    summed = pair_distances(counts, totals)
    a, b = np.nonzero(~np.eye(len(totals), dtype=bool))
    return pa.table({"lang": pa.repeat(lang, len(a)), "number": a, "other": b, "value": summed[a, b]})


# ---------------------------------------------------------------------------
# The whole corpus


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places and documents of each term by language and source, for each part of a task's texts."""
    for batch in batches:
        for part in slices(batch, "text"):
            found = split(part.column("text"), LETTERS)
            at = pa.array(found.row)
            table = pa.table(
                {
                    "lang": part.column("lang").take(at),
                    "source": part.column("source").take(at),
                    "term": found.names.take(pa.array(found.term)),
                    "n": found.times,
                    "docs": np.ones(len(at), np.int64),
                }
            )
            summed = table.group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
            yield from summed.rename_columns(table.column_names).to_batches()


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """Places ``n`` of every term by language and source, and ``n_lang`` in the whole language.

    Only terms that at least ``min_docs`` documents of the language hold are returned.
    """
    counted = docs.select("lang", "source", "text").mapInArrow(
        _count, "lang string, source string, term string, n long, docs long"
    )
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    sources = Window.partitionBy("lang", "term")
    whole = {"docs": F.sum("docs").over(sources), "n_lang": F.sum("n").over(sources)}
    return counted.withColumns(whole).where(F.col("docs") >= min_docs).drop("docs")


def _share(count: str, total: str) -> str:
    """:func:`shares` as an SQL expression, in decimals, so it can't overflow."""
    return f"1 + (CAST({count} + 2 AS DECIMAL(28, 0)) * {SCALE}) div {total}"


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).cast("int")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))


def divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the words of each source with those of the other sources and of the language.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls count as empty, other columns are
    ignored. Terms are runs of letters, and those that at least ``min_docs`` documents of a
    language hold are compared. A term with ``count`` places in a group of ``N`` places and
    ``V`` terms has the share ``p = 1 + floor(1e9 * (count + 2) / (N + 2 * V))``, and two
    shares p and q are ``floor((p - q)^2 / (p + q))`` apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has
    each other source of the language and the distance summed over all terms (0 if there are
    none), in as many rows as there are pairs. Part ``term`` has the ``top`` terms that the
    source uses more than the language does. The greatest value comes first, equal ones by
    item. Repeated rows count each time; an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    cells = cut_lineage(term_counts(docs, min_docs))

    in_source = cells.groupBy("lang", "source").agg(F.sum("n").alias("places"))
    terms = cells.select("lang", "term", "n_lang").distinct()
    in_lang = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("places_lang"))
    named = docs.select("lang", "source").distinct()
    lang = Window.partitionBy("lang")
    sources = cut_lineage(
        named.join(in_source, ["lang", "source"], "left")
        .join(in_lang, "lang", "left")
        .na.fill(0, ["places", "terms", "places_lang"])
        .withColumn("number", F.row_number().over(lang.orderBy("source")) - 1)
        .withColumn("sources", F.count("*").over(lang))
        .selectExpr(
            "lang", "source", "number", "places + 2 * terms AS total", "places_lang + 2 * terms AS total_lang",
            f"greatest(1, least({BLOCK_TERMS}, {BLOCK_CELLS} div (sources * sources))) AS width", "terms",
        )
        .selectExpr("*", "greatest(1, ceil(terms / width)) AS blocks")
    )
    listed = broadcast_if_small(sources, 200)
    known = cells.join(listed, ["lang", "source"])

    above = known.selectExpr(
        "lang", "source", "term AS item", f"{_share('n', 'total')} AS p", f"{_share('n_lang', 'total_lang')} AS q"
    ).where("p > q")
    above = above.selectExpr("lang", "source", "item", "((p - q) * (p - q)) div (p + q) AS value")

    # Every block lists all sources of its language, also those without any of its terms.
    each_block = sources.selectExpr(
        "lang", "explode(sequence(0, blocks - 1)) AS block", "number", "CAST(NULL AS STRING) AS term", "total AS n"
    )
    filled = known.selectExpr("lang", "pmod(xxhash64(term), blocks) AS block", "number", "term", "n")
    blocks = each_block.union(filled).groupBy("lang", "block")
    pairs = blocks.applyInArrow(_compare, "lang string, number long, other long, value long")
    pairs = pairs.groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))
    names = listed.select("lang", "number", "source")
    pairs = pairs.join(names, ["lang", "number"]).join(
        names.select("lang", F.col("number").alias("other"), F.col("source").alias("item")), ["lang", "other"]
    )
    return _ranked(pairs, "pair").union(_ranked(above, "term").where(F.col("rank") <= top))
