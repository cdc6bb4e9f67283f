"""The best documents for each of many queries, found exactly without scoring every document.

Scores are BM25 in whole numbers. Each task indexes the documents it reads: every term has a
list of its documents, in which similar ones stand together, cut into blocks. A block's
summary holds for each term the greatest weight that any of its documents has. What the
summary scores for a query is thus a bound for all of them, and the block is skipped if even
that can't reach the best documents found so far. The tasks' best are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbeta.llm.sizes import broadcast_if_small
from panelbeta.llm.terms import LETTERS_AND_DIGITS, slices, split
from panelbeta.session import cut_lineage

# Text of the queries that one pass over the documents answers.
QUERY_BYTES = 32 << 20
# Documents of a block. One with more terms than LONG would make any summary useless and is scored at once.
BLOCK_DOCS = 64
LONG = 512
# Random directions that tell whether two documents are similar.
DIRECTIONS = 16


# ---------------------------------------------------------------------------
# Term vectors


def term_vectors(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Per document with a term: ``n_terms`` with repeats, and the ``vocabulary`` terms it holds.

    ``terms`` and ``times`` are little-endian 32-bit numbers: places in ``vocabulary``, and
    how often each occurs in the document.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(known.value, pa.string())
        for batch in batches:
            for part in slices(batch, "text"):
                found = split(part.column("text"), LETTERS_AND_DIGITS)
                n_terms = np.bincount(found.row, found.times, part.num_rows).astype(np.int64)
                place = pc.index_in(found.names, wanted).fill_null(-1).to_numpy(zero_copy_only=False)[found.term]
                held = place >= 0
                edges = np.searchsorted(found.row[held], np.arange(part.num_rows + 1)).astype(np.int32) * 4
                columns = [part.column("doc_id"), pa.array(n_terms)]
                for values in (place[held], found.times[held]):
                    data = pa.py_buffer(np.ascontiguousarray(values, "<i4"))
                    columns.append(pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(edges), data]))
                vectors = pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "times"])
                yield vectors.filter(pc.greater(vectors.column("n_terms"), 0))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_terms long, terms binary, times binary")


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 32-bit numbers of a binary column, and where those of each row begin and end."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view("<i4").astype(np.int64), (offsets - offsets[0]).astype(np.int64) // 4


def document_counts(vectors: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of ``size`` vocabulary terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_numbers(batch.column(0))[0], minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "docs"])

    summed = vectors.select("terms").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    out, rows = np.zeros(size, np.int64), summed.toArrow()
    out[rows.column("term").to_numpy()] = rows.column("docs").to_numpy()
    return out


# ---------------------------------------------------------------------------
# Search in one task


class Best(NamedTuple):
    """The best documents of one query so far, best first: scores, ids and their rows in the task."""

    score: np.ndarray
    doc_id: np.ndarray
    row: np.ndarray


class Searcher:
    """Finds the ``top`` documents of each query among all batches it is given."""

    def __init__(self, queries: list[np.ndarray], size: int, top: int):
        self.queries, self.top = queries, top
        # Queries as rows of equal length; the place after the vocabulary always weighs 0.
        self.padded = np.full((len(queries), max(map(len, queries), default=0)), size)
        for number, terms in enumerate(queries):
            self.padded[number, : len(terms)] = terms
        owners = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
        terms = np.concatenate([*queries, np.empty(0, np.int64)]).astype(np.int64)
        order = np.argsort(terms, kind="stable")
        self.edges = np.searchsorted(terms[order], np.arange(size + 1))
        self.asking = owners[order]
        none = np.empty(0, np.int64)
        self.best = [Best(none, none, none) for _ in queries]
        # A document is worth a look if it has more than ``least``, or as much and a lower id.
        self.least = np.zeros(len(queries), np.int64)
        self.last_id = np.full(len(queries), np.iinfo(np.int64).min)
        self.size, self.rows = size, 0
        self.directions = np.random.default_rng(7).choice(np.array([-1.0, 1.0]), (size, DIRECTIONS))

    def offer(self, query: int, score: np.ndarray, doc_id: np.ndarray, row: np.ndarray) -> None:
        """Let documents compete for the best places of a query; one may be offered again."""
        found = score > 0
        old = self.best[query]
        score, doc_id = np.concatenate([old.score, score[found]]), np.concatenate([old.doc_id, doc_id[found]])
        row, first = np.unique(np.concatenate([old.row, row[found]]), return_index=True)
        order = np.lexsort((row, doc_id[first], -score[first]))[: self.top]
        self.best[query] = Best(score[first][order], doc_id[first][order], row[order])
        if len(order) == self.top:
            self.least[query], self.last_id[query] = score[first][order[-1]], doc_id[first][order[-1]]

    def _promising(self, queries: np.ndarray, bounds: np.ndarray, lowest_id: np.ndarray) -> np.ndarray:
        least = self.least[queries]
        return (bounds > least) | ((bounds == least) & (bounds > 0) & (lowest_id < self.last_id[queries]))

    def add(self, doc_id: np.ndarray, terms: np.ndarray, weights: np.ndarray, edges: np.ndarray) -> None:
        """Search a batch of documents; ``edges`` tells where the terms of each begin and end."""
        row = self.rows + np.arange(len(doc_id))
        self.rows += len(doc_id)
        length = np.diff(edges)
        every = np.arange(len(self.queries))
        one = np.zeros(self.size + 1, np.int64)
        for d in np.flatnonzero(length > LONG):
            part = slice(edges[d], edges[d + 1])
            one[terms[part]] = weights[part]
            scores = one[self.padded].sum(axis=1)
            one[terms[part]] = 0
            for q in every[self._promising(every, scores, np.broadcast_to(doc_id[d], scores.shape))]:
                self.offer(q, scores[q : q + 1], doc_id[d : d + 1], row[d : d + 1])

        # Similar documents lie on the same side of most directions, so sorting by side brings them together.
        owner = np.repeat(np.arange(len(doc_id)), length)
        sides = np.stack(
            [np.bincount(owner, weights * self.directions[terms, i], len(doc_id)) > 0 for i in range(DIRECTIONS)]
        )
        place = np.empty(len(doc_id), np.int64)
        place[np.lexsort(sides)] = np.arange(len(doc_id))
        listed = (length[owner] <= LONG) & (self.edges[terms + 1] > self.edges[terms])
        order = np.lexsort((place[owner[listed]], terms[listed]))
        members, term = owner[listed][order], terms[listed][order]
        starts = np.flatnonzero(np.diff(term, prepend=-1))
        heaviest = np.maximum.reduceat(weights[listed][order], starts) if len(starts) else starts
        ends = np.append(starts[1:], len(term))
        # Terms with high weights first: their few documents raise the bar for the many of common terms.
        for at in np.argsort(-heaviest, kind="stable"):
            asking = self.asking[self.edges[term[starts[at]]] : self.edges[term[starts[at]] + 1]]
            for first in range(starts[at], ends[at], BLOCK_DOCS):
                block = members[first : min(first + BLOCK_DOCS, ends[at])]
                self._search_block(block, asking, one, doc_id, row, terms, weights, edges)

    def _search_block(self, block, asking, summary, doc_id, row, terms, weights, edges) -> None:
        size = edges[block + 1] - edges[block]
        inner = np.cumsum(size) - size
        entries = np.arange(size.sum()) + np.repeat(edges[block] - inner, size)
        held, weight = terms[entries], weights[entries]
        np.maximum.at(summary, held, weight)
        bounds = summary[self.padded[asking]].sum(axis=1)
        summary[held] = 0
        ids = doc_id[block]
        for q in asking[self._promising(asking, bounds, np.broadcast_to(ids.min(), bounds.shape))]:
            summary[self.queries[q]] = 1
            self.offer(q, np.add.reduceat(weight * summary[held], inner), ids, row[block])
            summary[self.queries[q]] = 0


# ---------------------------------------------------------------------------
# The whole corpus


def _search(docs: DataFrame, queries: pa.Table, top: int) -> DataFrame:
    """The best documents of each task for some queries: ``query`` (number), ``doc_id`` and ``score``."""
    found = split(queries.column("text").combine_chunks(), LETTERS_AND_DIGITS)
    used, place = np.unique(found.term, return_inverse=True)
    edges = np.searchsorted(found.row, np.arange(found.rows + 1))
    asked = [place[a:b] for a, b in zip(edges[:-1], edges[1:])]
    vectors = cut_lineage(term_vectors(docs, found.names.take(pa.array(used)).to_pylist()))
    n_docs, all_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    rarity = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in document_counts(vectors, len(used)).tolist()]
    shared = docs.sparkSession.sparkContext.broadcast((asked, np.array(rarity, np.int64), queries.column("query").to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, rarity, number = shared.value
        searcher = Searcher(asked, len(rarity), top)
        for batch in batches:
            terms, edges = _numbers(batch.column("terms"))
            times, _ = _numbers(batch.column("times"))
            length = 10 + 90 * batch.column("n_terms").to_numpy() * n_docs // all_terms
            weights = rarity[terms] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, np.diff(edges))))
            searcher.add(batch.column("doc_id").to_numpy(), terms, weights, edges)
        best = searcher.best
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(number, [len(b.score) for b in best])),
                pa.array(np.concatenate([b.doc_id for b in best] or [np.empty(0, np.int64)])),
                pa.array(np.concatenate([b.score for b in best] or [np.empty(0, np.int64)])),
            ],
            ["query", "doc_id", "score"],
        )

    return vectors.where("doc_id is not null").mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of every query, ranked among all of ``docs``.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``, ``queries`` needs ``item_id`` and
    ``text``; other columns are ignored. Terms are runs of ASCII letters, digits and all other
    characters beyond ASCII, in lower case. Returns ``item_id``, ``rank`` (from 1), ``doc_id``
    and ``score``; equal scores are ranked by id. Only documents with a score above 0 are
    returned, so a null or empty query has none. Repeated documents are ranked each, repeated
    queries are answered each. A document without an id counts in the statistics but is never
    returned. Queries of more than ``QUERY_BYTES`` are answered in several passes.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = cut_lineage(queries.select(F.monotonically_increasing_id().alias("query"), "item_id", "text"))
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = None
    for number in range(passes):
        chosen = items.where(F.pmod("query", F.lit(passes)) == number).select("query", "text").toArrow()
        some = _search(docs, chosen, top)
        found = some if found is None else found.union(some)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top)
    named = broadcast_if_small(items.select("query", "item_id"), 64)
    return ranked.join(named, "query").select("item_id", "rank", "doc_id", "score")
