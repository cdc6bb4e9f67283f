"""Toxicity scores from a chain of sparse linear classifiers.

The categories are predicted one after another; each model also sees the probabilities of
the categories before it. Those come from out-of-fold predictions while training, so a
later model learns how far the earlier ones can be trusted on texts they haven't seen.

A text is described by the beginnings, the ending and the whole of its words, each present
or not: one abusive word counts the same in a short and in a very long text, and its
inflected forms share features. Runs without blanks are cut after every 16 characters, so
that all of a text is read in languages without blanks, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbeta.llm import ftrl
from panelbeta.llm.samples import bounded_sample

BITS = 20
PREFIXES = range(3, 9)
# Characters of a word, and the most bytes that they take.
LONGEST = 16
WHOLE = 4 * LONGEST
SUFFIX = 3
FOLDS = 4
# Features that each category's model may use, chosen by their association with the label.
SELECTED = 1 << 13
LEAST_TEXTS = 4
# Text split into words at once.
SLICE_BYTES = 8 << 20
# Labelled rows that a chain learns from.
MAX_ROWS = 12000
PENALTY = ftrl.Penalty(alpha=1.0, l1=2.0)


def words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Row number and word number of every word of some texts, and the distinct words."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES, "right")))
        short = pc.replace_substring_regex(texts.slice(at, upto - at), rf"[^\s]{{{LONGEST}}}", r"\0 ")
        split = pc.ascii_split_whitespace(short)
        coded = split.flatten().dictionary_encode()
        row = np.repeat(np.arange(at, upto), pc.list_value_length(split).to_numpy())
        yield row, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
        at = upto


def word_slots(distinct: pa.Array) -> np.ndarray:
    """Feature slots of each word: one column per kind of feature, 0 where the word is too short."""
    distinct = distinct.cast(pa.large_binary())
    bounds = np.frombuffer(distinct.buffers()[1], np.int64)[distinct.offset : distinct.offset + len(distinct) + 1]
    data = np.frombuffer(distinct.buffers()[2] or b"", np.uint8)
    first, size = bounds[:-1], np.diff(bounds)
    out = np.zeros((len(distinct), len(PREFIXES) + 2), np.int64)

    def put(rows: np.ndarray, column: int, hashes: np.ndarray) -> None:
        mixed = (hashes ^ np.uint64(column)) * np.uint64(0x9E3779B97F4A7C15)
        out[rows, column] = (mixed >> np.uint64(64 - BITS)).astype(np.int64)

    hashes = np.zeros(len(distinct), np.uint64)
    for n in range(1, WHOLE + 1):
        long = np.flatnonzero(size >= n)
        hashes[long] = (hashes[long] + data[first[long] + n - 1] + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        if n in PREFIXES:
            put(long, n - PREFIXES[0], hashes[long])
    real = np.flatnonzero(size)
    put(real, len(PREFIXES), hashes[real])
    ending = np.zeros(len(real), np.uint64)
    for n in range(1, SUFFIX + 1):
        ending = ending * np.uint64(257) + data[first[real] + np.maximum(size[real] - n, 0)]
    put(real, len(PREFIXES) + 1, ending)
    return out


def _rows(texts: pa.Array) -> list[np.ndarray]:
    """Distinct feature slots of each text."""
    out = []
    for row, word, distinct in words(texts):
        slots = word_slots(distinct)
        for a, b in zip(*(np.searchsorted(row, np.arange(len(out), row[-1] + 1 if len(row) else 0), side) for side in ("left", "right"))):
            out.append(np.unique(slots[np.unique(word[a:b])]))
    return out + [np.empty(0, np.int64)] * (len(texts) - len(out))


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


class ToxicityChain(NamedTuple):
    """Category names in chain order and, for each, the weights of slots and earlier categories."""

    categories: list[str]
    slots: list[np.ndarray]
    weights: list[np.ndarray]
    intercepts: list[float]
    earlier: list[np.ndarray]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """One probability for each text and category."""
        known = np.zeros(1 << BITS, bool)
        for slots in self.slots:
            known[slots] = True
        found = [np.empty(0, np.int64)]
        for row, word, distinct in words(texts):
            slots = word_slots(distinct)
            telling = known[slots]
            here = np.flatnonzero(telling.any(axis=1)[word])
            pairs = np.unique(row[here] * len(distinct) + word[here])
            row, word = np.divmod(pairs, max(1, len(distinct)))
            found.append(((row << BITS)[:, None] | slots[word])[telling[word]])
        keys = np.unique(np.concatenate(found))
        row, slot = keys >> BITS, keys & ((1 << BITS) - 1)
        chances = np.zeros((len(texts), len(self.categories)))
        for k in range(len(self.categories)):
            table = np.zeros(1 << BITS, np.float32)
            table[self.slots[k]] = self.weights[k]
            score = np.bincount(row, table[slot], len(texts)) + self.intercepts[k] + chances[:, :k] @ self.earlier[k]
            chances[:, k] = _chance(score)
        return chances


def _selected(rows: list[np.ndarray], labels: np.ndarray, free: int) -> np.ndarray:
    """Whether each slot is among those most associated with the label (chi-squared statistic)."""
    found, positive = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for row, label in zip(rows, labels):
        found[row] += 1
        positive[row] += label
    share = labels.mean() if len(labels) else 0.5
    score = (positive - share * found) ** 2 / np.maximum(1, found)
    score[: free + 1] = 0
    score[found < min(LEAST_TEXTS, 1 + len(rows) // 50)] = 0
    return score > max(0, np.partition(score, -SELECTED)[-SELECTED])


def _fit_one(rows: list[np.ndarray], before: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
    """Slots, their weights, intercept and weights of the earlier categories, for one category."""
    count = before.shape[1]
    chosen = _selected(rows, labels, count)
    examples = []
    for row, chances in zip(rows, before):
        slots = row[chosen[row]]
        examples.append((np.append(np.arange(1, count + 1), slots), np.append(chances, np.ones(len(slots)))))
    both = ftrl.fit(examples, labels, 1 << BITS, 2, PENALTY)
    weights = both[:, 1] - both[:, 0]
    slots = np.flatnonzero(weights)
    slots = slots[slots > count]
    return slots, weights[slots], float(weights[0]), weights[1 : count + 1]


def _fit_chain(rows: list[np.ndarray], labels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float, np.ndarray]]:
    """One model for each category in turn, later ones on out-of-fold chances of earlier ones."""
    fold = np.arange(len(rows)) % FOLDS
    before = np.zeros((len(rows), 0))
    for k in range(labels.shape[1]):
        yield _fit_one(rows, before, labels[:, k])
        if k + 1 < labels.shape[1]:
            chances = np.zeros(len(rows))
            for f in range(FOLDS):
                slots, weights, intercept, earlier = _fit_one([rows[i] for i in np.flatnonzero(fold != f)], before[fold != f], labels[fold != f, k])
                table = np.zeros(1 << BITS)
                table[slots] = weights
                for i in np.flatnonzero(fold == f):
                    chances[i] = _chance(table[rows[i]].sum() + intercept + before[i] @ earlier)
            before = np.column_stack([before, chances])


def train(labelled: DataFrame, categories: list[str], max_rows: int = MAX_ROWS) -> ToxicityChain:
    """Learn the 0/1 columns ``categories``, in chain order, from rows with ``doc_id`` and ``text``.

    Rows with a null text or label are unused. The chain is fitted in one task on about
    ``max_rows`` rows. Without any usable row every probability is one half.
    """
    usable = labelled.dropna(subset=["text", *categories])
    sample = bounded_sample(usable, "doc_id", max_rows)
    picked = sample.select(
        F.xxhash64("doc_id", "text").alias("order"), F.lower("text").alias("text"), *(F.col(c).cast("long").alias(f"label_{c}") for c in categories)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            labels = np.stack([c.to_numpy() for c in batch.columns[2:]], axis=1) > 0
            examples += zip(batch.column(0).to_pylist(), labels.astype(np.int64), _rows(batch.column(1)))
        examples.sort(key=lambda e: e[0])
        labels = np.array([e[1] for e in examples], np.int64).reshape(-1, len(categories))
        fitted = _fit_chain([e[2] for e in examples], labels)
        packed = [(s.tobytes(), w.tobytes(), i, e.tobytes()) for s, w, i, e in fitted]
        kinds = (pa.binary(), pa.binary(), pa.float64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*packed), kinds)], ["slots", "weights", "intercept", "earlier"])

    fitted = picked.repartition(1).mapInArrow(run, "slots binary, weights binary, intercept double, earlier binary").collect()
    return ToxicityChain(
        list(categories),
        [np.frombuffer(r.slots, np.int64) for r in fitted],
        [np.frombuffer(r.weights, np.float32) for r in fitted],
        [r.intercept for r in fitted],
        [np.frombuffer(r.earlier, np.float32) for r in fitted],
    )


def score(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``doc_id`` and a column ``p_<category>`` (0 to 1) for the whole text of every row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts
    get the probabilities of a text without words. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(chain))
    names = [f"p_{c}" for c in chain.categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ToxicityChain(*shared.value)
        for batch in batches:
            chances = known.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in chances.T)], ["doc_id", *names])

    schema = docs.select("doc_id").schema
    for name in names:
        schema = schema.add(name, "double")
    return docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(run, schema)
