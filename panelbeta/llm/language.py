"""Language identification by sparse multinomial regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams. The document frequencies count
every training text; the weights are fitted on a bounded sample with FTRL and an elastic
net, and the scores are calibrated by a temperature on examples kept out of the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbeta.llm import ftrl
from panelbeta.llm.samples import bounded_sample

UNKNOWN = "und"
ORDERS = (1, 2, 3)
SLOTS = 1 << 16
# Characters of text that are turned into n-grams at once.
CHUNK = 1 << 19
SPACE = 32
# Brings typical feature values near one, where the penalties are meant to work.
SCALE = 10.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point itself if it is a letter, else a space."""
    return np.array([i if chr(i).isalpha() else SPACE for i in range(0x110000)], np.uint32)


class Grams(NamedTuple):
    """Feature slots of consecutive texts: one array per n-gram order, and the text parts' bounds."""

    slots: list[np.ndarray]
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    letters: np.ndarray


def grams(texts: list[str | None]) -> Iterator[Grams]:
    """N-gram slots of whole texts; runs of a very long text are given one after another.

    Every part is followed by the next characters of its text, or by blanks at its end, so
    no n-gram reaches into another text and none is lost where a text is cut.
    """
    pad = max(ORDERS)
    parts: list[tuple[int, str]] = []
    size = 0

    def convert() -> Grams:
        codes = np.frombuffer("".join(p for _, p in parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = _letters()[codes]
        end = np.cumsum([len(p) for _, p in parts])
        start = end - [len(p) for _, p in parts]
        hashes, out = np.zeros(len(codes) - pad, np.uint32), []
        for n in range(pad):
            hashes = (hashes + codes[n : len(codes) - pad + n]) * np.uint32(0x9E3779B1)
            hashes ^= hashes >> np.uint32(15)
            if n + 1 in ORDERS:
                out.append(((hashes + np.uint32(n)) * np.uint32(0x85EBCA6B) >> np.uint32(16)).astype(np.int64))
        letters = np.add.reduceat((codes != SPACE).astype(np.int64), start)
        return Grams(out, np.array([r for r, _ in parts]), start, end - pad, letters)

    for row, text in enumerate(texts):
        text = (text or "").lower()
        for at in range(0, len(text), CHUNK):
            part = text[at : at + CHUNK + pad]
            parts.append((row, part + " " * (min(len(text) - at, CHUNK) + pad - len(part))))
            size += len(part)
            if size >= CHUNK:
                yield convert()
                parts, size = [], 0
    if parts:
        yield convert()


def _vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots and TF-IDF values of one text."""
    counts = np.zeros(SLOTS, np.int64)
    for g in grams([text]):
        for slots in g.slots:
            for a, b in zip(g.start, g.end):
                counts += np.bincount(slots[a:b], minlength=SLOTS)
    total = max(1, counts.sum())
    counts[0] = 0
    slot = np.flatnonzero(counts)
    return slot, counts[slot] * idf[slot] * (SCALE / total)


class LanguageModel(NamedTuple):
    """Languages with, for each n-gram slot, its IDF-weighted class weights."""

    languages: list[str]
    weights: np.ndarray
    intercept: np.ndarray
    temperature: float

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and probability of each text; no letter gives ``und`` with score 0."""
        total = np.zeros((len(texts), len(self.languages)))
        count, letters = np.zeros(len(texts)), np.zeros(len(texts))
        for g in grams(texts):
            bounds = np.stack([g.start, g.end], axis=1).reshape(-1)[:-1]
            for slots in g.slots:
                for c, column in enumerate(self.weights):
                    np.add.at(total[:, c], g.row, np.add.reduceat(column[slots], bounds, dtype=np.float64)[::2])
            np.add.at(count, g.row, (g.end - g.start) * len(g.slots))
            np.add.at(letters, g.row, g.letters)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        scores = total * (SCALE / np.maximum(1, count))[:, None] + self.intercept
        chances = ftrl.softmax(scores / self.temperature)
        best = chances.argmax(axis=1)
        known = letters > 0
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, chances.max(axis=1), 0)


def _frequencies(texts: DataFrame) -> np.ndarray:
    """Number of texts that hold each n-gram slot, counted over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        seen, last = np.zeros(SLOTS, bool), None
        for number, batch in enumerate(batches):
            for g in grams(batch.column(0).to_pylist()):
                for row, a, b in zip(g.row, g.start, g.end):
                    if (number, row) != last:
                        total += seen
                        seen[:], last = False, (number, row)
                    for slots in g.slots:
                        seen[slots[a:b]] = True
        total += seen
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "texts"])

    # One row for each slot at most, whatever the number of texts.
    rows = texts.mapInArrow(run, "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()
    total = np.zeros(SLOTS, np.int64)
    total[rows.column("slot").to_numpy()] = rows.column("texts").to_numpy()
    return total


def train(labelled: DataFrame, max_rows: int = 6000) -> LanguageModel:
    """Learn languages from rows with ``doc_id``, ``text`` and ``lang``; rows without either are unused.

    Document frequencies cover all rows. The weights are fitted in one task on about
    ``max_rows`` rows, a fifth of which only calibrate the temperature. Without any usable
    row the model answers ``und``.
    """
    usable = labelled.where("text is not null and lang is not null")
    usable = usable.select("doc_id", "text", "lang")
    count = usable.count()
    idf = np.log((1 + count) / (1 + _frequencies(usable.select("text")))) + 1
    sample = bounded_sample(usable, "doc_id", max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for order, text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                examples.append((order, lang, _vector(text, idf)))
        examples.sort(key=lambda e: e[:2])
        names = sorted({e[1] for e in examples})
        rows, targets = [e[2] for e in examples], np.array([names.index(e[1]) for e in examples], np.int64)
        kept = np.arange(len(rows)) % 5 == 0 if len(rows) >= 50 else np.zeros(len(rows), bool)
        weights = ftrl.fit([r for r, k in zip(rows, kept) if not k], targets[~kept], SLOTS, len(names))
        heat = ftrl.temperature(ftrl.logits([r for r, k in zip(rows, kept) if k], weights), targets[kept])
        yield pa.RecordBatch.from_arrays(
            [pa.array([names], pa.list_(pa.string())), pa.array([weights.tobytes()]), pa.array([heat])], ["names", "weights", "heat"]
        )

    picked = sample.select(F.xxhash64("doc_id", "text").alias("order"), "text", "lang").repartition(1)
    fitted = picked.mapInArrow(run, "names array<string>, weights binary, heat double").first()
    weights = np.frombuffer(fitted.weights, np.float32).reshape(SLOTS, len(fitted.names))
    weighted = (weights * idf[:, None]).astype(np.float32)
    weighted[0] = 0
    return LanguageModel(list(fitted.names), np.ascontiguousarray(weighted.T), weights[0].copy(), fitted.heat)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) from the whole text of each row.

    Needs a ``text`` column, which is left out of the result; other columns stay. Null, empty and letterless texts give ``und`` and 0. Columns
    named like the new ones are replaced; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]
    narrow = docs.select(*kept, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        for batch in batches:
            languages, scores = known.predict(batch.column(batch.num_columns - 1).to_pylist())
            columns = [*batch.columns[:-1], pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "lang_pred", "score"])

    schema = narrow.drop("text").schema.add("lang_pred", "string").add("score", "double")
    return narrow.mapInArrow(run, schema)
