"""Packing of tokenised documents into training sequences: concatenate and cut.

Documents form one long stream of token ids, cut into windows of equal length, so only the
last window can be short. The place of a document in the stream is a prefix sum taken in
two passes: inside each task while tokenising, then over the tasks' totals.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbeta.session import cut_lineage

# Text tokenised at once in a task, and distinct words handed to the tokenizer in one call.
SLICE_BYTES = 16 << 20
WORDS_PER_CALL = 2000


# Letters, then ASCII marks without an apostrophe: normalising such a word only lower-cases
# it, and splitting it gives just these two parts.
PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"
# Steps of a tokenizer for which that holds, as its definition states them.
PLAIN_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
PLAIN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def gather(ids: np.ndarray, counts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The ids of ``entries`` in turn; ``ids`` holds ``counts`` ids of each entry one after another."""
    size = counts[entries]
    shift = (np.cumsum(counts) - counts)[entries] - (np.cumsum(size) - size)
    return ids[np.arange(size.sum()) + np.repeat(shift, size)]


class WordTokenizer:
    """Token ids of many texts from a tokenizer that drops white space.

    Such a tokenizer never joins across a blank, so each distinct word of a batch is
    encoded once and its ids are copied to every place where it stands. Most of the time
    of a word goes into the patterns that normalise and split it. Words that need neither
    go past them, their letters and marks apart.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        # Spark runs a task on each core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.plain = Tokenizer.from_str(definition), None
        steps = json.loads(definition)
        normalizers = [n["type"] for n in (steps["normalizer"] or {}).get("normalizers", [])]
        splits = (steps["pre_tokenizer"] or {}).get("pretokenizers", [])
        patterns = [s["pattern"].get("Regex") for s in splits if s["type"] == "Split"]
        if normalizers == PLAIN_NORMALIZERS and patterns == [PLAIN_SPLIT]:
            rest = [s for s in splits if s["type"] != "Split"]
            steps |= {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": rest}}
            self.plain = Tokenizer.from_str(json.dumps(steps))

    def _ids(self, tokenizer, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Concatenated ids of distinct strings, and the number of ids of each."""
        ids, counts = [np.empty(0, np.uint32)], []
        for at in range(0, len(strings), WORDS_PER_CALL):
            each = [e.ids for e in tokenizer.encode_batch_fast(strings[at : at + WORDS_PER_CALL], add_special_tokens=False)]
            counts += map(len, each)
            ids.append(np.fromiter(chain.from_iterable(each), np.uint32))
        return np.concatenate(ids), np.array(counts, np.int64)

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Concatenated ids of distinct words, and the number of ids of each."""
        if self.plain is None:
            return self._ids(self.tokenizer, words.to_pylist())
        parts = pc.extract_regex(words, PLAIN_WORD)
        letters, marks = (pc.struct_field(parts, name).fill_null("") for name in ("letters", "marks"))
        plain = pa.concat_arrays([pc.utf8_lower(letters), marks]).dictionary_encode()
        other = pc.if_else(parts.is_valid(), "", words).dictionary_encode()
        ids, counts = self._ids(self.plain, plain.dictionary.to_pylist())
        other_ids, other_counts = self._ids(self.tokenizer, other.dictionary.to_pylist())
        # A word is its letters, its marks and itself if it is not plain; what it lacks has no ids.
        entries = np.concatenate([plain.indices.to_numpy(), other.indices.to_numpy() + len(counts)])
        entries = entries.reshape(3, -1).T.ravel()
        counts = np.concatenate([counts, other_counts])
        return gather(np.concatenate([ids, other_ids]), counts, entries), counts[entries].reshape(-1, 3).sum(axis=1)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; a null text has none."""
        texts = texts.fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(texts):
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES, "right")))
            split = pc.split_pattern(pc.replace_substring(texts.slice(at, upto - at), "\n", " "), " ")
            coded = split.flatten().dictionary_encode()
            ids, counts = self._words(coded.dictionary)
            word = coded.indices.to_numpy(zero_copy_only=False)
            stream = gather(ids, counts, word)
            stops = np.cumsum(counts[word])
            edges = np.concatenate([[0], stops])[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                yield stream[a:b]
            at = upto


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Token ids of every whole text, each followed by ``end_id``, with its place in its task.

    Returns ``doc_id``, ``task``, ``before`` (ids of earlier rows in that task), ``n_tokens``
    and ``ids``, which are compressed little-endian 32-bit numbers. The rows are checkpointed,
    so a task that is run again can't shift the places of others.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyspark import TaskContext

        task, before = TaskContext.get().partitionId(), 0
        tokenizer, packer = WordTokenizer(definition.value), zstandard.ZstdCompressor(1)
        for batch in batches:
            rows = []
            for ids in tokenizer.encode(batch.column(1)):
                ids = np.append(ids, np.uint32(end_id))
                # The four bytes of each number are stored apart: the upper ones are nearly all zero.
                planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
                rows.append((task, before, len(ids), packer.compress(planes)))
                before += len(ids)
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(x, k) for x, k in zip(zip(*rows) if rows else [()] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "task", "before", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, task int, before long, n_tokens long, ids binary"
    return cut_lineage(docs.select("doc_id", "text").mapInArrow(run, schema))


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of ``length`` token ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row for
    each piece of a document: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Every id lies in exactly one piece, and
    all sequences but the last are full. A null or empty text is only its end id; rows with
    equal or no ids are packed like any other; an empty table gives no pieces.
    """
    tokens = tokenize(docs, tokenizer_file, end_id)
    totals = tokens.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    # One row per task of the tokenising stage, so the running sum and the broadcast stay small.
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    placed = tokens.join(F.broadcast(offsets), "task")
    placed = placed.select("doc_id", (F.col("offset") + F.col("before")).alias("place"), "n_tokens", "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            owner, rows = [], []
            for row, (place, total, packed) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                ids = np.frombuffer(unpacker.decompress(packed), np.uint8).reshape(4, -1).T.tobytes()
                start = 0
                while start < total:
                    sequence, offset = divmod(place + start, length)
                    size = min(length - offset, total - start)
                    owner.append(row)
                    rows.append((start, size, ids[4 * start : 4 * (start + size)], total, sequence, offset))
                    start += size
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            columns = [pa.array(x, k) for x, k in zip(zip(*rows) if rows else [()] * 6, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int64())), *columns], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
