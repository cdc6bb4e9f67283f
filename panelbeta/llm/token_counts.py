"""Number of tokens of every text, from the distinct words of the corpus.

Few words make up most of a text. Each of these is tokenised once for the whole corpus, and
the numbers are joined to how often each document holds the word; the products are summed
and no token id is ever kept. A word too rare to be worth sending around is tokenised once
in each part of the texts that holds it.

How common a word must be follows from the size of the corpus: words with at least
``(1 + WORD_BYTES) * bytes / COMMON_BYTES`` places never take more than ``COMMON_BYTES``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbeta.llm.terms import WORDS, slices, split

# Words sent to every task, each with WORD_BYTES for its number and place.
COMMON_BYTES = 32 << 20
WORD_BYTES = 16
WORDS_PER_CALL = 2000


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each part of a task's texts, with their number of places."""
    for batch in batches:
        for part in slices(batch, "text"):
            found = split(part.column("text"), WORDS)
            times = np.bincount(found.term, found.times, len(found.names)).astype(np.int64)
            held = np.flatnonzero(times)
            yield pa.RecordBatch.from_arrays([found.names.take(pa.array(held)), pa.array(times[held])], ["word", "times"])


class PieceCounter:
    """Counts the tokens of words with a tokenizer whose tokens hold no blanks."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        # Spark runs a task on each core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __call__(self, words: list[str]) -> list[int]:
        counts = []
        for at in range(0, len(words), WORDS_PER_CALL):
            counts += map(len, self.tokenizer.encode_batch_fast(words[at : at + WORDS_PER_CALL], add_special_tokens=False))
        return counts


def common_words(docs: DataFrame, definition: Broadcast) -> pa.Table:
    """The words of ``docs`` with enough places, and the number of ``pieces`` of each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(definition.value)
        for batch in batches:
            yield batch.append_column("pieces", pa.array(counter(batch.column("word").to_pylist()), pa.int64()))

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    words = docs.select("text").mapInArrow(_words, "word string, times long").groupBy("word").agg(F.sum("times").alias("times"))
    enough = words.where(F.col("times") * COMMON_BYTES >= size * (1 + WORD_BYTES)).select("word")
    return enough.mapInArrow(count, "word string, pieces long").toArrow()


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Number of bytes and tokens of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The tokenizer file
    must be one whose tokens hold no blanks; any other is refused. Returns ``doc_id``,
    ``n_bytes`` (UTF-8) and ``n_tokens``, one row for each row of ``docs``, repeated ids
    included. A null or empty text has no tokens; an empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    both, one, other, blank = PieceCounter(text)(["ab cd", "ab", "cd", " \n"])
    if both != one + other or blank:
        raise ValueError(f"{tokenizer_file} has tokens with blanks, so words can't be counted apart")
    context = docs.sparkSession.sparkContext
    docs, definition = docs.select("doc_id", "text"), context.broadcast(text)
    common = context.broadcast(common_words(docs, definition))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, words = PieceCounter(definition.value), common.value.combine_chunks()
        known = words.column("word").combine_chunks()
        numbers = words.column("pieces").to_numpy()
        for batch in batches:
            for part in slices(batch, "text"):
                found = split(part.column("text"), WORDS)
                place = pc.index_in(found.names, known).fill_null(-1).to_numpy(zero_copy_only=False)
                pieces = numbers[place] if len(numbers) else np.zeros(len(place), np.int64)
                rare = np.flatnonzero(place < 0)
                pieces[rare] = counter(found.names.take(pa.array(rare)).to_pylist())
                tokens = np.bincount(found.row, found.times * pieces[found.term], part.num_rows).astype(np.int64)
                n_bytes = pc.binary_length(part.column("text")).fill_null(0).cast(pa.int64())
                columns = [part.column("doc_id"), n_bytes, pa.array(tokens)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
