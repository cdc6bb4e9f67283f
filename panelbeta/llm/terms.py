"""Terms of many texts at once: runs of letters, runs of letters and digits, or words between blanks.

All three kinds end only at ASCII characters, so texts are cut byte by byte: a table turns
each byte that belongs to no term into a blank and A-Z into a-z; other bytes stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text split at once in a task.
SLICE_BYTES = 16 << 20

_LOWER = bytes(range(256)).lower()


def _only(kept) -> bytes:
    return bytes(_LOWER[b] if b >= 128 or kept(bytes([b])) else 32 for b in range(256))


LETTERS = _only(bytes.isalpha)
LETTERS_AND_DIGITS = _only(bytes.isalnum)
# Case stays, since a tokenizer may tell it apart.
WORDS = bytes(32 if bytes([b]).isspace() else b for b in range(256))


class Terms(NamedTuple):
    """Distinct terms of each of ``rows`` texts: which text, which of ``names``, and how often."""

    rows: int
    row: np.ndarray
    term: np.ndarray
    times: np.ndarray
    names: pa.Array


def split(texts: pa.Array, kind: bytes) -> Terms:
    """Count the terms of every text; a null text has none."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    cut = pa.py_buffer((data.to_pybytes() if data else b"").translate(kind))
    blanked = pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, cut], offset=texts.offset)
    parts = pc.split_pattern(blanked, " ")
    coded = parts.flatten().dictionary_encode()
    size = max(1, len(coded.dictionary))
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    blank = pc.index(coded.dictionary, pa.scalar("", pa.large_string())).as_py()
    code = coded.indices.to_numpy(zero_copy_only=False)
    real = code != blank
    keys, times = np.unique(row[real] * size + code[real], return_counts=True)
    return Terms(len(texts), keys // size, keys % size, times.astype(np.int64), coded.dictionary.cast(pa.string()))


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of at most ``SLICE_BYTES`` of text each, or of one longer text."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES, "right")))
        yield batch.slice(at, upto - at)
        at = upto
