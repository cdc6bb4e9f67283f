"""Near-duplicate documents by SimHash fingerprints, matched through Golay codewords.

A fingerprint holds 64 bits, cut into three segments of 22, 21 and 21 bits. Two
fingerprints that differ in at most two bits agree fully on one segment and differ in at
most one bit on the segment after it (in a circle). The perfect Golay code puts every
23-bit word within three bits of exactly one of its 4096 codewords, so two words one bit
apart meet in a codeword: the nearest one of the first word is among the nearest ones of
the second word and its one-bit neighbours (one to six codewords). Joining on (equal
segment, codeword) therefore finds every link, and the bit distance verifies it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbeta.llm.components import connected_components
from panelbeta.session import cut_lineage

SEED = 42
GOLAY_GENERATOR = 0b110001110101
# First bit and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """The 64-bit SimHash of a whole text's word shingles, as an unsigned number.

    Words are split at ASCII white space and A-Z is lower-cased. Repeated shingles count
    each time; a text with fewer words than a shingle is one shingle; no words give 0.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = min(words_per_shingle, len(words))
    starts = np.concatenate([[0], ends[: len(words) - n] + 1]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts, ends[n - 1 :].tolist())), np.uint64, len(starts)
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), words_per_shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    return narrow.mapInArrow(run, "doc_id long, fingerprint long")


@lru_cache(maxsize=1)
def nearest_codeword() -> np.ndarray:
    """Index of the nearest Golay codeword for each of the 2**23 words."""
    message = np.arange(4096, dtype=np.uint32)
    code = np.zeros(4096, np.uint32)
    for bit in range(12):
        code ^= np.where(message >> bit & 1, np.uint32(GOLAY_GENERATOR << bit), np.uint32(0))
    errors = [sum(1 << i for i in places) for n in range(4) for places in combinations(range(23), n)]
    table = np.empty(1 << 23, np.uint16)
    for error in errors:
        table[code ^ np.uint32(error)] = message
    return table


def _keys(values: np.ndarray, fuzzy: bool) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints: row numbers and keys, several for a fuzzy side."""
    table = nearest_codeword()
    parts = [(values >> np.uint64(at)) & np.uint64((1 << width) - 1) for at, width in SEGMENTS]
    rows, keys = [], []
    for k, part in enumerate(parts):
        after = (k + 1) % len(parts)
        word = parts[after].astype(np.int64)
        flips = [0, *(1 << i for i in range(SEGMENTS[after][1]))] if fuzzy else [0]
        near = np.sort(np.stack([table[word ^ flip] for flip in flips], axis=1), axis=1)
        first = np.ones(near.shape, bool)
        first[:, 1:] = near[:, 1:] != near[:, :-1]
        row, col = np.nonzero(first)
        rows.append(row)
        keys.append((np.int64(k) << 34) | (part[row].astype(np.int64) << 12) | near[row, col])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(prints: DataFrame, fuzzy: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(1).to_numpy()
            rows, keys = _keys(bits.view(np.uint64), fuzzy)
            columns = [pa.array(keys), batch.column(0).take(pa.array(rows)), pa.array(bits[rows])]
            yield pa.RecordBatch.from_arrays(columns, ["key", "node", "bits"])

    return prints.mapInArrow(run, "key long, node long, bits long")


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored. Returns
    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest document
    reachable, for every row. Null and empty texts share the fingerprint zero. A row
    without ``doc_id`` keeps its fingerprint and joins no group (null component). An empty
    table gives an empty result.

    Copies share a fingerprint and are reduced to one node before any matching, so a group
    of any number of copies costs one row; only the bits decide, no word check follows.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("segments and codewords find links of at most 2 bits")
    prints = cut_lineage(fingerprints(docs, words_per_shingle))
    distinct = cut_lineage(
        prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    ).select("node", "fingerprint")
    left, right = _keyed(distinct, False).alias("x"), _keyed(distinct, True).alias("y")
    apart = F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits")))
    links = left.join(right, (F.col("x.key") == F.col("y.key")) & (apart > 0) & (apart <= max_bits))
    groups = connected_components(links.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    labels = distinct.join(groups, "node", "left").select(
        F.col("fingerprint").alias("bits"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(labels, F.col("fingerprint") == F.col("bits"), "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
