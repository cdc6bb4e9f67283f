"""Removal of passages that repeat across documents, by depth-limited radix passes.

Sorting all suffixes only as deep as the threshold puts equal windows of that length next
to each other. The passes go from coarse to fine digits and drop what stands alone early:

0. Texts are dealt to tasks by their lowest-hashed n-gram, so near copies mostly meet in one
   task, which then sends what they share only once.
1. Whole copies of an earlier document are settled by a digest. In the other texts, every
   window is represented by the lowest-hashed n-gram inside it. Its hash is the most
   significant digit; digits that occur once in the corpus end here. The survivors are kept
   in a bit table of fixed size, so what tasks receive does not grow with the corpus. When
   the table fills up it lets more through, which costs work but changes no result.
2. Runs of windows with a surviving digit are reduced to distinct strings with the lowest
   and highest document that holds them, then grouped by that digit. Inside a group the
   windows are sorted at full depth, which gives each window's lowest document.
3. Each occurrence of a string in a later document yields the covered byte ranges.

Copies of one string are reduced to one row per task before every shuffle, and the only
join on strings can be split where a string is very frequent. At the edges of a common line
every document has a string of its own around the same n-gram. Where one digit has very many
strings, its windows are compared one by one by their full hash instead, which spreads them
over all tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbeta.llm.bytescan import Piece, Runs, mixed, pieces, window_hashes, window_runs
from panelbeta.llm.sizes import broadcast_if_small, without_documents
from panelbeta.session import cut_lineage, shared_path

# Bits of the table of repeated digits: 2**28 bits are 32 MB.
TABLE_BITS = 28
# Removed ranges are sent to every task below this size, else joined by a shuffle.
BROADCAST_BYTES = 32 << 20
# Text whose strings a task reduces and sends at once, and strings that are sorted at once.
SENT_BYTES = 4 << 20
SORTED_BYTES = 1 << 20
# A digit with more different strings than this has its windows compared one by one.
MOST_STRINGS = 1 << 14


class Digits(NamedTuple):
    """Bit table of repeated digits, and the sorted leading bits of those with very many strings."""

    table: np.ndarray
    crowded: np.ndarray
    shift: int

    def is_crowded(self, anchor: np.ndarray) -> np.ndarray:
        return np.isin(anchor >> np.uint64(self.shift), self.crowded)


def _gram(width: int) -> int:
    """Bytes of the n-gram that stands for a window: long enough to seldom repeat by chance."""
    return max(1, width // 2)


def _buckets(docs: DataFrame) -> int:
    """A power of two with a few buckets for each shuffle partition, for digits of a few bytes."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return 1 << min(16, max(6, (2 * partitions - 1).bit_length()))


def _string_buckets(n_bytes: int) -> int:
    """Buckets for whole strings, so many that each holds about ``SORTED_BYTES`` if all texts repeat."""
    return 1 << max(6, (n_bytes // SORTED_BYTES).bit_length())


def _near_copies_together(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` dealt to tasks by the lowest n-gram hash of each text, as a stored table.

    Adaptive execution splits a very large group of copies over several tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = _gram(width)
        for batch in batches:
            lowest = np.full(batch.num_rows, np.iinfo(np.uint64).max, np.uint64)
            for piece in pieces(batch.column(1), gram - 1):
                hashes = window_hashes(piece.data, gram)
                for row, start, end in zip(piece.row, piece.start, piece.end):
                    if end - start >= gram:
                        lowest[row] = min(lowest[row], hashes[start : end - gram + 1].min())
            yield batch.append_column("lowest", pa.array(lowest.view(np.int64)))

    dealt = docs.mapInArrow(run, "doc_id long, text string, lowest long").hint("rebalance", "lowest")
    path = shared_path(docs.sparkSession, "texts_by_likeness", uuid.uuid4().hex)
    dealt.sortWithinPartitions("lowest").select("doc_id", "text").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema("doc_id long, text string").parquet(path)


def _grouped(bucket: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that sorts rows by bucket, and (bucket, from, to) for each bucket with rows."""
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
    return order, [(b, edges[b], edges[b + 1]) for b in range(buckets) if edges[b] < edges[b + 1]]


def _repeated_digits(docs: DataFrame, width: int) -> Digits:
    """Every digit that occurs at least twice in the corpus; crowded are those in very many documents."""
    buckets = _buckets(docs)
    top = buckets.bit_length() - 1

    def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for piece in pieces(batch.column(1), width - 1):
                runs = window_runs(piece, width, _gram(width))
                # A digit counts once for a document, however often its text repeats itself.
                order = np.argsort(runs.anchor, kind="stable")
                anchor, row = runs.anchor[order], piece.row[runs.part[order]]
                again = (anchor[1:] == anchor[:-1]) & (row[1:] == row[:-1])
                found.append(anchor[np.append(True, ~again)[: len(anchor)]])
            if not found:
                continue
            anchors = np.concatenate(found)
            order, spans = _grouped((anchors >> np.uint64(64 - top)).astype(np.int64), buckets)
            rest = (anchors[order] >> np.uint64(32 - top)).astype(np.uint32)
            rows = [(b, rest[i:j].tobytes()) for b, i, j in spans]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["bucket", "digits"])

    kept_bits = TABLE_BITS - top
    most = MOST_STRINGS

    def repeated(key: tuple, groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for g in groups for x in g.column("digits")])
        rest.sort()
        twice = rest[1:][rest[1:] == rest[:-1]] >> np.uint32(32 - kept_bits)
        bits = np.zeros(1 << kept_bits, bool)
        bits[twice] = True
        # In a sorted array, a value that stands again ``most`` places on occurs more often than that.
        common = np.unique(rest[most:][rest[most:] == rest[: max(0, len(rest) - most)]])
        columns = [key[0].as_py()], [np.packbits(bits).tobytes()], [common.tobytes()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "bits", "common"])

    table = np.zeros((buckets, (1 << kept_bits) // 8), np.uint8)
    common = [np.empty(0, np.uint64)]
    parts = docs.mapInArrow(digits, "bucket long, digits binary").groupBy("bucket")
    for row in parts.applyInArrow(repeated, "bucket long, bits binary, common binary").collect():
        table[row.bucket] = np.frombuffer(row.bits, np.uint8)
        common.append(np.frombuffer(row.common, np.uint32).astype(np.uint64) | np.uint64(row.bucket << 32))
    return Digits(table.reshape(-1), np.sort(np.concatenate(common)), 32 - top)


def _crowded(docs: DataFrame, width: int, digits: Broadcast) -> np.ndarray:
    """Those of the given crowded digits that really have very many different strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1), width - 1):
                runs, _, strings = _survivors(piece, width, digits.value, True)
                digit = (runs.anchor >> np.uint64(digits.value.shift)).view(np.int64)
                rows = np.unique(np.stack([digit, strings.view(np.int64)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["digit", "string"])

    counts = docs.mapInArrow(run, "digit long, string long").distinct().groupBy("digit").count()
    found = counts.where(F.col("count") > MOST_STRINGS).select("digit").collect()
    return np.sort(np.array([row.digit for row in found], np.uint64))


def _survivors(piece: Piece, width: int, digits: Digits, crowded: bool = False) -> tuple[Runs, np.ndarray, np.ndarray]:
    """Runs whose digit repeats, the piece's window hashes and the hash of each run's string.

    Only runs with crowded digits or only the others, as ``crowded`` says.
    """
    runs = window_runs(piece, width, _gram(width))
    address = (runs.anchor >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    known = (digits.table[address >> 3] >> (7 - (address & 7)).astype(np.uint8)) & 1 == 1
    if crowded or len(digits.crowded):
        known &= digits.is_crowded(runs.anchor) == crowded
    runs = Runs(*(x[known] for x in runs))
    hashes = window_hashes(piece.data, width)
    return runs, hashes, _string_hash(hashes, runs.first, runs.last)


def _string_hash(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the string under a run: its outer windows cover it, as a run is shorter than a window."""
    return mixed(hashes[first] * np.uint64(3) + hashes[last] + (last - first).astype(np.uint64))


def _places(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places that many slices cover, one slice after another."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


def _slices(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of many slices of ``data``, one after another."""
    return data[_places(start, size)]


def _distinct(key: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row number for each distinct key, with the lowest and highest document of its rows."""
    order = np.argsort(key, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]]))
    return order[heads], np.minimum.reduceat(low[order], heads), np.maximum.reduceat(high[order], heads)


def _strings(docs: DataFrame, width: int, digits: Broadcast, buckets: int) -> DataFrame:
    """Distinct strings of each batch with surviving digits, packed by bucket."""
    top = buckets.bit_length() - 1

    def packed(found: list[tuple]) -> pa.RecordBatch:
        strings, bucket, low, high, size, text = map(np.concatenate, zip(*found))
        start = np.cumsum(size) - size
        rows, low, high = _distinct(strings, low, high)
        bucket, size, start = bucket[rows], size[rows], start[rows]
        order, spans = _grouped(bucket, buckets)
        out = []
        for b, i, j in spans:
            own = order[i:j]
            joined = _slices(text, start[own], size[own]).tobytes()
            out.append((b, low[own].tobytes(), high[own].tobytes(), size[own].astype(np.uint32).tobytes(), joined))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["bucket", "low", "high", "size", "bytes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for piece in pieces(batch.column(1), width - 1):
                runs, _, strings = _survivors(piece, width, digits.value)
                if len(strings):
                    doc = ids[piece.row[runs.part]]
                    rows, low, high = _distinct(strings, doc, doc)
                    size = runs.last[rows] - runs.first[rows] + width
                    text = _slices(piece.data, runs.first[rows], size)
                    found.append((strings[rows], (runs.anchor[rows] >> np.uint64(64 - top)).astype(np.int64), low, high, size, text))
                    held += len(text)
                if held > SENT_BYTES:
                    yield packed(found)
                    found, held = [], 0
        if found:
            yield packed(found)

    return docs.mapInArrow(run, "bucket long, low binary, high binary, size binary, bytes binary")


def _earliest(strings: DataFrame, width: int) -> DataFrame:
    """For each string the ranges of its windows with the lowest document that holds them."""

    def run(key: tuple, groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: dict[str, list[bytes]] = {c: [] for c in ("low", "high", "size", "bytes")}
        for group in groups:
            for name, values in columns.items():
                values.extend(group.column(name).to_pylist())
        low, high, size = (np.frombuffer(b"".join(columns[c]), t) for c, t in (("low", np.int64), ("high", np.int64), ("size", np.uint32)))
        data = np.frombuffer(b"".join(columns.pop("bytes")), np.uint8)
        size = size.astype(np.int64)
        first = np.cumsum(size) - size
        hashes = window_hashes(data, width)
        strings = _string_hash(hashes, first, first + size - width)
        rows, low, high = _distinct(strings, low, high)
        first, strings, count = first[rows], strings[rows], size[rows] - width + 1
        windows = _slices(hashes, first, count)
        owner = np.repeat(np.arange(len(rows)), count)
        order = np.argsort(windows, kind="stable")
        heads = np.flatnonzero(np.concatenate([[True], windows[order][1:] != windows[order][:-1]]))
        lowest = np.empty(len(windows), np.int64)
        lowest[order] = np.repeat(np.minimum.reduceat(low[owner[order]], heads), np.diff(np.append(heads, len(windows))))
        inner = np.arange(len(windows)) - np.repeat(np.cumsum(count) - count, count)
        cut = np.flatnonzero(np.concatenate([[True], (lowest[1:] != lowest[:-1]) | (owner[1:] != owner[:-1])]))
        last = inner[np.append(cut[1:], len(windows)) - 1]
        useful = lowest[cut] < high[owner[cut]]
        cut, last = cut[useful], last[useful]
        yield pa.RecordBatch.from_arrays(
            [pa.array(strings[owner[cut]].view(np.int64)), pa.array(inner[cut]), pa.array(last), pa.array(lowest[cut])],
            ["string", "first", "last", "lowest"],
        )

    return strings.groupBy("bucket").applyInArrow(run, "string long, first long, last long, lowest long")


def _occurrences(docs: DataFrame, width: int, digits: Broadcast) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for piece in pieces(batch.column(1), width - 1):
                runs, _, strings = _survivors(piece, width, digits.value)
                at = runs.first - piece.start[runs.part] + piece.skipped[runs.part]
                columns = [strings.view(np.int64), ids[piece.row[runs.part]], at]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["string", "doc_id", "at"])

    return docs.mapInArrow(run, "string long, doc_id long, at long")


def _crowded_spans(docs: DataFrame, width: int, digits: Broadcast) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of windows with a crowded digit that an earlier document holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for piece in pieces(batch.column(1), width - 1):
                runs, hashes, _ = _survivors(piece, width, digits.value, True)
                count = runs.last - runs.first + 1
                place, part = _places(runs.first, count), np.repeat(runs.part, count)
                at = place - piece.start[part] + piece.skipped[part]
                columns = [hashes[place].view(np.int64), ids[piece.row[part]], at]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["window", "doc_id", "start"])

    windows = docs.mapInArrow(run, "window long, doc_id long, start long")
    holders = windows.groupBy("window").agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"))
    repeated = cut_lineage(holders.where("lowest < highest").select("window", "lowest"))
    hits = windows.join(broadcast_if_small(repeated, 16), "window").where("lowest < doc_id")
    return hits.select("doc_id", "start", (F.col("start") + width).alias("end"))


def _later_copies(docs: DataFrame) -> DataFrame:
    """Rows whose whole text also stands in an earlier document: ``doc_id`` and ``size`` in bytes."""
    digests = docs.select("doc_id", F.sha2("text", 256).alias("digest"), F.octet_length("text").cast("long").alias("size"))
    groups = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    repeated = cut_lineage(groups.where("copies > 1").select("digest", "first_id"))
    return cut_lineage(digests.join(broadcast_if_small(repeated, 128), "digest").where("doc_id > first_id").select("doc_id", "size"))


def repeated_ranges(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Byte ranges covered by a string of ``min_bytes`` that also starts in an earlier document.

    ``docs`` needs ``doc_id`` (unique) and ``text``; earlier means a smaller ``doc_id``.
    Returns ``doc_id`` and ``ranges``, an ordered array of (start, end) without overlap or
    touching ends, for documents with any. Rows without ``doc_id`` or text, texts below
    ``min_bytes`` and empty tables have none. All windows are judged on the input texts.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    spark = docs.sparkSession
    narrow = docs.where("doc_id is not null and text is not null")
    everything = narrow.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    # A later copy is covered from end to end and shows nothing that its first copy doesn't.
    copies = _later_copies(everything)
    narrow = _near_copies_together(without_documents(everything, copies), min_bytes)
    n_bytes = narrow.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = _repeated_digits(narrow, min_bytes)
    digits = spark.sparkContext.broadcast(found)
    if len(found.crowded):
        found = found._replace(crowded=_crowded(narrow, min_bytes, digits))
        digits = spark.sparkContext.broadcast(found)
    earliest = _earliest(_strings(narrow, min_bytes, digits, _string_buckets(n_bytes)), min_bytes)
    hits = _occurrences(narrow, min_bytes, digits).join(earliest, "string").where("lowest < doc_id")
    spans = hits.select("doc_id", (F.col("at") + F.col("first")).alias("start"), (F.col("at") + F.col("last") + min_bytes).alias("end"))
    if len(found.crowded):
        spans = spans.union(_crowded_spans(narrow, min_bytes, digits))
    before = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    fresh = spans.withColumn("fresh", F.when(F.col("start") <= reach, 0).otherwise(1))
    runs = fresh.withColumn("run", F.sum("fresh").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    merged = runs.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    ranges = merged.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("ranges"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))
    return ranges.union(copies.where(F.col("size") >= min_bytes).select("doc_id", whole.alias("ranges")))


def remove_repeats(docs: DataFrame, min_bytes: int = 50, carried: tuple[str, ...] = ()) -> DataFrame:
    """Cut repeated passages out of every document, keeping their first occurrence.

    Returns one row per input row: ``doc_id``, the ``carried`` columns, ``kept`` (the remaining bytes, in order; empty
    for a null text), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs). See
    ``repeated_ranges`` for what is removed and how odd rows are treated.
    """
    ranges = cut_lineage(repeated_ranges(docs, min_bytes))
    size = ranges.agg(F.sum(F.size("ranges") * 24 + 32)).first()[0] or 0
    marked = docs.select("doc_id", F.struct("doc_id", *carried).alias("row"), "text").join(F.broadcast(ranges) if size <= BROADCAST_BYTES else ranges, "doc_id", "left").drop("doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data, at, kept = (text.as_py() or "").encode(), 0, []
                spans = [(s["start"], s["end"]) for s in spans.as_py() or ()]
                for start, end in spans:
                    kept.append(data[at:start])
                    at = end
                kept.append(data[at:])
                rows.append((b"".join(kept), len(data), sum(b - a for a, b in spans), len(spans)))
            columns = zip(*rows) if rows else ([], [], [], [])
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["row", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    schema = marked.select("row").schema.add("kept", "binary")
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return marked.mapInArrow(run, schema).select("row.*", "kept", "n_bytes", "n_removed", "n_spans")
