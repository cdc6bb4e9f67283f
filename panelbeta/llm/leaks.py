"""Benchmark passages in documents, found by shared q-grams and verified by alignment.

An occurrence of a passage of m characters with k edits shares at least m - q + 1 - k*q
q-grams with it (the q-gram lemma), all within k diagonals of each other. Shared q-grams
are counted in overlapping bands of diagonals, so one band holds them all; bands below the
bound are dropped and the rest is aligned within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from panelbeta.llm.bytescan import Piece, pieces, window_hashes
from panelbeta.session import cut_lineage

Q = 8
# Passages are searched in blocks of this many bytes, so what tasks hold doesn't grow with them.
BLOCK_BYTES = 8 << 20
# Longer passages are searched in consecutive segments of this many bytes.
SEGMENT_BYTES = 4096
# Shared q-grams are counted in slices of about this many entries.
SLICE = 1 << 19
# Runs of one repeated character are counted as a whole, up to this many places of the text.
RUN = 256


def _fold() -> np.ndarray:
    """Byte map that lower-cases A-Z and turns white space into blanks, keeping all positions."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[9:14] = 32
    return table


FOLD = _fold()


class Passages(NamedTuple):
    """Segments of passages: number of the passage, folded bytes, size, edits allowed, shared
    q-grams needed, and their q-grams in hash order with segment, place and repeats.

    A q-gram repeats at neighbouring places only within a run of one character. ``known`` tells by the top bits of a hash whether any segment may hold the q-gram.
    """

    item: list[int]
    data: list[np.ndarray]
    size: np.ndarray
    budget: np.ndarray
    least: np.ndarray
    known: np.ndarray
    shift: np.uint64
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    repeats: np.ndarray


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of the runs of neighbours that agree in all columns (not empty)."""
    change = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    first = np.concatenate([[0], np.flatnonzero(change) + 1])
    return first, np.diff(first, append=len(columns[0]))


def passages(texts: list[str], max_edits: float) -> Passages:
    """Index passages; each may be found with up to ``max_edits`` edits per byte.

    Short passages get a smaller budget, so that a match still has to share a q-gram.
    """
    item, data = [], []
    for number, text in enumerate(texts):
        folded = FOLD[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
        # The last segment takes in a rest that would be short on its own.
        for at in range(0, max(1, len(folded) - SEGMENT_BYTES // 2), SEGMENT_BYTES):
            last = at + SEGMENT_BYTES >= len(folded) - SEGMENT_BYTES // 2
            item.append(number)
            data.append(folded[at : None if last else at + SEGMENT_BYTES])
    size = np.array([len(d) for d in data])
    budget = np.minimum((size * max_edits).astype(np.int64), (size - Q) // Q)
    hashes = [window_hashes(d, Q) for d in data]
    grams = np.concatenate(hashes)
    owner = np.repeat(np.arange(len(data)), [len(h) for h in hashes])
    place = np.concatenate([np.arange(len(h)) for h in hashes])
    first, repeats = _runs(grams, owner)
    grams, owner, place = grams[first], owner[first], place[first]
    order = np.argsort(grams, kind="stable")
    bits = max(20, (8 * len(grams)).bit_length())
    known, shift = np.zeros(1 << bits, bool), np.uint64(64 - bits)
    known[(grams >> shift).astype(np.int64)] = True
    return Passages(item, data, size, budget, size - Q + 1 - budget * Q, known, shift, grams[order], owner[order], place[order], repeats[order])


def _expanded(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of positions: the range's number and the position, for every one in them."""
    size = last - first
    ends = np.cumsum(size)
    return np.repeat(np.arange(len(size)), size), np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)


def _slices(size: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of neighbours whose sizes add up to about ``SLICE``."""
    ends = np.flatnonzero(np.diff(np.cumsum(size) // SLICE)) + 1
    return zip([0, *ends.tolist()], [*ends.tolist(), len(size)])


def _summed(keys: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    first, _ = _runs(keys[order])
    return keys[order][first], np.add.reduceat(count[order], first)


def candidates(piece: Piece, known: Passages) -> Iterator[tuple[int, int, int]]:
    """Text part, passage and first diagonal of every band that meets its passage's bound.

    A band counts the places of the passage whose q-gram the text has on one of its diagonals.
    Counts are kept only for bands that the rest of the text can still add to.
    """
    hashes = window_hashes(FOLD[piece.data], Q)
    at = np.flatnonzero(known.known[(hashes >> known.shift).astype(np.int64)])
    first, last = (np.searchsorted(known.grams, hashes[at], side) for side in ("left", "right"))
    part = np.searchsorted(piece.end, at, "right")
    real = (last > first) & (at + Q <= piece.end[np.minimum(part, len(piece.end) - 1)])
    at, part, first, last = at[real], part[real], first[real], last[real]
    if not len(at):
        return
    run, length = _runs(hashes[at], part, at - np.arange(len(at)), at // RUN)
    part, first, last = part[run], first[run], last[run]
    at = at[run] - piece.start[part]
    keys = count = np.empty(0, np.int64)
    for low, high in _slices(last - first):
        pair, gram = _expanded(first[low:high], last[low:high])
        pair += low
        owner = known.owner[gram]
        width, size = known.budget[owner] + 1, known.size[owner]
        # Diagonals count from the passage's length before the part, so they are never negative.
        # A band covers two widths; every diagonal lies in two bands, so any k + 1 neighbours share one.
        lowest = (at[pair] - known.place[gram] - known.repeats[gram] + 1 + size) // width - 1
        highest = (at[pair] + length[pair] - 1 - known.place[gram] + size) // width
        lowest = np.maximum(lowest, 0)
        for left, right in _slices(highest + 1 - lowest):
            which, band = _expanded(lowest[left:right], highest[left:right] + 1)
            which += left
            text, place = at[pair[which]], known.place[gram[which]]
            # Place of the passage that meets the text's first place on the band's first diagonal.
            meets = text + size[which] - band * width[which]
            until = np.minimum(place + known.repeats[gram[which]], meets + length[pair[which]])
            shared = until - np.maximum(place, meets - 2 * width[which] + 1)
            both = (part[pair[which]] * len(known.data) + owner[which]) << 32 | band
            keys, count = _summed(np.concatenate([keys, both]), np.concatenate([count, shared]))
        found, owner = np.divmod(keys >> 32, len(known.data))
        band, width = keys & 0xFFFFFFFF, known.budget[owner] + 1
        if high < len(at):
            ended = (found < part[high]) | ((band + 2) * width - 1 - Q < at[high])
        else:
            ended = np.ones(len(keys), bool)
        enough = ended & (count >= known.least[owner])
        yield from zip(found[enough].tolist(), owner[enough].tolist(), (band * width - known.size[owner])[enough].tolist())
        keys, count = keys[~ended], count[~ended]


def align(text: np.ndarray, passage: np.ndarray, budget: int) -> tuple[int, int]:
    """Fewest edits that turn some stretch of ``text`` into ``passage``, and that stretch's end.

    ``text`` starts at the band's first diagonal; each step moves down the band of cells that
    an alignment within the budget can reach.
    """
    exact = text.tobytes().find(passage.tobytes())
    if exact >= 0:
        return 0, exact + len(passage)
    # An edit spoils one byte of the passage at most; the others must occur in the text as often.
    if np.minimum(np.bincount(text, minlength=256), np.bincount(passage, minlength=256)).sum() < len(passage) - budget:
        return budget + 1, 0
    width = 2 * (budget + 1)
    padded = np.zeros(len(passage) + width, np.int64) - 1
    padded[: min(len(text), len(padded))] = text[: len(padded)]
    cost = np.zeros(width, np.int64)
    steps = np.arange(width)
    for i, byte in enumerate(passage):
        replaced = cost + (padded[i : i + width] != byte)
        skipped = np.append(cost[1:], budget + 1) + 1
        cost = np.minimum(replaced, skipped)
        cost = np.minimum.accumulate(cost - steps) + steps
        if cost.min() > budget:
            break
    best = int(cost.argmin())
    return int(cost[best]), len(passage) + best


def _matches(piece: Piece, known: Passages) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, number of the passage, first and last byte and edits of verified matches in a piece."""
    data = FOLD[piece.data]
    done: set[tuple[int, int, int]] = set()

    @lru_cache(4096)
    def aligned(text: bytes, owner: int) -> tuple[int, int]:
        """Alignment of a stretch of text, once for all its repeats."""
        return align(np.frombuffer(text, np.uint8), known.data[owner], int(known.budget[owner]))

    for part, owner, diagonal in candidates(piece, known):
        passage, budget = known.data[owner], int(known.budget[owner])
        lead = max(0, -diagonal)
        start = int(piece.start[part]) + diagonal + lead
        text = data[start : int(piece.end[part])][: len(passage) + 2 * (budget + 1) - lead]
        edits, end = aligned(bytes(lead) + text.tobytes(), owner)
        if edits <= budget:
            end = int(piece.skipped[part]) + diagonal + end
            if (part, owner, end) not in done:
                done.add((part, owner, end))
                yield int(piece.row[part]), known.item[owner], max(0, end - len(passage)), end, edits


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.1) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) that occur in ``docs`` (``doc_id``, ``text``).

    Returns one row for each document and passage that it holds: ``doc_id``, ``item_id``, the
    byte range ``start`` to ``end`` of the best match (about, if it has edits) and ``edits``,
    at most a ``max_edits`` share of the passage's bytes. Of a very long passage one segment is
    enough. Case and kinds of white space don't
    count. Null texts hold nothing; passages under eight bytes are too short to be telling and
    are never found; equal passages are all reported. Either table may be empty.
    """
    named = benchmark.where(F.octet_length("text") >= Q).select("item_id", "text")
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}"
    schema = f"{kinds}, start long, end long, edits long"
    narrow = docs.where("text is not null").select("doc_id", "text")
    item_kind = to_arrow_type(benchmark.schema["item_id"].dataType)

    def search(block: list[tuple[object, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = passages([text for _, text in shared.value], max_edits)
            for batch in batches:
                best: dict[tuple[int, int], tuple[int, int, int]] = {}
                for piece in pieces(batch.column(1), 4 * SEGMENT_BYTES):
                    for row, item, start, end, edits in _matches(piece, known):
                        best[row, item] = min(best.get((row, item), (edits, start, end)), (edits, start, end))
                keys = list(best)
                edits, start, end = (pa.array([best[k][i] for k in keys], pa.int64()) for i in range(3))
                ids = pa.array([shared.value[i][0] for _, i in keys], item_kind)
                docs_found = batch.column(0).take(pa.array([r for r, _ in keys], pa.int64()))
                yield pa.RecordBatch.from_arrays([docs_found, ids, start, end, edits], ["doc_id", "item_id", "start", "end", "edits"])

        return cut_lineage(narrow.mapInArrow(run, schema))

    found, block, size = [], [], 0
    for row in named.toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_BYTES:
            found.append(search(block))
            block, size = [], 0
    if block:
        found.append(search(block))
    return reduce(DataFrame.union, found, docs.sparkSession.createDataFrame([], schema))
