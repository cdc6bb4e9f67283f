"""Vectorised scans over the bytes of many texts: window hashes and their lowest n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
# Texts are scanned in pieces of this many bytes, so work arrays stay in the processor's cache.
PIECE_BYTES = 1 << 20


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` bytes, built by doubling the hashed length."""
    count = len(data) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    power, block, size, done, out = _BASE, data.astype(np.uint64) + np.uint64(1), 1, 0, None
    while True:
        if width & size:
            part = block[done : done + count]
            out = part.copy() if out is None else out * np.uint64(power) + part
            done += size
        if done == width:
            break
        block = block[:-size] * np.uint64(power) + block[size:]
        power = power * power % (1 << 64)
        size *= 2
    return mixed(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


class Piece(NamedTuple):
    """Bytes of consecutive texts with, for each text part, its row, first byte and end in ``data``.

    ``skipped`` is the number of bytes of the row that come before the part.
    """

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    skipped: np.ndarray


def pieces(texts: pa.Array, overlap: int) -> Iterator[Piece]:
    """Cut a column of texts into pieces; parts of one long text overlap by ``overlap`` bytes."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    parts: list[tuple[int, int, int, int]] = []

    def piece() -> Piece:
        row, start, end, skipped = map(np.array, zip(*parts))
        first = start[0]
        return Piece(data[first : end[-1]], row, start - first, end - first, skipped)

    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        at = a
        while at < b:
            if parts and (b - parts[0][1] > PIECE_BYTES or at != a):
                yield piece()
                parts = []
            upto = min(b, at + PIECE_BYTES)
            parts.append((row, at, upto, at - a))
            at = b if upto == b else upto - overlap
    if parts:
        yield piece()


class Runs(NamedTuple):
    """Runs of neighbouring windows that share their lowest n-gram, by window start in a piece."""

    first: np.ndarray
    last: np.ndarray
    part: np.ndarray
    anchor: np.ndarray


def window_runs(piece: Piece, width: int, gram: int) -> Runs:
    """Group the windows of ``width`` bytes by the n-gram of lowest hash that they hold.

    Equal windows choose the same n-gram (the first one, if it repeats), so all copies of a
    window carry the same ``anchor`` hash; a run is about half as long as a window.
    """
    hashes = window_hashes(piece.data, gram)
    span = width - gram + 1
    if len(hashes) < span:
        return Runs(*(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64)))
    place = np.uint64((1 << 24) - 1)
    low = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= span:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if span > size:
        low = np.minimum(low[: len(low) - (span - size)], low[span - size :])
    chosen = (low & place).astype(np.int64)
    part = np.repeat(np.arange(len(piece.row)), piece.end - piece.start)[: len(chosen)]
    inside = np.arange(len(chosen)) + width <= piece.end[part]
    chosen[~inside] = -1
    change = np.flatnonzero((chosen[1:] != chosen[:-1]) | (part[1:] != part[:-1])) + 1
    first = np.concatenate([[0], change])
    last = np.concatenate([change, [len(chosen)]]) - 1
    real = chosen[first] >= 0
    first, last = first[real], last[real]
    return Runs(first, last, part[first], hashes[chosen[first]])
