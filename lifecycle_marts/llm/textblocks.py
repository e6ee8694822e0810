"""Whole Arrow text columns as arrays of bytes, cut into blocks of bounded size.

The texts of an Arrow string array lie one after another in a single buffer.
Numpy code can therefore work on the bytes of many texts at once; a text longer
than a block is simply spread over several.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 22


class Block(NamedTuple):
    """Bytes ``start`` to ``stop`` of a buffer and the texts that lie there."""

    start: int
    stop: int
    rows: np.ndarray
    """Texts with at least one byte in the block, in order."""
    begins: np.ndarray
    """Where each of them begins, counted from ``start``."""


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of ``texts`` and the ``len(texts) + 1`` offsets of its rows; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of ``size`` bytes that cover every text."""
    for start in range(0, int(offsets[-1]), size):
        stop = min(start + size, int(offsets[-1]))
        first = np.searchsorted(offsets, start, "right") - 1
        rows = np.arange(first, np.searchsorted(offsets, stop, "left"))
        rows = rows[offsets[rows + 1] > offsets[rows]]
        yield Block(start, stop, rows, np.maximum(offsets[rows], start) - start)
