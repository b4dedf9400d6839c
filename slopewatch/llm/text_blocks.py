"""Whole texts as byte arrays, for features that numpy computes over many documents at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
GAP = ord(" ")
# Words in the narrow sense: ASCII letters in lower case, digits and all other scripts stay, anything else is a gap.
FOLDED = np.array([ord(chr(b).lower()) if chr(b).isalnum() else GAP for b in range(128)] + [*range(128, 256)], np.uint8)


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of successive runs of texts, and where each text starts and the last one ends.

    A run holds about a megabyte, or one text that is longer. Null counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def sums_between(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` between successive edges; zero where two edges are equal."""
    out = np.zeros((len(edges) - 1, *values.shape[1:]))
    filled = np.flatnonzero(np.diff(edges))
    if filled.size:
        out[filled] = np.add.reduceat(values[: edges[-1]], edges[filled], axis=0)
    return out


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    both = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def spans_hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes between each start and end, the same wherever they stand.

    All are hashed together, as differences of one running polynomial sum.
    """
    up, down = _powers(1 << max(20, int(data.size).bit_length()))
    running = np.zeros(data.size + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: data.size], out=running[1:])
    hashes = (running[ends] - running[starts]) * down[starts]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, where each starts and ends, and the edges of the texts counted in words.

    Words are separated by ASCII white space and by the ends of texts.
    """
    inside = ~SPACE[data]
    joined = np.r_[False, inside[1:] & inside[:-1], False] if data.size else np.zeros(1, bool)
    joined[edges] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return spans_hashed(data, starts, ends), starts, ends, np.searchsorted(starts, edges)
