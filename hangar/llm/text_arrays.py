"""Words and substrings of many texts at once, as numpy arrays.

Texts arrive as Arrow columns. :func:`text_blocks` hands out runs of whole
texts as one byte array; hashes of any substring then cost a few array
operations for all texts together, through prefix sums of a polynomial hash
(modulo 2**64, with a random value for each byte). Working memory is about
60 bytes per byte of a block, which holds ``BLOCK`` bytes or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


class Block(NamedTuple):
    """Whole texts ``first`` to ``last`` - 1 of a batch, one after another in ``data``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(texts: pa.Array) -> Iterator[Block]:
    """The UTF-8 bytes of ``texts`` in blocks; a null text is an empty one."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK, "right")) - 1)
        own = offsets[first : last + 1]
        yield Block(first, last, data[own[0] : own[-1]], own - own[0])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finishing step)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown as needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK + 1)
            made = []
            for base in (_BASE, pow(_BASE, -1, 2**64)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                made.append(np.cumprod(steps, dtype=np.uint64))
            cls.up, cls.down = made
        return cls.up, cls.down


class SubstringHashes:
    """64-bit hashes of substrings of one byte array."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _Powers.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each [start, end); equal substrings have equal hashes."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all substrings of ``width`` bytes, by their start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:-width]) * self._down[:n])


def word_spans(block: Block, gaps: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the place of its first word.

    The third array has one more entry than there are texts. ``gaps`` tells
    for each byte value whether it lies between words.
    """
    n = len(block.data)
    space = gaps[block.data]
    edge = np.zeros(n + 1, bool)
    edge[block.offsets] = True
    after = np.ones(n + 1, bool)  # a word may start at i: white space or another text precedes
    after[1:] = space if n else True
    after |= edge
    before = np.ones(n + 1, bool)  # a word may end at i
    before[:n] = space
    before |= edge
    starts = np.flatnonzero(~space & after[:n])
    ends = np.flatnonzero(~space & before[1:]) + 1
    return starts, ends, np.searchsorted(starts, block.offsets)
