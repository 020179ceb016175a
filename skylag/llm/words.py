"""Word positions and 64-bit word hashes of Arrow text columns, without Python strings.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Everything here works on the UTF-8 bytes of many texts at once, in
blocks of bounded size, so that the cost of a text depends on its bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACE = np.zeros(256, bool)
SPACE[[0x20, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_EXACT = np.where(SPACE, np.uint64(0), _LETTERS)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
#: Bytes outside words of letters and digits; bytes of other scripts count as letters.
MARKS = ~np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_PLAIN = np.where(MARKS, np.uint64(0), _FOLDED)


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer block comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES)
            steps = np.full(size, _BASE)
            steps[0] = 1
            back = np.full(size, _BASE_INVERSE)
            back[0] = 1
            self.up, self.down = np.cumprod(steps), np.cumprod(back)
        return self.up, self.down


_powers = _Powers()


@dataclass
class Block:
    """Some consecutive rows of a text column: their bytes, one after another."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a block: byte position and hash; ``bounds`` cut them into rows."""

    starts: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def rows_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``limit`` bytes; a longer text stands alone.

    A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, wide)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield Block(first, whole[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first])
        first = last


def _starts(inside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions where a run of ``inside`` bytes begins, a new row always ending a run."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(inside)]
    begins[edges] = inside[edges]
    return np.flatnonzero(begins)


def _hashed(data: np.ndarray, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers.upto(len(data))
    sums = np.add.reduceat(letters[data] * up[: len(data)], starts)
    return mix(sums * down[starts])


def byte_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to the next."""
    return _hashed(data, _LETTERS, starts)


def words(block: Block, fold: bool = False) -> Words:
    """Words of each row with their hashes; ``fold`` takes A-Z as a-z."""
    starts = _starts(~SPACE[block.data], block.bounds)
    hashes = _hashed(block.data, _FOLDED if fold else _EXACT, starts)
    return Words(starts, hashes, np.searchsorted(starts, block.bounds))


def plain_words(block: Block) -> Words:
    """Runs of letters and digits, A-Z taken as a-z, so that marks never tell words apart."""
    starts = _starts(~MARKS[block.data], block.bounds)
    return Words(starts, _hashed(block.data, _PLAIN, starts), np.searchsorted(starts, block.bounds))


def lines(block: Block) -> Words:
    """Lines that hold a word, hashed whole with their white space; cut at line feeds."""
    begins = np.zeros(len(block.data) + 1, bool)
    begins[1:] = block.data == 10
    begins[block.bounds] = True
    starts = np.flatnonzero(begins[:-1])
    letters = _LETTERS.copy()
    letters[10] = 0
    hashes = _hashed(block.data, letters, starts)
    if len(starts):
        full = np.logical_or.reduceat(~SPACE[block.data], starts)
        starts, hashes = starts[full], hashes[full]
    return Words(starts, hashes, np.searchsorted(starts, block.bounds))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the first word of each."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + found.hashes[k: k + n]
    room = np.ones(n, bool)
    for edge in np.unique(found.bounds[1:-1]):
        room[max(0, edge - size + 1): edge] = False
    at = np.flatnonzero(room)
    return mix(total[at]), at


def counts(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of ``flags`` are set between each two neighbouring ``bounds``."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])
