"""Words and word n-grams of many texts at once, as 64-bit hashes in numpy.

Jobs that only need to know which words, lines or word sequences are equal do
not need the strings. The functions here read a run of UTF-8 texts lying one
after the other in one byte array (the layout of an Arrow string column) and
return one number for each word. Two different words get the same number with
a chance of about 1 in 2^64. Work and memory grow with the bytes of the texts;
``text_runs`` cuts a batch so that one run stays small, however long a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text makes a run of its own.
RUN_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Run(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 2`` of a batch."""

    first: int
    data: np.ndarray      # uint8
    offsets: np.ndarray   # int64, of each text in data, and the end


class Words(NamedTuple):
    """One entry for each word, in text order."""

    text: np.ndarray      # number of the text in its run
    start: np.ndarray     # byte offsets in the run's data
    end: np.ndarray
    hash: np.ndarray      # uint64


def text_runs(column: pa.Array | pa.ChunkedArray) -> Iterator[Run]:
    """Runs of the texts of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.type not in (pa.string(), pa.large_string()):
        column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()  # read in place
    width = np.int64 if column.type == pa.large_string() else np.int32
    ends = np.frombuffer(offsets, dtype=width)[column.offset: column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + RUN_BYTES, "right")) - 1)
        last = min(last, n)
        yield Run(first, raw[ends[first]: ends[last]], ends[first: last + 1] - ends[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all of theirs."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def segment_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each byte range; ranges do not overlap, stand in order and are not empty."""
    length = end - start
    if len(length) == 0:
        return np.zeros(0, np.uint64)
    within = np.ones(int(length.sum()), dtype=np.int64)
    heads = np.concatenate(([0], np.cumsum(length)[:-1]))
    within[heads[1:]] -= length[:-1]
    within[0] = 0
    place = np.cumsum(within)
    powers = np.cumprod(np.full(int(length.max()), _BASE, np.uint64))
    jumps = np.ones_like(within)
    jumps[heads] = start - np.concatenate(([0], end[:-1] - 1))
    jumps[0] = start[0]
    values = data[np.cumsum(jumps)].astype(np.uint64)
    values += np.uint64(1)
    values *= powers[place]
    return mix(np.add.reduceat(values, heads) + length.astype(np.uint64))


def words_of(run: Run, lower: bool = False, spaces: np.ndarray = _SPACES) -> Words:
    """Words: the longest stretches without ``spaces``, which are space, tab and line ends (0x09-0x0D, 0x20).

    ``lower`` makes A-Z small first; other letters stay as they are. ``spaces`` marks byte values.
    """
    data = _LOWER[run.data] if lower else run.data
    inside = np.empty(len(data) + 1, dtype=bool)
    np.logical_not(spaces[data], out=inside[:-1])
    inside[-1] = False
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    borders = run.offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    text = np.searchsorted(run.offsets, start, "right") - 1
    return Words(text, start, end, segment_hashes(data, start, end))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each window of n words that lies in one text, by its first word."""
    count = len(words.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total *= _BASE
        total += words.hash[k: k + count]
    whole = words.text[:count] == words.text[n - 1: n - 1 + count]
    return np.where(whole, words.text[:count], -1), mix(total)


def shingle_sets(run: Run, n: int = 5) -> list[np.ndarray]:
    """For each text of the run the sorted distinct hashes of its n-word shingles, A-Z made small.

    A text of fewer than n words, but at least one, has its whole word sequence as its only
    shingle; a text without words has none.
    """
    words = words_of(run, lower=True)
    text, grams = ngrams(words, n)
    counts = np.bincount(words.text, minlength=len(run.offsets) - 1)
    firsts = np.concatenate(([0], np.cumsum(counts)))
    sets = []
    for k, count in enumerate(counts.tolist()):
        at = firsts[k]
        if count >= n:
            sets.append(np.unique(grams[at: at + count - n + 1]))
        elif count:
            total = np.uint64(count)
            with np.errstate(over="ignore"):
                for h in words.hash[at: at + count]:
                    total = total * _BASE + h
            sets.append(mix(np.array([total ^ _BASE], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
