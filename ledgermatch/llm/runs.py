"""Periodic runs of words in texts: stretches that repeat one passage again and again.

A *run* is a stretch of words with a smallest period q (words q apart are equal)
that no neighbouring word extends. All runs of many texts are found at once from
their enhanced suffix array, in numpy:

1. Suffix ranks by prefix doubling; the ranks of every doubling are kept, since they
   tell whether any two stretches of equal length are the same. They give the common
   prefix length (LCP) of neighbours in the suffix array.
2. Every LCP interval of depth D joins a smaller and a larger part. For each suffix i of
   the smaller one, the rank of suffix i + D or i - D lies in the larger part just when a
   square (a passage of D words, twice) stands there that the word behind it breaks.
   Taking the smaller side makes that O(n log n); the intervals are index ranges, no tree
   is built.
3. Each run has just one such square for its period, at its end. Rotated to the left as
   far as words stay equal, it gives the run's start; squares of several periods over the
   same words are merged, and the smallest period stays.

Words count with the text that they stand in, so no run crosses a border. A run of the
asked length repeats a stretch of a known length, so texts without such a repeat are
passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermatch.llm.wordhash import Run as TextRun
from ledgermatch.llm.wordhash import Words, mix, ngrams, text_runs, words_of

#: Suffixes looked at together.
_AT_ONCE = 1 << 21
_RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])


class Runs(NamedTuple):
    """One entry per run, by start, then period; starts count from the first symbol."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def doubled_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """The ranks of the stretches of 1, 2, 4, ... symbols from each place, until all of them differ."""
    _, rank = np.unique(symbols, return_inverse=True)
    levels, width = [rank.astype(np.int32)], 1
    while levels[-1].max() + 1 < len(symbols):
        rank = levels[-1].astype(np.int64)
        behind = np.zeros_like(rank)
        behind[:-width] = rank[width:] + 1
        _, rank = np.unique(rank * (len(rank) + 1) + behind, return_inverse=True)
        levels.append(rank.astype(np.int32))
        width *= 2
    return levels


def common_length(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many symbols from a[k] and from b[k] on are equal (``back``: before them, a[k] < b[k])."""
    total = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        width = 1 << k
        if back:
            inside = a - total >= width
            left, right = np.where(inside, a - total - width, 0), np.where(inside, b - total - width, 0)
            same = inside & (levels[k][left] == levels[k][right])
        else:
            same = levels[k][a + total] == levels[k][b + total]
        total += same * width
    return total


def intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place p between neighbours of the suffix array, the first and last suffix of its LCP interval.

    An interval of equal depth in several places is parted at its first place, then at the next one.
    """
    first, last = np.zeros(len(lcp), np.int64), np.full(len(lcp), len(lcp), np.int64)
    open_places: list[int] = []
    depths = lcp.tolist()
    for p, depth in enumerate(depths):
        while open_places and depths[open_places[-1]] > depth:
            last[open_places.pop()] = p
        first[p] = open_places[-1] + 1 if open_places else 0
        open_places.append(p)
    return first, last


def broken_squares(order: np.ndarray, rank: np.ndarray, lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, half length) of every square whose next symbol is not the one that would go on with it."""
    first, last = intervals(lcp)
    place = np.flatnonzero(lcp > 0)
    left, right = place - first[place] + 1, last[place] - place
    smaller_left = left <= right
    size = np.where(smaller_left, left, right)
    begin = np.where(smaller_left, first[place], place + 1)
    other_first = np.where(smaller_left, place + 1, first[place])
    other_last = np.where(smaller_left, last[place], place)
    depth, found = lcp[place], []
    ends = np.cumsum(size)
    cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, _AT_ONCE), "left").tolist() + [len(place)]
    for low, high in zip(cuts, cuts[1:]):
        own = np.repeat(np.arange(low, high), size[low:high])
        suffix = order[np.arange(len(own)) + np.repeat(begin[low:high] - np.cumsum(size[low:high]) + size[low:high],
                                                       size[low:high])]
        for start, partner in ((suffix, suffix + depth[own]), (suffix - depth[own], suffix - depth[own])):
            inside = (partner >= 0) & (partner < len(rank))
            at = rank[np.where(inside, partner, 0)]
            hit = inside & (at >= other_first[own]) & (at <= other_last[own])
            found.append((start[hit], depth[own][hit]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def find_runs(symbols: np.ndarray, least: int = 24, times: int = 3) -> Runs:
    """All runs of at least ``least`` symbols and ``times`` periods (2 or more).

    The last symbol must occur nowhere else.
    """
    levels = doubled_ranks(symbols)
    rank = levels[-1].astype(np.int64)
    order = np.empty_like(rank)
    order[rank] = np.arange(len(rank))
    start, period = broken_squares(order, rank, common_length(levels, order[:-1], order[1:]))
    end = start + 2 * period
    start = start - common_length(levels, start, start + period, back=True)
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    length = end - start
    kept = new & (length >= np.maximum(least, times * period))
    by = np.lexsort((period[kept], start[kept]))
    return Runs(start[kept][by], length[kept][by], period[kept][by])


def text_symbols(words: Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, first symbol of each text): equal words of one text get one number; each text ends in one of its own."""
    first = np.searchsorted(words.text, np.arange(texts + 1)) + np.arange(texts + 1)
    symbols = mix(np.arange(first[-1], dtype=np.uint64) + np.uint64(1 << 40))
    symbols[np.arange(len(words.text)) + words.text] = mix(words.hash ^ mix(words.text.astype(np.uint64)))
    return symbols, first


def _repeating(words: Words, texts: int, length: int) -> np.ndarray:
    """Whether each text has some stretch of ``length`` words twice."""
    text, grams = ngrams(words, length)
    text, grams = text[text >= 0], grams[text >= 0]
    keys = mix(grams ^ mix(text.astype(np.uint64)))
    by = np.argsort(keys)
    twice = by[1:][keys[by[1:]] == keys[by[:-1]]]
    return np.bincount(text[twice], minlength=texts) > 0


def _runs_of_texts(run: TextRun, least: int, times: int) -> tuple[list[list[dict]], list[bytes]]:
    """For each text its runs and its words, without what a run repeats."""
    texts = len(run.offsets) - 1
    words = words_of(run)
    raw, cuts = run.data.tobytes(), run.offsets.tolist()
    runs: list[list[dict]] = [[] for _ in range(texts)]
    some = _repeating(words, texts, max(1, least - least // times))
    chosen = some[words.text]
    number = np.cumsum(some) - 1  # texts that may have runs, counted on their own
    own = Words(number[words.text[chosen]], words.start[chosen], words.end[chosen], words.hash[chosen])
    found = np.zeros(0, np.int64)
    if some.any():
        symbols, first = text_symbols(own, int(some.sum()))
        found = find_runs(symbols, least, times)
        change = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(change, found.start + found.period, 1)
        np.add.at(change, found.start + found.length, -1)
        dropped = np.cumsum(change) > 0
        names = np.flatnonzero(some)
        for at, length, period in zip(*(part.tolist() for part in found)):
            k = int(np.searchsorted(first, at, "right")) - 1
            runs[names[k]].append({"start": at - int(first[k]), "length": length, "period": period})
    out = []
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        kept = raw[a:b].split()  # bytes are split at the ASCII spaces alone
        if runs[k]:
            at = first[number[k]]
            kept = [word for word, gone in zip(kept, dropped[at:at + len(kept)].tolist()) if not gone]
        out.append(b" ".join(kept))
    return runs, out


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """(doc_id, runs, text) of each row: its periodic runs, and its words without their repeats.

    ``runs`` lists (start, length, period) in words from 0, by start, then period, of all runs of at
    least ``least`` words and ``times`` periods. ``text`` joins by one space the words that stay: a word
    goes if it lies in some run behind that run's first period. Words are parted by space, tab and line
    ends. A null text is empty. Rows with equal ids count each for itself; other columns are not read.
    Two different words are taken for equal with a chance of about 1 in 2^64.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in _RUN.names]))
        for batch in batches:
            for run in text_runs(batch.column("text")):
                runs, texts = _runs_of_texts(run, least, times)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(run.first, len(texts)), pa.array(runs, kind),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("runs", T.ArrayType(_RUN, False)),
                           T.StructField("text", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(collapse, schema)


def _longest_first(a: Column, b: Column) -> Column:
    """Order of two runs by exact length / period, the greatest first, then by start and period."""
    one, other = a["length"] * b["period"], b["length"] * a["period"]
    return (F.when(one != other, F.when(one > other, -1).otherwise(1))
            .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
            .otherwise(F.signum(a["period"] - b["period"]).cast("int")))


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """One row per row of ``collapse_runs``: its number of runs, the most repetitive one, and digests.

    ``exponent_milli`` is 1000 * length / period without its fraction. ``runs_sha256`` is taken over one
    line ``start,length,period`` for each run, ``collapsed_sha256`` over the text without repeats.
    """
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (collapsed.withColumn("_top", F.get(F.array_sort("runs", _longest_first), F.lit(0)))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "_top.start", "_top.length", "_top.period",
                    F.expr("1000 * _top.length div _top.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(line, lambda text: F.concat(text, F.lit("\n"))), "").cast("binary"), 256)
                    .alias("runs_sha256"),
                    F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256")))
