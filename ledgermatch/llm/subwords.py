"""Token counts of texts by byte-pair merging with a heap and a linked list.

A vocabulary file (the JSON format of the ``tokenizers`` library, BPE with a
word-end suffix) gives the merge ranks. A word starts as one symbol for each
UTF-8 byte; the adjacent pair of the lowest rank is merged until no pair has a
rank. Pairs wait in a heap and the symbols are a linked list, so a word of n
bytes costs O(n log n), also when a text is one endless word. The count is the
number of first symbols less the merges; no identifiers are made.

Texts repeat their words, so each task keeps the counts it has worked out in a
bounded dictionary.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stretches of text without white space whose count or ids a task remembers.
REMEMBERED = 200_000
_LONG = 64
#: Information separators: ``str.split`` takes them for white space, Unicode's White_Space doesn't.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    table = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
    return [table[b] for b in range(256)]


def lower_each(text: str) -> str:
    """Lower case character by character (a sigma at a word's end stays the common one)."""
    return text.replace("Σ", "σ").lower()


class Chunks(dict):
    """What a stretch of text without white space gives, worked out at its first use."""

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, chunk: str):
        value = self.work(chunk)
        if len(chunk) <= _LONG:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = value
        return value


def chunks_of(text: str) -> list[str]:
    """Cut a text at white space."""
    if _SEPARATORS.search(text):
        return regex.split(r"(?V1)[\s--[\x1c-\x1f]]+", text.strip(" "))
    return text.split()


def split_words(chunk: str, pattern: regex.Pattern) -> list[str]:
    """The words of a stretch without white space, normalised (NFC) and in lower case.

    Plain words, alone or with a comma or full stop, don't need the pattern.
    """
    chunk = lower_each(chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk))
    if chunk.isalpha():
        return [chunk]
    if chunk[-1:] in (",", ".") and chunk[:-1].isalpha():
        return [chunk[:-1], chunk[-1]]
    return pattern.findall(chunk)


class MergeCounter:
    """Counts the tokens of texts under one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = [vocab[c] for c in symbols]
        self.final = [vocab[c + suffix] for c in symbols]
        #: Of each pair of symbols, as one number, the rank; of each rank, the merged symbol.
        self.ranks = {vocab[a] << 32 | vocab[b]: k for k, (a, b) in enumerate(model["merges"])}
        self.merged = [vocab[a + b] for a, b in model["merges"]]
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        specials = [t["content"] for t in spec["added_tokens"]]
        self.specials = regex.compile("|".join(map(regex.escape, specials))) if specials else None
        self.starts = {s[:2] for s in specials}
        self.known_words = Chunks(self.word)
        self.known = Chunks(self.chunk)

    def word(self, word: str) -> int:
        """Tokens of one word: first symbols less merges."""
        raw = word.encode("utf-8")
        symbol = [self.inner[b] for b in raw]
        symbol[-1] = self.final[raw[-1]]
        n = count = len(symbol)
        find = self.ranks.get
        #: The rank of the pair that begins at each symbol, -1 without one: an entry of the heap
        #: (rank * n + place) counts only while it agrees.
        rank = [find(a << 32 | b, -1) for a, b in zip(symbol, symbol[1:])]
        rank.append(-1)
        heap = [r * n + k for k, r in enumerate(rank) if r >= 0]
        if not heap:
            return count
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            lowest, k = divmod(heapq.heappop(heap), n)
            if rank[k] != lowest:
                continue
            gone = after[k]
            symbol[k] = new = self.merged[lowest]
            rank[gone] = rank[k] = -1
            count -= 1
            after[k] = j = after[gone]
            if j < n:
                before[j] = k
                if (r := find(new << 32 | symbol[j], -1)) >= 0:
                    rank[k] = r
                    heapq.heappush(heap, r * n + k)
            if (i := before[k]) >= 0:
                rank[i] = r = find(symbol[i] << 32 | new, -1)
                if r >= 0:
                    heapq.heappush(heap, r * n + i)
        return count

    def forget(self) -> None:
        """Free what a task has remembered; the worker may run other jobs next."""
        self.known.clear()
        self.known_words.clear()

    def chunk(self, chunk: str) -> int:
        return sum(map(self.known_words.__getitem__, split_words(chunk, self.words)))

    def text(self, text: str) -> int:
        """Tokens of a whole text; a special string inside it counts as its one token."""
        count = 0
        if self.specials and any(s in text for s in self.starts):
            parts = self.specials.split(text)
            count = len(parts) - 1
            text = " ".join(parts)
        return count + sum(map(self.known.__getitem__, chunks_of(text)))


@functools.lru_cache(maxsize=2)
def merge_counter(path: str) -> MergeCounter:
    """One counter for all tasks that a Python worker runs."""
    return MergeCounter(path)


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of each text (null: 0); ``vocabulary`` is readable by every executor."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = merge_counter(vocabulary)
        for texts in batches:
            yield pd.Series([counter.text(t) if t else 0 for t in texts], dtype="int64")
        counter.forget()

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of each row; a null text counts as empty.

    Rows with equal ids or texts are counted each for itself; other columns of
    ``docs`` are not read. ``vocabulary`` defaults to word_bpe_49k.json in the
    folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (docs.select("doc_id",
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count(F.col("text"), vocabulary).alias("n_tokens"))
                .withColumn("over_limit", F.col("n_tokens") > limit))
