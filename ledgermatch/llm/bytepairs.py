"""Exact byte-pair encoding and decoding by one pass over a text's prefixes.

The vocabulary file is that of a byte-level BPE tokenizer (JSON format of the
``tokenizers`` library). Merging pairs by rank gives each text one encoding, and
each *prefix* of a word has one too, so one last token for every prefix says it
all: the token before it is the last one of the shorter prefix, and so on back
to the start. The last token of a prefix is the longest token that ends there
and can follow the last token of what stands before it.

* The tokens that end at a place come from a *suffix automaton* of the
  vocabulary. It reads the word byte by byte and always stands at the longest
  stretch of it that occurs in some token; shorter tokens hang on its suffix links.
* Two tokens can stand side by side if no merge of lower rank would have joined
  bytes across their border; undoing their merges from last to first shows that.

A word of n bytes takes time in proportion to n and the length of its tokens,
also when a whole text is one word. Encoded texts are packed as the ids in
little-endian unsigned 32-bit numbers, the usual form of token files.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from ledgermatch.llm.subwords import byte_symbols

#: How byte-level vocabularies cut a text into words: English endings, letters, digits, the rest, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Longer texts are cut word by word, not into one list.
_LONG_TEXT = 1 << 20
#: Words share their first bytes: what is worked out for the prefixes of so many is remembered.
_HEAD = 6
#: The last token of each prefix by its length, then the automaton's state and how much of it is matched.
Prefixes = tuple[list[int], int, int]


class Remembered(dict):
    """What ``work`` gives for a key, worked out at its first use; keys over ``longest`` bytes or letters are not kept."""

    def __init__(self, work: Callable, most: int = 200_000, longest: int | None = None):
        super().__init__()
        self.work, self.most, self.longest = work, most, longest

    def __missing__(self, key):
        value = self.work(key)
        if self.longest is None or len(key) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value


class SuffixAutomaton:
    """All stretches of the given byte strings; each string ends in a state of its own.

    ``go[s]`` leads on by a byte, ``link[s]`` to the longest shorter suffix that stands in another
    state, ``length[s]`` is the length of the longest stretch of state s.
    """

    def __init__(self, strings: Iterable[bytes]):
        self.go: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends = [functools.reduce(self._add, string, 0) for string in strings]

    def _state(self, length: int, link: int, go: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.go.append(go)
        return len(self.go) - 1

    def _add(self, last: int, byte: int) -> int:
        """The state of ``last``'s longest stretch and one more byte."""
        go, link = self.go, self.link
        new = None if byte in go[last] else self._state(self.length[last] + 1, 0, {})
        at = last
        while at >= 0 and byte not in go[at]:
            go[at][byte] = new
            at = link[at]
        if at < 0:
            return new
        found = go[at][byte]
        if self.length[found] != self.length[at] + 1:  # also holds longer stretches: part them
            longer, found = found, self._state(self.length[at] + 1, link[found], dict(go[found]))
            link[longer] = found
            while at >= 0 and go[at].get(byte) == longer:
                go[at][byte] = found
                at = link[at]
        if new is None:
            return found
        link[new] = found
        return new


class TokenBytes:
    """Decodes token ids: ``bytes_of`` lists the bytes of each token."""

    def __init__(self, spec: dict):
        vocab = spec["model"]["vocab"]
        self.byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (max([*vocab.values(), *self.specials.values()]) + 1)
        for symbols, k in vocab.items():
            self.bytes_of[k] = self.raw(symbols)
        for text, k in self.specials.items():
            self.bytes_of[k] = text.encode("utf-8")

    def raw(self, symbols: str) -> bytes:
        """The bytes that a token or word of printable symbols stands for."""
        return bytes(map(self.byte_of.__getitem__, symbols))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no valid UTF-8 become U+FFFD, unknown ids nothing."""
        numbers = np.frombuffer(ids, "<u4")
        numbers = numbers[numbers < len(self.bytes_of)]
        return b"".join(map(self.bytes_of.__getitem__, numbers.tolist())).decode("utf-8", "replace")


class BytePairs(TokenBytes):
    """Encodes and decodes texts under one vocabulary.

    Every token must be the encoding of its own text, as training by merges gives it.
    """

    def __init__(self, spec: dict):
        super().__init__(spec)
        vocab, merges, count = spec["model"]["vocab"], spec["model"]["merges"], len(self.bytes_of)
        self.parting = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        #: The merge that makes each token: its rank (-1 for single bytes) and the two tokens that it joins.
        self.born, self.parts, self.ranks = [-1] * count, [(0, 0)] * count, {}
        for rank, (a, b) in enumerate(merges):
            made, pair = vocab[a + b], (vocab[a], vocab[b])
            self.born[made], self.parts[made], self.ranks[pair[0] << 32 | pair[1]] = rank, pair, rank
        automaton = SuffixAutomaton(self.bytes_of[k] for k in vocab.values())
        self.go, self.link, self.length = automaton.go, automaton.link, automaton.length
        #: Of each state the tokens that end there, as (length, token), the longest first.
        self.ending: list[tuple[tuple[int, int], ...]] = [()] * len(self.go)
        own = dict(zip(automaton.ends, vocab.values()))
        for state in sorted(range(1, len(self.go)), key=self.length.__getitem__):
            shorter = self.ending[self.link[state]]
            self.ending[state] = ((self.length[state], own[state]), *shorter) if state in own else shorter
        self.packed = [k.to_bytes(4, "little") for k in range(count)]
        self.library = ByteLevel(add_prefix_space=spec["pre_tokenizer"]["add_prefix_space"])
        self.alike, self.unlike = set(), set()
        self.fits = Remembered(self._fits)
        self.heads = Remembered(lambda head: self._grow(head, ([-1], 0, 0)))
        self.known = Remembered(lambda word: self.word(word.encode("utf-8")), most=500_000, longest=64)

    def _fits(self, pair: int) -> bool:
        """Whether merging leaves two tokens (first << 32 | second) as they are when their texts stand side by side."""
        a, b = pair >> 32, pair & 0xFFFFFFFF
        a_joined = b_joined = len(self.ranks)  # ranks of the merges that take in the tokens at the border
        while True:
            across = self.ranks.get(a << 32 | b)
            # among equal ranks the leftmost pair is merged first
            if across is not None and across < a_joined and across <= b_joined:
                return False
            if self.born[a] > self.born[b]:
                a_joined, a = self.born[a], self.parts[a][1]
            elif self.born[b] >= 0:
                b_joined, b = self.born[b], self.parts[b][0]
            else:
                return True

    def _grow(self, raw: bytes, prefixes: Prefixes) -> Prefixes:
        """Go on with ``raw`` after the prefixes of what stands before it."""
        last, state, matched = prefixes
        last = last.copy()
        go, link, length, ending, fits = self.go, self.link, self.length, self.ending, self.fits
        for end, byte in enumerate(raw, len(last)):
            while (after := go[state].get(byte)) is None:
                state = link[state]
                matched = length[state]
            state = after
            matched += 1
            for size, token in ending[state if length[state] <= matched else link[state]]:
                if size == end or fits[last[end - size] << 32 | token]:
                    last.append(token)
                    break
        return last, state, matched

    def word(self, raw: bytes) -> bytes:
        """The packed ids of one word."""
        last, _, _ = self._grow(raw[_HEAD:], self.heads[raw[:_HEAD]])
        ids, end = [], len(raw)
        while end:
            ids.append(self.packed[last[end]])
            end -= len(self.bytes_of[last[end]])
        return b"".join(reversed(ids))

    def _as_library(self, text: str) -> bool:
        """Whether all characters are of the same kind (letter, digit, space) here and in the library.

        The two may know different versions of Unicode. Each new character is tried out once.
        """
        new = set(text) - self.alike
        for c in new - self.unlike:
            probe = f"a{c}a 1{c}1 ,{c}, {c}  {c}"
            cut = [self.raw(word).decode("utf-8") for word, _ in self.library.pre_tokenize_str(probe)]
            (self.alike if cut == WORDS.findall(probe) else self.unlike).add(c)
        return new.isdisjoint(self.unlike)

    def _ordinary(self, text: str) -> bytes:
        """The packed ids of a text without special strings."""
        if not (text.isascii() or self._as_library(text)):
            return b"".join(self.word(self.raw(word)) for word, _ in self.library.pre_tokenize_str(text))
        words = WORDS.findall(text) if len(text) <= _LONG_TEXT else (m.group() for m in WORDS.finditer(text))
        return b"".join(map(self.known.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The packed ids of a whole text; a special string inside it becomes its own token."""
        if self.parting is None or not self.parting.search(text):
            return self._ordinary(text)
        return b"".join(self.packed[self.specials[part]] if k % 2 else self._ordinary(part)
                        for k, part in enumerate(self.parting.split(text)))

    def forget(self) -> None:
        """Free what a task has remembered; the worker may run other jobs next."""
        self.known.clear()
        self.fits.clear()
        self.heads.clear()


def _read(path: str) -> dict:
    with open(path, encoding="utf-8") as f:
        return json.load(f)


@functools.lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One coder for all tasks that a Python worker runs."""
    return BytePairs(_read(path))


@functools.lru_cache(maxsize=2)
def token_bytes(path: str) -> TokenBytes:
    """One decoder for all tasks that a Python worker runs."""
    return TokenBytes(_read(path))


def coded(text: Column, vocabulary: str) -> Column:
    """Of each text (null: empty) the packed token ids and the text decoded from them, as a struct (ids, text).

    ``vocabulary`` is readable by every executor.
    """

    @F.pandas_udf("ids binary, text string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = byte_pairs(vocabulary)
        for texts in batches:
            ids = [coder.encode(t) if t else b"" for t in texts]
            yield pd.DataFrame({"ids": ids, "text": [coder.decode(packed) for packed in ids]}, dtype=object)
        coder.forget()

    return code.asNondeterministic()(text)  # so that Spark never works it out twice for one row


def decoded(ids: Column, vocabulary: str) -> Column:
    """The text of packed token ids (null: empty)."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = token_bytes(vocabulary)
        for packed in batches:
            yield pd.Series([coder.decode(p) if p else "" for p in packed], dtype=object)

    return decode(ids)


def default_vocabulary() -> str:
    """byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids, text) of each row: its whole text as packed token ids, and their text.

    A null text counts as empty and has no ids. Rows with equal ids or texts are encoded each for
    itself; other columns of ``docs`` are not read. An empty table gives an empty one.
    """
    return (docs.select("doc_id", coded(F.col("text"), vocabulary or default_vocabulary()).alias("coded"))
                .select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), "coded.*"))
