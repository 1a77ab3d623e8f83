"""Licence notices in texts: identifier tags, notice phrases and licence expressions.

One Aho-Corasick automaton finds all phrases in a single pass over a text's
words. Where it meets the tag ``SPDX-License-Identifier``, the expression after
the tag is read with a shunting-yard parser (``and``, ``or``, ``with`` and
brackets) and its identifiers become labels. Each licence has a share of rights
that stay with the author (0: free to use, 1: all reserved); ``or`` lets the
reader take the freer side, ``and`` binds them to the stricter one, and an
exception after ``with`` halves the restriction. A text's score is that of its
strictest notice, 0 without any.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrase of words -> (label, counts as a base notice).
PHRASES = {
    "cc by": ("cc-by", True),
    "general public license": ("gpl", True),
    "all rights reserved": ("reserved", True),
    "mit license": ("mit", False),
    "apache license": ("apache", False),
    "bsd license": ("bsd", False),
    "mozilla public license": ("mpl", False),
    "lesser general public license": ("lgpl", False),
    "affero general public license": ("agpl", False),
    "creative commons": ("cc", False),
    "cc0": ("cc0", False),
    "public domain": ("public-domain", False),
    "permission is hereby granted free of charge": ("mit", False),
    "redistribution and use in source and binary forms": ("bsd", False),
    "spdx license identifier": (None, False),
}
#: Start of a label or identifier -> share of rights that stay reserved; others count OTHER.
RESERVED = {"reserved": 1.0, "agpl": 0.7, "gpl": 0.6, "lgpl": 0.4, "mpl": 0.4, "cc-by-nc": 0.8, "cc-by-sa": 0.5,
            "cc-by": 0.2, "cc0": 0.0, "public-domain": 0.0, "mit": 0.1, "apache": 0.1, "bsd": 0.1, "isc": 0.1}
OTHER = 0.5

_TAG = re.compile(r"spdx-license-identifier[ \t]*:[ \t]*([^\r\n]*)", re.I)
_TERM = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}
#: Every byte that is no digit, letter or part of a non-ASCII character becomes a space; A-Z become small.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def reserved_share(identifier: str) -> float:
    """The share of the longest name in RESERVED that begins the identifier."""
    fits = [name for name in RESERVED if identifier.startswith(name)]
    return RESERVED[max(fits, key=len)] if fits else OTHER


def read_expression(text: str) -> tuple[list[str], float] | None:
    """(identifiers, reserved share) of the licence expression that a text begins with.

    Reading stops where the text can't go on as an expression, such as at a comment's end.
    None if it begins with no identifier.
    """
    values: list[float] = []
    waiting: list[str] = []
    found: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append({"or": min, "and": max}[operator](left, right) if operator != "with" else left / 2)

    operand = True  # whether an identifier may come next
    end = 0
    for match in _TERM.finditer(text):
        if text[end:match.start()].strip():
            break
        end, term = match.end(), match[0].lower()
        if operand and term == "(":
            waiting.append(term)
        elif operand and term != ")" and term not in _BINDS:
            exception = bool(waiting) and waiting[-1] == "with"
            values.append(0.0 if exception else reserved_share(term))
            if not exception:
                found.append(term)
            operand = False
        elif not operand and term == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not operand and term in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[term]:
                apply()
            waiting.append(term)
            operand = True
        else:
            break
    if not found:
        return None
    if operand:  # an operator or bracket with nothing after it
        while waiting and len(values) < 1 + sum(w != "(" for w in waiting):
            waiting.pop()
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return found, values[0]


@functools.cache
def automaton() -> ahocorasick.Automaton:
    """Finds every phrase, with a space on either side, in words joined by single spaces."""
    out = ahocorasick.Automaton()
    for phrase, (label, base) in PHRASES.items():
        out.add_word(f" {phrase} ", (len(phrase) + 1, label, base))
    out.make_automaton()
    return out


def scan(text: str) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score) of one text."""
    words = text.encode("utf-8", "replace").translate(_PLAIN).split()
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    starts, base, labels, score, tagged = [], set(), set(), 0.0, False
    for end, (back, label, is_base) in automaton().iter(line):
        if label is None:
            tagged = True
            continue
        labels.add(label)
        score = max(score, reserved_share(label))
        if is_base:
            base.add(label)
            starts.append(end - back)
    if tagged:
        for match in _TAG.finditer(text):
            if parsed := read_expression(match[1]):
                labels.update(parsed[0])
                score = max(score, parsed[1])
    first = last = None
    if starts:
        first, last = line.count(" ", 0, min(starts)), line.count(" ", 0, max(starts))
    return len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document: n_words, n_base, first_word, last_word, base_labels, labels, score.

    A null text is empty: no words, no places (first_word and last_word null), empty labels, score 0.
    Repeated rows are scanned each for itself; other columns of ``docs`` are not read.
    """
    kind = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
            "score double")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in kind.split(",")]
        for batch in batches:
            rows = pd.DataFrame([scan(t or "") for t in batch["text"]], columns=names)
            rows = rows.astype({"first_word": "Int64", "last_word": "Int64"})
            rows.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield rows

    return docs.select("doc_id", "text").mapInPandas(read, f"doc_id long, {kind}")
