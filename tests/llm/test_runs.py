"""Periodic runs of words against a plain search over every period."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from ledgermatch.llm.runs import collapse_runs, find_runs, summarise_runs


def plain_runs(words, least, times):
    """Every stretch whose words repeat after some period, for each period in turn."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i >= period:
                found.setdefault((i, j + period - i), period)
            i = max(i + 1, j)
    return sorted((i, n, p) for (i, n), p in found.items() if n >= max(least, times * p))


def made_up_words(draw):
    count, kinds = draw.randint(1, 60), draw.choice([1, 2, 3, 4])
    words = [draw.randrange(kinds) for _ in range(count)]
    if draw.random() < 0.5:
        start = draw.randrange(count)
        period = draw.randint(1, max(1, (count - start) // 2))
        words = [words[i if i < start else start + (i - start) % period] for i in range(count)]
    return words


def test_runs_equal_a_plain_search():
    draw = random.Random(2)
    for _ in range(1500):
        words = made_up_words(draw)
        least, times = draw.choice([(1, 2), (6, 2), (6, 3), (24, 3)])
        found = find_runs(np.array([*words, 99]), least, times)
        assert list(zip(*(part.tolist() for part in found))) == plain_runs(words, least, times)


def test_documents(spark):
    draw = random.Random(5)
    texts = [" ".join(f"w{k}" for k in made_up_words(draw)) for _ in range(60)]
    cycle = [f"word{k}" for k in range(11)]
    texts += ["", None, " \t\n", "one", "\x1cé\x85 " * 30, "a\tb\nc " * 9, " ".join(cycle[i % 11] for i in range(40_000)),
              "a b " * 8, "c " * 24, "c " * 23, texts[0]]
    rows = [(k, t, 1) for k, t in enumerate(texts)] + [(0, texts[0], 2)]  # a repeated id
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = summarise_runs(collapse_runs(docs)).collect()
    want = []
    for k, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, len(words), 11)] if len(words) > 9999 else plain_runs(words, 24, 3)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        lines = "".join("%d,%d,%d\n" % r for r in runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((k, len(runs), *top, top[2] and 1000 * top[1] // top[2],
                     *(hashlib.sha256(t.encode()).hexdigest() for t in (lines, kept))))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert summarise_runs(collapse_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
