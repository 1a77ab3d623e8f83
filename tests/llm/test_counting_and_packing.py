"""Token counts and packing against the tokenizer library and a plain best-fit packer."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgermatch.llm import packing, subwords

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Texts made up for the tests.
TEXTS = ["", "   ", "Plain words, and more.", "ΑΣ ΟΔΟΣ Σ", "İstanbul I'LL don't", "a\x1cb \x1f c", "é ́a 数据 123 ①",
         "<|endoftext|>x<|startoftext|> <|endof", "a" * 5000, "'S's't \x00\x01", "one two\n\tthree " * 3000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "x") for k, t in enumerate([*TEXTS, None, TEXTS[2]])] + [(2, TEXTS[2], None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_counts_equal_the_library(docs, library):
    got = sorted(tuple(r) for r in subwords.count_tokens(docs).collect())
    want = []
    for r in docs.collect():
        n = len(library.encode(r["text"] or "", add_special_tokens=False).ids)
        want.append((r["doc_id"], len((r["text"] or "").encode()), n, n > 2048))
    assert got == sorted(want)


def test_pieces_hold_the_ids_and_fill_sequences(docs, library):
    rows = packing.pack_documents(docs, capacity=512).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in rows:
        ids = [*library.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 1]
        piece = np.array(ids[r["start"]:r["start"] + 512], "<u4")
        assert (r["length"], r["ids_crc32"], r["start"]) == (len(piece), zlib.crc32(piece.tobytes()), 512 * r["piece"])
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 512


def test_runs_use_as_many_sequences_as_piecewise_best_fit():
    draw = random.Random(4)
    for capacity in (7, 64, 100):
        lengths = sorted((draw.randint(1, capacity) for _ in range(400)), reverse=True)
        rooms: list[int] = []
        for length in lengths:
            fits = [r for r in rooms if r >= length]
            if fits:
                rooms.remove(min(fits))
                rooms.append(min(fits) - length)
            else:
                rooms.append(capacity - length)
        runs = packing.best_fit_runs({n: lengths.count(n) for n in set(lengths)}, capacity)
        used = {first + k // each for _, a, b, first, each, _ in runs for k in range(b - a)}
        assert len(used) == len(rooms)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert subwords.count_tokens(none).count() == 0
    assert packing.pack_documents(none).count() == 0
