"""Byte-level encoding and decoding against the tokenizer library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgermatch.llm import bytepairs

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Texts made up for the tests.
TEXTS = ["", "   ", "Plain words, and more.", "İstanbul I'LL don't", "a\x1cb \x1f c\x85d\xa0 e", "é ́a 数据 123 ①٣", "\x00\x01",
         "<|endoftext|>x<|endoftext|> <|endof", "'S's't 're", "one two\n\tthree  " * 3000, "a" * 50_000, "ab" * 4000,
         "new letters Ᲊᲊ 𐵀1"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def coder():
    return bytepairs.byte_pairs(VOCABULARY)


def ids_of(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_documents_equal_the_library(spark, library):
    rows = [(k, t, 1) for k, t in enumerate([*TEXTS, None])] + [(2, TEXTS[2], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    coded = bytepairs.encode_documents(docs)
    found = coded.withColumn("again", bytepairs.decoded(F.col("ids"), VOCABULARY)).collect()
    want = [(k, library.encode(t or "", add_special_tokens=False).ids, t or "") for k, t, _ in rows]
    assert sorted((r["doc_id"], ids_of(r["ids"]), r["text"]) for r in found) == sorted(want)
    assert all(r["n_tokens"] == len(ids_of(r["ids"])) and r["again"] == r["text"] for r in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bytepairs.encode_documents(docs).count() == 0


def test_every_token_encodes_to_itself(coder):
    assert [k for k in range(50_256) if ids_of(coder.word(coder.bytes_of[k])) != [k]] == []


def test_random_texts_equal_the_library(coder, library):
    draw = random.Random(3)
    letters = ["a", "b", "e", "h", "r", "t", "in", "s", " ", "  ", "'", "\n", "é", "١", "!", "​", "\U0001f600", "Ᲊ"]
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 40))) for _ in range(5000)]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert ids_of(coder.encode(text)) == want.ids, text


def test_any_ids_decode_as_in_the_library(coder, library):
    draw = random.Random(4)
    for _ in range(500):
        ids = [draw.randrange(50_257) for _ in range(12)]
        assert coder.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)
