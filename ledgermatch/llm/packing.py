"""Best-fit decreasing packing of tokenised documents into sequences of a fixed length.

The packing rule is best-fit decreasing: pieces are taken from the longest to
the shortest, and each goes to the open sequence with the least room that still
takes it. A segment tree over the room left (0 to the sequence length) finds
that sequence in logarithmic time.

Pieces of one length are alike, and so are sequences with the same room. The
rule therefore runs on the number of pieces of each length, a table of at most
``capacity`` rows however many documents there are, and gives *runs*: "pieces
number a to b of this length go to sequences number s onwards, k in each, from
this offset on". The pieces themselves stay in Spark: each is numbered within
its length and looks its run up. Numbers within a length are worked out in
buckets, so a very common length is not one task's work.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from ledgermatch.llm.subwords import Chunks, byte_symbols, chunks_of, split_words
from ledgermatch.session import work_dir

#: Parts in which the pieces of one length are numbered.
BUCKETS = 256
_ID_BYTES = 4


class RoomTree:
    """Open sequences by the room they have left; a segment tree finds the tightest that fits."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.size)
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]

    def _mark(self, room: int) -> None:
        k = room + self.size
        self.any[k] = bool(self.open[room])
        while k > 1:
            k >>= 1
            self.any[k] = self.any[2 * k] or self.any[2 * k + 1]

    def put(self, room: int, first: int, count: int) -> None:
        """Add ``count`` sequences, numbered from ``first`` on, with this room."""
        if room and count:
            self.open[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        """Take out one run of sequences with exactly this room."""
        run = self.open[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The least room of an open sequence that is at least ``length``."""
        k = length + self.size
        if self.any[k]:
            return length
        while k > 1:
            if not k & 1 and self.any[k + 1]:
                k += 1
                while k < self.size:
                    k = 2 * k if self.any[2 * k] else 2 * k + 1
                return k - self.size
            k >>= 1
        return None


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (length, first rank, end rank, first sequence, pieces in each, offset of the first).

    ``counts`` has the number of pieces of each length from 1 to ``capacity``. Best fit puts
    equal pieces one after the other into the same sequence while they fit, because that
    sequence stays the tightest; so a run fills each of its sequences before the next.
    """
    tree, runs, sequences = RoomTree(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, each = capacity, capacity // length
                first, bins = sequences, -(-left // each)
                sequences += bins
            else:
                each = room // length
                first, bins = tree.take(room)
            placed = min(left, bins * each)
            full, rest = divmod(placed, each)
            runs.append((length, rank, rank + placed, first, each, capacity - room))
            tree.put(room - each * length, first, full)
            used = full
            if rest:
                tree.put(room - rest * length, first + full, 1)
                used += 1
            tree.put(room, first + used, bins - used)
            rank, left = rank + placed, left - placed
    return runs


class IdEncoder:
    """Token ids of texts as little-endian bytes, by the model of a ``tokenizers`` file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        state = self.tokenizer.get_added_tokens_decoder()
        self.specials = {t.content: i for i, t in state.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.starts = {s[:2] for s in self.specials}
        self.bytes = dict(enumerate(byte_symbols()))
        self.ids = [i.to_bytes(_ID_BYTES, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        self.known_words = Chunks(self.word)
        self.known = Chunks(self.chunk)

    def word(self, word: str) -> bytes:
        if not (word.isascii() and word.isprintable()):
            word = word.encode("utf-8").decode("latin-1").translate(self.bytes)
        ids = self.ids
        return b"".join([ids[t.id] for t in self.model.tokenize(word)])

    def forget(self) -> None:
        """Free what a task has remembered; the worker may run other jobs next."""
        self.known.clear()
        self.known_words.clear()

    def chunk(self, chunk: str) -> bytes:
        return b"".join(map(self.known_words.__getitem__, split_words(chunk, self.words)))

    def text(self, text: str) -> bytes:
        if self.cut and any(s in text for s in self.starts):
            return b"".join(self.specials[p].to_bytes(_ID_BYTES, "little") if p in self.specials
                            else b"".join(map(self.known.__getitem__, chunks_of(p))) for p in self.cut.split(text))
        return b"".join(map(self.known.__getitem__, chunks_of(text)))


@functools.lru_cache(maxsize=2)
def id_encoder(path: str) -> IdEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return IdEncoder(path)


def piece_checks(text: Column, vocabulary: str, capacity: int, end_id: int) -> Column:
    """For each text its pieces as (length, ids_crc32); every text ends with ``end_id``."""

    @F.pandas_udf("array<struct<length:long, ids_crc32:long>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, end, step = id_encoder(vocabulary), end_id.to_bytes(_ID_BYTES, "little"), capacity * _ID_BYTES

        def cut(text: str | None) -> list[dict]:
            ids = encoder.text(text or "") + end
            parts = [ids[k: k + step] for k in range(0, len(ids), step)]
            return [{"length": len(p) // _ID_BYTES, "ids_crc32": zlib.crc32(p)} for p in parts]

        for texts in batches:
            yield pd.Series([cut(t) for t in texts])
        encoder.forget()

    return pieces(text)


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to rows with doc_id, piece and length (1 to ``capacity``).

    ``pieces`` is read several times and should be stored. Rows may repeat: each gets a place
    of its own. An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BUCKETS)))
    sizes = dealt.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = spark.createDataFrame(best_fit_runs(counts, capacity),
                                 "length long, _from long, _to long, _first long, _each long, _at long")
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    order = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("_row", F.row_number().over(order) - 1)
              .join(starts, ["length", "_part"])
              .withColumn("_rank", F.col("_row") + F.col("_before")))
    nth = F.col("_rank") - F.col("_from")
    # the runs are bounded by the sequence length, not by the number of documents
    return (ranked.join(F.broadcast(runs.withColumnRenamed("length", "_length")),
                        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from"))
                        & (F.col("_rank") < F.col("_to")))
            .withColumn("sequence_id", F.col("_first") + F.floor(nth / F.col("_each")))
            .withColumn("offset", F.col("_at") + (nth % F.col("_each")) * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 4096,
                   end_id: int = 1) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A null text is empty and has the end id alone. Texts of more than ``capacity`` ids are cut
    into full pieces and a last one; shorter ones stay whole. Repeated rows are packed each for
    itself. Other columns of ``docs`` are not read.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    work_dir(docs.sparkSession)
    pieces = (docs.select("doc_id", F.posexplode(piece_checks(F.col("text"), vocabulary, capacity, end_id)))
              .select("doc_id", F.col("pos").alias("piece"),
                      (F.col("pos").cast("long") * capacity).alias("start"), "col.length", "col.ids_crc32")
              .checkpoint())  # texts are tokenised once
    return place(pieces, capacity)
