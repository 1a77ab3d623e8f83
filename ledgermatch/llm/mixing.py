"""Mixing sources to target weights, from exact block quotas down a splitting tree.

Each source's documents are put in a random order (a hash of their id) and cut
into *blocks* of about equal size. A source's target gives its quota: so many
whole passes over the source, and for the rest the first blocks of that order,
the last of them only in part. Where a very long document leaves a gap there,
documents of the blocks after it fill the gap. The quotas of all sources are then divided among
the output shards by a splitting tree: at each node the blocks of every source
are divided between the left and the right half of the shards by one draw from
the multivariate hypergeometric distribution, so every block goes to exactly
one shard, shards hold equal numbers of blocks, and each shard is a fair sample
of the whole mix. Shards are shuffled on their own.

Texts are read once to count their words; plans are made from (id, source, size)
alone. The driver sees one row for each block, at most ``MOST_BLOCKS`` a source and
``MOST_CELLS`` in all (but one for each source at least).
All draws depend on ``seed`` and the document ids alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.session import work_dir

WORDS = "[^\\x20\\x09-\\x0D]+"
BLOCK_WORDS = 100_000
MOST_BLOCKS, MOST_CELLS = 4096, 1 << 20
#: Words of a shard, where the caller names no number of shards.
SHARD_WORDS = 1 << 21
#: More documents than these that fill gaps are joined by a shuffle.
BROADCAST_ROWS = 500_000


def targets_of(sizes: Sequence[float], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Share the total of ``sizes`` by weight; no source gets over ``most`` times its size.

    What a source can't take is shared again among the others by weight, until none is above.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    out, free, left = np.zeros(len(sizes)), np.ones(len(sizes), bool), sizes.sum()
    while free.any():
        share = left * weights / weights[free].sum()
        over = free & (share > most * sizes)
        if not over.any():
            out[free] = share[free]
            break
        out[over] = most * sizes[over]
        left -= out[over].sum()
        free &= ~over
    return out.tolist()


def split_quotas(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """(shard, source) numbers of blocks; columns sum to ``quotas``, rows differ by one block at most."""
    out = np.zeros((shards, len(quotas)), np.int64)
    total = int(sum(quotas))
    ends = [total * k // shards for k in range(shards + 1)]

    def split(first: int, last: int, own: np.ndarray) -> None:
        if last - first == 1:
            out[first] = own
            return
        middle = (first + last) // 2
        draw = np.random.default_rng([seed, first, last])
        left = draw.multivariate_hypergeometric(own, ends[middle] - ends[first], method="marginals")
        split(first, middle, left)
        split(middle, last, own - left)

    split(0, shards, np.asarray(quotas, np.int64))
    return out


def _fill(group: pd.DataFrame) -> pd.DataFrame:
    """Documents of one source, in random order, that still fit what it lacks."""
    group = group.sort_values(["_order", "doc_id"], kind="stable")
    left, picked = float(group["_left"].iloc[0]), []
    for words in group["_words"]:
        picked.append(words <= left)
        left -= words * picked[-1]
    return group.loc[picked, ["_source", "doc_id", "_order", "_words"]]


def _partly_taken(placed: DataFrame, plan: list[tuple]) -> DataFrame:
    """Documents that fill what the whole blocks of each source lack, as (_from, _id, _o).

    They come from the block after the whole ones. While a source lacks its average document or more,
    the search goes on in the blocks that follow, each time in twice as many.
    """
    spark = placed.sparkSession
    part, rows = spark.createDataFrame([], "_from string, _id long, _o long"), 0
    lacks, start, step = {row[0]: row[6] for row in plan if row[6] > 0}, 0, 1
    while lacks:
        left = spark.createDataFrame(list(lacks.items()), "_lacking string, _left double")
        ahead = F.col("_block") - F.col("_whole")
        found = (placed.where((ahead >= start) & (ahead < start + step))
                 .join(F.broadcast(left), F.col("_source").eqNullSafe(F.col("_lacking")))
                 .groupBy("_source", "_order", "doc_id", "_left").agg(F.sum("_size").alias("_words"))
                 .where(F.col("_words").between(1, F.col("_left")))
                 .groupBy("_source").applyInPandas(
                     _fill, "_source string, doc_id long, _order long, _words long").checkpoint())
        part = part.unionByName(found.select(F.col("_source").alias("_from"), F.col("doc_id").alias("_id"),
                                             F.col("_order").alias("_o")))
        sums = found.groupBy("_source").agg(F.sum("_words"), F.count(F.lit(1))).collect()
        taken, rows = {name: words for name, words, _ in sums}, rows + sum(n for _, _, n in sums)
        start, step = start + step, 2 * step
        lacks = {name: lack for name, _, _, blocks, _, whole, _, average, _ in plan if name in lacks
                 and (lack := lacks[name] - taken.get(name, 0)) >= average and whole + start < blocks}
    return F.broadcast(part) if rows <= BROADCAST_ROWS else part


def _plan(cells: pd.DataFrame, finest: int, weights: Sequence[float], most: int, shards: int | None, seed: int
          ) -> list[tuple]:
    """One row per source: name, size, target, blocks, whole passes, whole blocks more, words lacking,
    words of an average document, shard ends."""
    names = sorted(set(cells["_source"].dropna()), key=lambda s: s.encode("utf-8"))
    names += [None] * bool(cells["_source"].isna().any())
    groups = [cells[cells["_source"].isna() if n is None else cells["_source"] == n] for n in names]
    words = [np.bincount(g["_cell"], g["_words"], MOST_BLOCKS) for g in groups]
    sizes = [float(w.sum()) for w in words]
    averages = [size / max(1, int(g["_texts"].sum())) for size, g in zip(sizes, groups)]
    targets = targets_of(sizes, [weights[k % len(weights)] for k in range(len(names))], most)
    plan, quotas = [], []
    for name, own, size, target, average in zip(names, words, sizes, targets, averages):
        blocks = min(finest, 1 << int(size / BLOCK_WORDS).bit_length())
        own = own.reshape(blocks, -1).sum(1)
        passes = int(target // size) if size else 1
        rest = target - passes * size
        whole = min(blocks - 1, int(np.searchsorted(np.cumsum(own), rest, "right"))) if rest > 0 else 0
        lack = max(0.0, rest - own[:whole].sum())
        plan.append((name, int(size), target, blocks, passes, whole, float(lack), average))
        quotas.append(passes * blocks + whole + (lack > 0))
    if shards is None:
        shards = max(1, min(-(-int(sum(targets)) // SHARD_WORDS), MOST_CELLS // max(1, len(names))))
    ends = np.cumsum(split_quotas(quotas, shards, seed), axis=0)
    return [(*row, ends[:, k].tolist()) for k, row in enumerate(plan)]


def _ordered(docs: DataFrame, seed: int, *columns: Column | str) -> DataFrame:
    """Documents with their source and their place in its random order."""
    return (docs.select("doc_id", F.col("source").alias("_source"), *columns)
            .withColumn("_order", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)))
            .withColumn("_cell", F.floor(F.col("_order") / (1 << 28)).cast("int")))


def _blocks(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows of ``_ordered`` with their source's plan and their block."""
    return (rows.join(F.broadcast(plan), F.col("_source").eqNullSafe(F.col("_name")))
            .withColumn("_block", F.floor(F.col("_cell") * F.col("_blocks") / MOST_BLOCKS).cast("int")))


def _drawn(placed: DataFrame, part: DataFrame, seed: int) -> DataFrame:
    """Rows of ``_blocks`` with the shard of each copy that the mix takes, and a random place."""
    more = (F.col("_block") < F.col("_whole")) | F.col("_id").isNotNull()
    draws = F.sequence(F.lit(0), F.col("_passes") + more.cast("int") - 1)
    # what fills the gap goes where the block taken in part goes
    number = lambda k: k * F.col("_blocks") + F.when(k < F.col("_passes"), F.col("_block")).otherwise(
        F.least("_block", "_whole"))
    shard = lambda k: F.size(F.filter("_ends", lambda end: end <= number(k)))
    return (placed.join(part, (F.col("doc_id") == F.col("_id")) & (F.col("_order") == F.col("_o"))
                        & F.col("_source").eqNullSafe(F.col("_from")), "left")
            .withColumn("shards", F.when(F.col("_passes") + more.cast("int") > 0, F.transform(draws, shard))
                        .otherwise(F.array().cast("array<int>")))
            .withColumn("place", F.xxhash64("doc_id", "_order", F.lit(seed + 1))))


def _decided(docs: DataFrame, weights: Sequence[float], most: int, shards: int | None, seed: int
             ) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """(documents with their sizes and blocks, plan of each source, documents that fill gaps, shards)."""
    spark = docs.sparkSession
    work_dir(spark)
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("_size")
    sized = _ordered(docs, seed, size).checkpoint()
    sources = sized.select("_source").distinct().count()
    finest = min(MOST_BLOCKS, 1 << (MOST_CELLS // max(1, sources)).bit_length() - 1) if sources < MOST_CELLS else 1
    cells = sized.groupBy("_source", (F.floor(F.col("_cell") * finest / MOST_BLOCKS) * (MOST_BLOCKS // finest))
                          .cast("int").alias("_cell")).agg(
        F.sum("_size").alias("_words"), F.count_if(F.col("_size") > 0).alias("_texts")).toPandas()
    made = _plan(cells, finest, weights, most, shards, seed)
    plan = spark.createDataFrame(
        made, "_name string, source_size long, target double, _blocks int, _passes int, _whole int, _lack double, "
              "_average double, _ends array<long>")
    placed = _blocks(sized, plan)
    return placed, plan, _partly_taken(placed, made), len(made[0][-1]) if made else 1


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, shards: int | None = None, seed: int = 7
        ) -> DataFrame:
    """One row per document: doc_id, source, size (words), source_size, target, shards, place.

    ``shards`` lists the shard of each copy that the mix takes, 0 to ``most`` of them; ``place`` is a
    random number to order a shard by. A null text has no words. Sources are weighed in code-point
    order; null is a source of its own, the last one. Rows with the same id and source are taken
    alike. An empty table gives an empty one. Other columns of ``docs`` are not read. Without a given
    number of ``shards``, there is one for every SHARD_WORDS words of the mix.
    """
    placed, _, part, _ = _decided(docs, weights, most, shards, seed)
    return _drawn(placed, part, seed).select(
        "doc_id", F.col("_source").alias("source"), F.col("_size").alias("size"), "source_size", "target", "shards", "place")


def mixed_documents(docs: DataFrame, columns: Sequence[str], weights: Sequence[float] = (5, 2, 1), most: int = 3,
                    shards: int | None = None, seed: int = 7) -> DataFrame:
    """The mix itself: ``columns`` of every taken copy, ordered at random within each shard.

    Options and odd rows as in ``mix``. Whole documents are moved once, to their shards.
    """
    _, plan, part, count = _decided(docs, weights, most, shards, seed)
    rows = _blocks(_ordered(docs, seed, F.struct(*columns).alias("_kept")), plan)
    return (_drawn(rows, part, seed).select("_kept", "place", F.explode("shards").alias("_shard"))
            .repartition(count, "_shard").sortWithinPartitions("_shard", F.xxhash64("place", "_shard"))
            .select("_kept.*"))
