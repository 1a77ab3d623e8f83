"""Hard negatives for contrastive training: vectors of other labels that score close below an anchor's positives.

A row's score is its inner product with the anchor. Anchors are a chosen part of
the rows; each is compared with all rows, in blocks:

* All rows are packed into blocks, the anchors into groups of about ``ANCHORS``,
  each with a minimum spanning tree over its anchors. Groups are handed to the
  tasks that hold the blocks, so many at once as fit ``BROADCAST_BYTES``.
* In a block the tree's root scores every row. A row's score for another anchor
  lies within edge length times the row's norm of its score for the parent, which
  bounds it from both sides; only rows whose bounds reach into the wanted window are
  scored, and bounds pass on from there to the next anchors.
* A first pass finds each anchor's best rows of its own label, a second one the best
  rows of other labels in the window that each positive's score opens.

Scores are exact for vectors of whole numbers as long as they stay under 2^53.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.session import work_dir

ROWS, ANCHORS = 2000, 1000
#: Anchor groups sent to all executors at once.
BROADCAST_BYTES = 64 << 20

_BLOCK = "dims int, ids binary, kinds binary, vectors binary"
_POSITIVES = "dims int, grove int, anchor_id long, positive_id long, positive_score double"
_NEGATIVES = "anchor_id long, positive_id long, positive_score double, negative_id long, negative_score double"


def pack(ids: np.ndarray, kinds: np.ndarray, vectors: np.ndarray) -> dict:
    """Rows of one length as one record; single precision where that holds every number."""
    single = vectors.astype(np.float32)
    vectors = single if (single == vectors).all() else vectors
    return {"dims": vectors.shape[1], "ids": ids.astype(np.int64).tobytes(), "kinds": kinds.astype(np.int64).tobytes(),
            "vectors": vectors.tobytes()}


def unpack(record: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, kinds, vectors) of a record."""
    ids = np.frombuffer(record["ids"], np.int64)
    width = np.float32 if len(record["vectors"]) == 4 * len(ids) * record["dims"] else np.float64
    vectors = np.frombuffer(record["vectors"], width).reshape(len(ids), record["dims"])
    return ids, np.frombuffer(record["kinds"], np.int64), vectors.astype(np.float64)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, parent): a minimum spanning tree by distance, each parent before its children (the root's is -1)."""
    count = len(vectors)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    nearest, parent = np.full(count, np.inf), np.full(count, -1)
    order, waiting, at = [], np.ones(count, bool), 0
    for _ in range(count):
        order.append(at)
        waiting[at] = False
        distance = squares + squares[at] - 2 * (vectors @ vectors[at])
        closer = waiting & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], at
        at = int(np.argmin(np.where(waiting, nearest, np.inf)))
    return np.array(order), parent


class Bounds:
    """Bounds on the scores of a block's rows for one anchor after the other, down the tree of their group."""

    def __init__(self, rows: np.ndarray, anchors: np.ndarray, parents: np.ndarray):
        self.rows, self.anchors, self.parents = rows, anchors, parents
        self.norms = np.linalg.norm(rows, axis=1)
        behind = np.where(parents[:, None] >= 0, anchors[parents], anchors)
        # a little wider than the edge, for rounding
        self.edges = np.linalg.norm(anchors - behind, axis=1) + 1e-9 * np.linalg.norm(anchors, axis=1)
        self.children = np.bincount(parents[parents >= 0], minlength=len(anchors))
        self.held: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def score(self, k: int, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(rows, their scores) for anchor k: those that ``wanted`` picks by lower and upper bounds."""
        parent = self.parents[k]
        if parent < 0:
            low = high = self.rows @ self.anchors[k]
            picked = wanted(low, high)
            scores = low[picked]
        else:
            reach = self.edges[k] * self.norms
            low, high = self.held[parent][0] - reach, self.held[parent][1] + reach
            picked = wanted(low, high)
            # picking most rows out costs more than scoring them all
            scores = (self.rows[picked] @ self.anchors[k] if 4 * len(picked) < len(self.rows)
                      else (self.rows @ self.anchors[k])[picked])
            low[picked] = high[picked] = scores
            self.children[parent] -= 1
            if not self.children[parent]:
                del self.held[parent]
        if self.children[k]:
            self.held[k] = low, high
        return picked, scores


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """The places of the ``count`` highest scores, the first ones among equals."""
    if len(scores) > count:
        some = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return some[np.argsort(-scores[some], kind="stable")[:count]]
    return np.argsort(-scores, kind="stable")


def _block_positives(pair: dict, count: int) -> list[tuple]:
    """The best rows of a block for each anchor of a group, among those of the anchor's label."""
    (ids, kinds, rows), (anchor_ids, anchor_kinds, anchors) = unpack(pair), unpack(pair["anchors"])
    bounds, found = Bounds(rows, anchors, np.frombuffer(pair["anchors"]["parents"], np.int64)), []
    for k, anchor in enumerate(anchor_ids.tolist()):
        same = np.flatnonzero((kinds == anchor_kinds[k]) & (ids != anchor))

        def wanted(low, high):
            least = np.partition(low[same], -count)[-count] if len(same) > count else -np.inf
            return same[high[same] >= least]

        picked, scores = bounds.score(k, wanted)
        best = _best(scores, count)
        found += [(pair["dims"], pair["grove"], anchor, *row) for row in zip(ids[picked[best]].tolist(), scores[best].tolist())]
    return found


def _block_negatives(pair: dict, count: int, low_percent: int, high_percent: int) -> list[tuple]:
    """The best rows of a block in the window of each positive, among those of other labels than the anchor's."""
    (ids, kinds, rows), (anchor_ids, anchor_kinds, anchors) = unpack(pair), unpack(pair["anchors"])
    bounds, found = Bounds(rows, anchors, np.frombuffer(pair["anchors"]["parents"], np.int64)), []
    positives: dict[int, list[tuple[int, float]]] = {}
    for row in pair["positives"]:
        positives.setdefault(row["anchor_id"], []).append((row["positive_id"], row["positive_score"]))
    for k, anchor in enumerate(anchor_ids.tolist()):
        own = positives.get(anchor, [])
        least = min((low_percent * score for _, score in own), default=np.inf)
        most = max((high_percent * score for _, score in own), default=-np.inf)
        picked, scores = bounds.score(k, lambda low, high: np.flatnonzero(
            (kinds != anchor_kinds[k]) & (100 * high >= least) & (100 * low <= most)))
        for positive, score in own:
            inside = np.flatnonzero((100 * scores >= low_percent * score) & (100 * scores <= high_percent * score))
            best = inside[_best(scores[inside], count)]
            found += [(anchor, positive, score, *row) for row in zip(ids[picked[best]].tolist(), scores[best].tolist())]
    return found


def _compared(blocks: DataFrame, groves: DataFrame, work: Callable[..., list[tuple]], schema: str) -> DataFrame:
    """``work`` on every block with every group of anchors, each chunk of groups sent to the blocks."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in schema.split(", ")]
        for batch in batches:
            for pair in batch.to_dict("records"):
                yield pd.DataFrame(work(pair), columns=names)

    size = F.octet_length("anchors.vectors") + F.lit(64 * ANCHORS)
    count, largest = groves.agg(F.max("grove") + 1, F.max(size)).head()
    at_once = max(1, BROADCAST_BYTES // (largest or 1))
    chunks = [groves.where(F.col("grove").between(k, k + at_once - 1)) for k in range(0, count or 1, at_once)]
    return reduce(DataFrame.unionByName,
                  [blocks.join(F.broadcast(chunk), "dims").mapInPandas(each, schema) for chunk in chunks])


def _packed(rows: DataFrame) -> DataFrame:
    """Blocks of up to ROWS rows of one length, by vec_id."""
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("vec_id")
            for _, own in batch.groupby(batch["vector"].map(len)):
                parts = [own.iloc[k:k + ROWS] for k in range(0, len(own), ROWS)]
                yield pd.DataFrame([pack(p["vec_id"].to_numpy(), p["kind"].to_numpy(), np.stack(p["vector"])) for p in parts])

    return rows.select("vec_id", "kind", "vector").mapInPandas(blocks, _BLOCK)


def _planted(anchors: DataFrame) -> DataFrame:
    """(dims, grove, anchors): groups of about ANCHORS anchors with their spanning trees."""
    def plant(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("vec_id")
        vectors = np.stack(own["vector"]).astype(np.float64)
        order, parent = spanning_tree(vectors)
        place = np.empty(len(order) + 1, np.int64)
        place[order], place[-1] = np.arange(len(order)), -1
        record = pack(own["vec_id"].to_numpy()[order], own["kind"].to_numpy()[order], vectors[order])
        return pd.DataFrame([{"dims": record["dims"], "grove": own["grove"].iloc[0],
                              "anchors": {**record, "parents": place[parent[order]].tobytes()}}])

    groups = -(-anchors.count() // ANCHORS)
    return (anchors.withColumn("grove", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, groups))).cast("int"))
            .withColumn("dims", F.size("vector")).groupBy("dims", "grove")
            .applyInPandas(plant, f"dims int, grove int, anchors struct<{_BLOCK}, parents binary>"))


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the ``positives`` best other rows of its label. For each of them, the
    ``negatives`` best rows of other labels are returned whose score is ``low_percent`` to ``high_percent``
    of the positive's; all of them where there are fewer. Ties go to the smaller vec_id. ``is_anchor`` is a
    condition on the columns of ``embeddings`` (vec_id, label, embedding; others are read only for it).

    Rows with a null id, label or vector, an empty vector, or null or non-finite components take no part,
    and vectors of different lengths don't meet. Rows that repeat a vec_id count once, as the smallest by
    label and vector. An empty table gives an empty one.
    """
    work_dir(embeddings.sparkSession)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = (embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"),
                              F.coalesce(is_anchor, F.lit(False)).alias("chosen"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "chosen")).alias("row"))
            .select("vec_id", F.xxhash64("row.label").alias("kind"), "row.vector", "row.chosen"))
    blocks = _packed(rows).checkpoint()
    groves = _planted(rows.where("chosen").select("vec_id", "kind", "vector").checkpoint()).checkpoint()
    by_score = lambda name: (F.desc(f"{name}_score"), F.asc(f"{name}_id"))
    best = (_compared(blocks, groves, lambda pair: _block_positives(pair, positives), _POSITIVES)
            .withColumn("_rank", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*by_score("positive"))))
            .where(F.col("_rank") <= positives).groupBy("dims", "grove")
            .agg(F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("positives")))
    found = _compared(blocks, groves.join(best, ["dims", "grove"]).checkpoint(),
                      lambda pair: _block_negatives(pair, negatives, low_percent, high_percent), _NEGATIVES)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(*by_score("negative"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
