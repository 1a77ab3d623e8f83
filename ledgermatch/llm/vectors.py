"""Near-duplicate embeddings by sorted projection passes.

In each pass every vector gets a code: the signs of its projections on random
directions, one after the other. Similar vectors share most signs, so after
sorting by code they stand close together; each vector is compared with the next
``WINDOW`` ones of its label, and pairs that are similar enough are joined. Other
directions in other passes bring together what one pass parts. The more of a
label's vectors lie close around one, the more stand between a pair and the more
passes it takes: labels of up to ``SMALL`` vectors get as many as crowded ones
need, in larger ones the crowding is measured over the whole label. Only where
that asks for more comparisons than there are pairs are all pairs compared.

Equal vectors are one *node* and meet only once. Within each component found,
the links are then counted exactly, in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.streams import group_slices, map_groups
from ledgermatch.operators.graph import connected_components
from ledgermatch.session import work_dir

WINDOW = 32
#: Chance to miss a lone pair just at the similarity limit, at most, by which passes are counted.
MISSED = 1e-4
#: Nodes of a component or label that are compared with as many others at once.
BLOCK = 2000
#: Vectors around which the density of large labels is measured, and how many of a label speak for it alone.
PROBES, OWN_PROBES = 500, 20
#: Labels of up to so many vectors are taken to lie around one direction at a mean cosine of CROWDED.
SMALL, CROWDED = 4000, 0.9
_SIGNS, _ANGLES = 63, 256


def passes_for(vectors: int, limit: float) -> int:
    """The fewest passes that so many vectors need at cosine ``limit``: those for vectors in all directions evenly."""
    same_sign = 1 - math.acos(limit) / math.pi
    meets = same_sign ** max(1.0, math.log2(max(2, vectors) / WINDOW))
    return max(2, math.ceil(math.log(MISSED) / math.log1p(-min(meets, 0.99))))


def crowded_passes(vectors, limit: float):
    """Passes for a column of numbers of vectors whose mean cosine is ``CROWDED``."""
    # seen from their common direction, a pair at the limit stands at a wider angle
    half_angle = math.asin(min(1.0, math.sqrt((1 - limit) / 2 / (1 - CROWDED))))
    meets = F.pow(F.lit(1 - 2 * half_angle / math.pi), F.greatest(F.lit(1.0), F.log2(vectors / WINDOW)))
    return F.greatest(F.lit(2), F.ceil(math.log(MISSED) / F.log1p(-F.least(meets, F.lit(0.99))))).cast("int")


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1 in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def codes(rows: np.ndarray, number: int, seed: int) -> np.ndarray:
    """The concatenated signs of each row's projections in pass ``number``."""
    draw = np.random.default_rng([seed, number, rows.shape[1]])
    signs = rows @ draw.standard_normal((rows.shape[1], _SIGNS)) > 0
    return signs @ (np.int64(1) << np.arange(_SIGNS, dtype=np.int64)[::-1])


def join_pairs(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each one's group, after joining a[k] with b[k]."""
    label = np.arange(count)
    while len(a):
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            break
    return label


def meeting_chance(around: np.ndarray, limit: float) -> np.ndarray:
    """Chance that a vector meets another at cosine ``limit`` in a pass, for each row of ``around``.

    A row counts the vectors of the label by their angle to one of them, in equal steps up to a half turn.
    """
    signs = np.arange(_SIGNS + 1)
    alike = around @ (1 - np.arange(_ANGLES) / _ANGLES)[:, None] ** signs  # vectors that share the first signs
    return ((1 - math.acos(limit) / math.pi) ** signs * np.minimum(1, WINDOW / np.maximum(alike, 1))).max(1)


def passes_after(chance: np.ndarray, links: np.ndarray, most: int) -> int:
    """Passes after which vectors with so many links have met one but for MISSED; ``most`` if it takes more."""
    low, high = 2, max(2, most)
    while low < high:
        middle = (low + high) // 2
        if np.mean((1 - chance) ** (middle * np.maximum(1, links))) <= MISSED:
            high = middle
        else:
            low = middle + 1
    return low


def _measured_passes(nodes: DataFrame, sizes: dict[int, int], limit: float, seed: int) -> dict[int, int]:
    """Passes for each list of ``sizes``, from the angles between some of their vectors and all others."""
    drawn = nodes.orderBy(F.xxhash64("node", F.lit(seed)), "node").select("kind", "vector").limit(PROBES).toPandas()
    probes = {kind: unit_rows(own) for kind, own in drawn.groupby("kind")["vector"]}

    def tally(batches):
        around = {kind: np.zeros((len(own), _ANGLES + 1), np.int64) for kind, own in probes.items()}
        for batch in batches:
            for kind, own in batch.groupby("kind")["vector"]:
                if kind in probes:
                    cosine = unit_rows(own) @ probes[kind].T
                    step = np.minimum(np.arccos(np.clip(cosine, -1, 1)) * (_ANGLES / np.pi), _ANGLES - 1).astype(int)
                    place = step + np.arange(len(probes[kind])) * (_ANGLES + 1)
                    around[kind] += np.bincount(place.ravel(), minlength=around[kind].size).reshape(around[kind].shape)
                    around[kind][:, _ANGLES] += (cosine >= limit).sum(0)
        for kind, counts in around.items():
            probe, step = np.nonzero(counts)
            yield pd.DataFrame({"kind": kind, "probe": probe, "step": step, "n": counts[probe, step]})

    found = (nodes.select("kind", "vector").mapInPandas(tally, "kind long, probe int, step int, n long")
             .groupBy("kind", "probe", "step").agg(F.sum("n").alias("n")).toPandas())
    measured = {}
    for kind, own in found.groupby("kind"):
        around = np.zeros((len(probes[kind]), _ANGLES + 1))
        around[own["probe"], own["step"]] = own["n"]
        measured[kind] = meeting_chance(around[:, :_ANGLES], limit), around[:, _ANGLES] - 1
    every = tuple(np.concatenate(x) for x in zip(*measured.values()))
    return {kind: max(passes_for(size, limit), passes_after(
                *(measured[kind] if len(probes.get(kind, ())) >= OWN_PROBES else every), size // WINDOW + 1))
            for kind, size in sizes.items()}


def _links(nodes: DataFrame, limit: float, seed: int) -> DataFrame:
    """Links (a, b) that join similar nodes."""
    nodes = nodes.withColumn("kind", F.xxhash64("label", F.size("vector")))
    sizes = nodes.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    small = (nodes.join(sizes.where(F.col("n").between(2, SMALL)), "kind")
                  .withColumn("passes", crowded_passes(F.col("n"), limit)).drop("n"))
    large = {r["kind"]: r["n"] for r in sizes.where(F.col("n") > SMALL).toLocalIterator()}
    if not large:
        return _passed_links(small, limit, seed)

    def listed(passes: dict[int, int]) -> DataFrame:
        return F.broadcast(nodes.sparkSession.createDataFrame(list(passes.items()), "kind long, passes int"))

    passes = _measured_passes(nodes.join(listed(large), "kind", "left_semi"), large, limit, seed)
    dense = {kind: n for kind, n in passes.items() if 2 * WINDOW * n > large[kind]}
    passes = {kind: n for kind, n in passes.items() if kind not in dense}
    links = _passed_links(small.unionByName(nodes.join(listed(passes), "kind").select(*small.columns)), limit, seed)
    if not dense:
        return links
    return links.unionByName(_compared_links(nodes.join(listed(dense), "kind", "left_semi"), limit))


def _compared_links(nodes: DataFrame, limit: float) -> DataFrame:
    """Links (a, b) that join similar nodes of each kind, from all pairs."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        found, node = [np.zeros((0, 2), np.int64)], rows["node"].to_numpy()
        block = rows["block"].to_numpy()
        for own in group_slices(rows["meeting"].to_numpy()):
            unit, side = unit_rows(rows["vector"][own]), block[own] == block[own][0]
            mine, others = np.flatnonzero(side), np.flatnonzero(side if rows["alone"].iat[own.start] else ~side)
            a, b = np.nonzero(unit[mine] @ unit[others].T >= limit)
            root = join_pairs(len(unit), mine[a], others[b])
            moved = np.flatnonzero(root != np.arange(len(root)))
            found.append(np.column_stack([node[own][moved], node[own][root[moved]]]))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    # several blocks also for small labels, so that tasks share the work on one
    return map_groups(_meetings(nodes, nodes.select("node", F.col("kind").alias("component")), 4), "meeting", join,
                      "a long, b long")


def _passed_links(nodes: DataFrame, limit: float, seed: int) -> DataFrame:
    """Links (a, b) that join nodes which some of their ``passes`` finds similar."""

    @F.pandas_udf("array<long>")
    def all_codes(vectors: pd.Series, passes: pd.Series) -> pd.Series:
        out = pd.Series(index=vectors.index, dtype=object)
        for (_, number), own in vectors.groupby([vectors.map(len), passes]):
            rows = unit_rows(own)
            found = np.column_stack([codes(rows, k, seed) for k in range(number)])
            out[own.index] = pd.Series(list(found), index=own.index)
        return out

    def scan(batches):
        held = None
        for batch in batches:
            frame = batch if held is None else pd.concat([held, batch], ignore_index=True)
            found = []
            list_of, node = frame["list"].to_numpy(), frame["node"].to_numpy()
            for own in group_slices(list_of):
                rows = unit_rows(frame["vector"][own])
                pairs = [(k := np.flatnonzero(np.einsum("ij,ij->i", rows[:-d], rows[d:]) >= limit), k + d)
                         for d in range(1, min(WINDOW, len(rows) - 1) + 1)]
                if pairs:
                    root = join_pairs(len(rows), *(np.concatenate(x) for x in zip(*pairs)))
                    moved = np.flatnonzero(root != np.arange(len(rows)))
                    found.append(np.column_stack([node[own][moved], node[own][root[moved]]]))
            held = frame.iloc[-WINDOW:]  # the next batch goes on from here
            yield pd.DataFrame(np.concatenate(found or [np.zeros((0, 2), np.int64)]), columns=["a", "b"])

    # a pair that a partition's border parts meets in another pass
    return (nodes.select("node", "kind", "vector", F.posexplode(all_codes("vector", "passes")).alias("pass", "code"))
            .withColumn("list", F.xxhash64("kind", "pass"))
            .repartitionByRange("list", "code", "node").sortWithinPartitions("list", "code", "node")
            .select("list", "node", "vector").mapInPandas(scan, "a long, b long"))


def _meetings(nodes: DataFrame, components: DataFrame, least: int = 1) -> DataFrame:
    """The nodes of every two blocks of a component, and of each block alone, under one ``meeting``."""
    number = F.greatest(F.lit(least), F.ceil(F.count(F.lit(1)) / BLOCK))
    blocks = components.groupBy("component").agg(number.cast("int").alias("_blocks"))
    block, other = F.pmod("node", F.col("_blocks")).cast("int"), F.col("_other")
    return (components.join(blocks, "component")
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .select(F.xxhash64("component", F.least(block, other), F.greatest(block, other)).alias("meeting"),
                    "node", block.alias("block"), (block == other).alias("alone"))
            .join(nodes.select("node", "vector", "copies"), "node"))


def _count_links(nodes: DataFrame, components: DataFrame, limit: float) -> DataFrame:
    """(node, links): for every node of a component, the vectors of other nodes that are similar."""
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        links = np.zeros(len(rows), np.int64)
        block, alone = rows["block"].to_numpy(), rows["alone"].to_numpy()
        copies = rows["copies"].to_numpy(np.float64)
        for own in group_slices(rows["meeting"].to_numpy()):
            unit, side = unit_rows(rows["vector"][own]), block[own] == block[own][0]
            for mine, others in [(side, side)] if alone[own.start] else [(side, ~side), (~side, side)]:
                near = unit[mine] @ unit[others].T >= limit
                if mine is others:
                    np.fill_diagonal(near, False)
                links[np.flatnonzero(mine) + own.start] = near @ copies[own][others]
        return pd.DataFrame({"node": rows["node"], "links": links})

    return (map_groups(_meetings(nodes, components), "meeting", count, "node long, links long")
            .groupBy("node").agg(F.sum("links").alias("links")))


def group_similar_vectors(embeddings: DataFrame, limit: float = 0.98, seed: int = 11) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors link when their labels are equal and their cosine is at least ``limit``. Vectors that are
    null, zero or hold null or non-finite components, and those without a label, link with nothing, nor
    do vectors of different lengths. ``component_id`` is the smallest vec_id reachable by links and
    ``kept`` marks it. Rows that repeat a vec_id count each; other columns are not read.
    """
    work_dir(embeddings.sparkSession)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = (embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
            .withColumn("node", F.when(usable, F.xxhash64("label", "vector"))))
    nodes = (rows.where(F.col("node").isNotNull()).groupBy("node")
             .agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"),
                  F.min("vec_id").alias("first_id")).checkpoint())
    components = connected_components(_links(nodes, limit, seed)).checkpoint()
    counted = _count_links(nodes, components, limit)
    placed = (nodes.select("node", "copies", "first_id").join(components, "node", "left").join(counted, "node", "left")
              .withColumn("_group", F.coalesce("component", "node")))
    first = placed.groupBy("_group").agg(F.min("first_id").alias("component_id"))
    found = placed.join(first, "_group").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (rows.select("vec_id", "node").join(found, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
