"""Groups of near-equal texts: an exact Jaccard join of word n-gram sets through prefix trees.

Texts with the same set are one *node*, named by a hash of the set, so copies
never meet each other. All n-grams have one global order, rare ones first.

1. Two sets with a Jaccard similarity of at least t share one of the first
   n - ceil(t n) + 1 n-grams of either. Nodes that share such an n-gram are
   gathered around the smallest of them. A pair that can't be similar is told
   by a parity bitmap of each set: sets differ in at least as many n-grams as
   their bitmaps do in bits. What is left falls into small *clusters*.
2. The sets of a cluster are stored in a prefix tree. A set is compared with all
   others at once: it runs down the tree, shares the overlap of common prefixes,
   and leaves a subtree when the n-grams that remain can't reach the similarity.
   Sets found join the component and leave the tree's count, so a large group of
   near copies costs few passes.
3. The links found are joined into components.

No pair is skipped: every step only leaves out pairs that can't reach t.
Gatherings of over ``BLOCK`` nodes are divided into blocks, and every two blocks
meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.streams import group_slices, map_groups
from ledgermatch.llm.wordhash import mix, shingle_sets, text_runs
from ledgermatch.operators.graph import connected_components
from ledgermatch.session import work_dir

#: Nodes of a gathering that one task compares with each other.
BLOCK = 2000
#: N-grams, at most, that have a place of their own at the end of the global order.
COMMON = 100_000
_LEAST_COMMON = 8
_BITS = np.array([bin(k).count("1") for k in range(256)], np.uint16)


def prefix_size(size: int, percent: int) -> int:
    """First n-grams of a set of which any similar set has one."""
    return size + -percent * size // 100 + 1


def node_of(grams: np.ndarray) -> int:
    """The name of a set: a signed 64-bit hash of all its members."""
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


class Order:
    """The global order: n-grams that are not common by their hash, then common ones from the rarest."""

    def __init__(self, common: np.ndarray):
        """``common`` goes from the rarest to the most frequent."""
        self.by_hash = np.argsort(common)
        self.sorted = common[self.by_hash]

    def first(self, grams: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` members of a sorted set."""
        if not len(self.sorted):
            return grams[:count].copy()
        at = np.minimum(np.searchsorted(self.sorted, grams), len(self.sorted) - 1)
        common = self.sorted[at] == grams
        rare = grams[~common][:count].copy()  # a slice would keep the whole set in memory
        if len(rare) == count:
            return rare
        return np.concatenate([rare, grams[common][np.argsort(self.by_hash[at[common]])][:count - len(rare)]])


def parity_bits(grams: np.ndarray) -> bytes:
    """A bitmap of about half as many bits as the set has members, at least 64: which bits are hit an odd number of times."""
    bits = 1 << max(6, (len(grams) // 2).bit_length())
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def may_be_similar(sizes: np.ndarray, bitmaps: list[bytes], percent: int) -> np.ndarray:
    """A component number for each set; sets in different components can't be similar."""
    order = np.argsort(sizes, kind="stable")
    sizes, bitmaps = sizes[order], [bitmaps[k] for k in order]
    width = np.array([len(b) for b in bitmaps])
    own = {w: np.frombuffer(b"".join(b for b in bitmaps if len(b) == w), np.uint8).reshape(-1, w)
           for w in np.unique(width).tolist()}
    root = np.arange(len(sizes))
    most = np.searchsorted(sizes, sizes * 100 // percent, "right")

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    first = {w: int(np.searchsorted(width, w)) for w in own}  # wider bitmaps belong to larger sets
    for k in range(len(sizes)):
        for w, rows in own.items():
            low, high = max(k + 1, first[w]), min(int(most[k]), first[w] + len(rows))
            if low >= high:
                continue
            other, mine = rows[low - first[w]: high - first[w]], np.frombuffer(bitmaps[k], np.uint8)
            while other.shape[1] > len(mine):  # halves of a wider bitmap lie over each other
                half = other.shape[1] // 2
                other = other[:, :half] ^ other[:, half:]
            differ = _BITS[other ^ mine].sum(1, dtype=np.int64)
            # |A - B| + |B - A| <= (1 - t) / (1 + t) (|A| + |B|) for similar sets
            for j in np.flatnonzero(differ * (100 + percent) <= (100 - percent) * (sizes[low:high] + sizes[k])):
                a, b = find(k), find(low + int(j))
                root[max(a, b)] = min(a, b)
    out = np.empty(len(sizes), np.int64)
    out[order] = [find(k) for k in range(len(sizes))]
    return out


class PrefixTree:
    """Sorted sets with their common prefixes stored once."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        #: Of each tree node: n-grams, children, size range of its sets, depth at its end, sets still waiting, set.
        self.grams: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.range: list[tuple[int, int]] = []
        self.depth: list[int] = []
        self.waiting: list[int] = []
        self.leaf: list[int] = []
        self.parent: list[int] = []
        self.leaf_node = [0] * len(sets)
        order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">u8").tobytes())
        work = [(order, 0, -1)]
        while work:
            members, depth, parent = work.pop()
            first, last = sets[members[0]], sets[members[-1]]
            shared = min(len(first), len(last))
            parts = first[depth:shared] != last[depth:shared]
            end = depth + int(parts.argmax()) if parts.any() else shared
            number = len(self.grams)
            sizes = [len(sets[k]) for k in members]
            self.grams.append(first[depth:end])
            self.children.append([])
            self.range.append((min(sizes), max(sizes)))
            self.depth.append(end)
            self.waiting.append(len(members))
            self.parent.append(parent)
            self.leaf.append(members[0] if len(members) == 1 else -1)
            if parent >= 0:
                self.children[parent].append(number)
            if len(members) == 1:
                self.leaf_node[members[0]] = number
                continue
            at = 0
            for k in range(1, len(members) + 1):
                a = sets[members[at]]
                if k == len(members) or len(a) == end or sets[members[k]][end] != a[end]:
                    work.append((members[at:k], end, number))
                    at = k

    def leave(self, k: int) -> None:
        """A set waits no longer."""
        node = self.leaf_node[k]
        while node >= 0:
            self.waiting[node] -= 1
            node = self.parent[node]

    def similar(self, k: int) -> list[int]:
        """Waiting sets that are similar to set k."""
        own, found, work = self.sets[k], [], [(0, 0, 0)]
        least = self.percent * len(own)
        while work:
            node, overlap, at = work.pop()
            low, high = self.range[node]
            if not self.waiting[node] or 100 * high < least or self.percent * low > 100 * len(own):
                continue
            grams = self.grams[node]
            if len(grams) and at < len(own):
                place = np.searchsorted(own, grams)
                overlap += int((own[np.minimum(place, len(own) - 1)] == grams).sum())
                at = int(np.searchsorted(own, grams[-1], "right"))
            reach = overlap + min(len(own) - at, high - self.depth[node])
            if (100 + self.percent) * reach < self.percent * (len(own) + low):
                continue
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
            else:
                work += [(child, overlap, at) for child in self.children[node]]
        return found

    def components(self) -> list[int]:
        """For each set the first set of its component."""
        label = [-1] * len(self.sets)
        for k in range(len(self.sets)):
            if label[k] >= 0:
                continue
            label[k] = k
            self.leave(k)
            reached = [k]
            while reached and self.waiting[0]:
                for j in self.similar(reached.pop()):
                    label[j] = k
                    self.leave(j)
                    reached.append(j)
        return label


def _summary(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows (doc_id, node, size) of all documents, and (null, n-gram, count) of first n-grams met repeatedly."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, own = [], [], {}
            for run in text_runs(batch["text"]):
                for s in shingle_sets(run, words):
                    nodes.append(node_of(s))
                    sizes.append(len(s))
                    if len(s):
                        own[nodes[-1]] = s[:prefix_size(len(s), percent)].copy()  # the rest of the set is let go
            gram, count = np.unique(np.concatenate([*own.values(), np.zeros(0, np.uint64)]), return_counts=True)
            gram, count = gram[count > 1].view(np.int64), count[count > 1]
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([batch["doc_id"].cast(pa.int64()), pa.nulls(len(gram), pa.int64())]),
                 pa.array(np.concatenate([np.array(nodes, np.int64), gram])),
                 pa.array(np.concatenate([np.array(sizes, np.int64), count])),
                 pa.array(np.arange(len(nodes) + len(gram)) >= len(nodes))], ["doc_id", "node", "size", "gram"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, node long, size long, gram boolean")


def common_grams(counts: DataFrame, most: int = COMMON) -> np.ndarray:
    """The ``most`` n-grams with the largest sums of their counts (gram, n), from the rarest to the most frequent.

    They are sorted in ranges and read from the first range on, so the driver gets about as many rows as it
    keeps. ``orderBy`` with ``limit`` would bring it that many from every task.
    """
    found = (counts.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= _LEAST_COMMON)
             .repartitionByRange(F.desc("n"), "gram").sortWithinPartitions(F.desc("n"), "gram").take(most))
    gram, n = np.array(found, np.int64).reshape(-1, 2).T
    return gram[np.lexsort((gram, n))].view(np.uint64)


def _gather(sets: DataFrame) -> DataFrame:
    """(around, node): the nodes that share a first n-gram, around the smallest of them.

    Spark takes rows made from lists for few, however long the lists are, and would send all n-grams through
    the driver to every task. The joins of this module that read such rows are therefore told to merge.
    """
    tokens = sets.select("node", F.explode("grams").alias("gram"))
    shared = (tokens.groupBy("gram").agg(F.min("node").alias("around"), F.max("node").alias("_last"))
              .where("around <> _last").select("gram", "around"))
    return tokens.join(shared.hint("merge"), "gram").select("around", "node").distinct()


def _clusters(docs: DataFrame, common: np.ndarray, words: int, percent: int) -> DataFrame:
    """(cluster, node): sets that may be similar to another of their cluster."""
    order = Order(common)

    def firsts(texts: pa.Array) -> pa.Array:
        rows = []
        for run in text_runs(texts):
            for s in shingle_sets(run, words):
                rows.append((node_of(s), len(s), order.first(s, prefix_size(len(s), percent)).view(np.int64)
                             if len(s) else np.zeros(0, np.int64), parity_bits(s)))
        node, size, grams, bits = zip(*rows) if rows else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(node, pa.int64()), pa.array(size, pa.int64()), pa.array(grams, pa.list_(pa.int64())),
             pa.array(bits, pa.binary())], ["node", "size", "grams", "bits"])

    sets = (docs.select(F.arrow_udf(firsts, "struct<node:long,size:long,grams:array<long>,bits:binary>")("text")
                        .alias("s")).select("s.*").where("size > 0").checkpoint())
    gathered = _gather(sets).checkpoint()
    blocks = (gathered.groupBy("around").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_blocks")))
    block, other = F.pmod("node", F.col("_blocks")).cast("int"), F.col("_other")
    details = sets.groupBy("node").agg(F.first("size").alias("size"), F.first("bits").alias("bits"))
    meetings = (gathered.join(blocks.hint("merge"), "around")
                .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
                .where((F.col("_blocks") == 1) | (block != other))
                .select(F.xxhash64("around", F.least(block, other), F.greatest(block, other)).alias("meeting"), "node")
                .join(details.hint("merge"), "node"))

    def narrow(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        node, size, bits = rows["node"].to_numpy(), rows["size"].to_numpy(), rows["bits"].tolist()
        for own in group_slices(rows["meeting"].to_numpy()):
            part = may_be_similar(size[own], bits[own], percent)
            rank = np.argsort(part, kind="stable")
            for cluster in group_slices(part[rank]):
                members = node[own][rank[cluster]]
                if len(members) > 1:
                    # equal clusters from different meetings get the same name and become one
                    out.append((node_of(members.astype(np.int64).view(np.uint64)), members))
        return pd.DataFrame({"cluster": np.repeat([c for c, _ in out], [len(m) for _, m in out]).astype(np.int64),
                             "node": np.concatenate([m for _, m in out] or [np.zeros(0, np.int64)])})

    return map_groups(meetings, "meeting", narrow, "cluster long, node long").distinct()


def group_similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents link when their sets of distinct ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100; component_id is the smallest doc_id reachable by links. A text with fewer
    words has its whole word sequence as one shingle. Texts without words, and null ones, link with
    nothing. Rows that repeat a doc_id each count; other columns of ``docs`` are not read.
    """
    work_dir(docs.sparkSession)
    summary = _summary(docs, words, percent).checkpoint()
    found = common_grams(summary.where("gram").select(F.col("node").alias("gram"), F.col("size").alias("n")))
    nodes = summary.where("not gram").select("doc_id", "node", "size")
    clusters = _clusters(docs, found, words, percent).checkpoint()
    # one document of each node brings the text
    bearers = (nodes.groupBy("node").agg(F.min("doc_id").alias("_id")).join(clusters.select("node").distinct(), "node"))
    texts = (docs.select(F.col("doc_id").alias("_id"), "text").join(bearers, "_id")
             .groupBy("node").agg(F.first("text").alias("text")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        sets = [s for run in text_runs(pa.array(rows["text"], pa.large_string())) for s in shingle_sets(run, words)]
        node = rows["node"].to_numpy()
        for own in group_slices(rows["cluster"].to_numpy()):
            links += [(node[own][k], node[own][j]) for k, j in enumerate(PrefixTree(sets[own], percent).components())
                      if k != j]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    links = map_groups(clusters.join(texts.hint("merge"), "node").select("cluster", "node", "text"), "cluster", compare,
                       "a long, b long")
    labels = connected_components(links)
    placed = (nodes.join(labels, "node", "left")
              .withColumn("_group", F.when(F.col("size") > 0, F.coalesce("component", "node"))))
    first = placed.where("size > 0").groupBy("_group").agg(F.min("doc_id").alias("component_id"))
    return (placed.join(first, "_group", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
