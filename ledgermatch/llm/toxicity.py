"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Only some toxic texts are known as such; the rest of the corpus holds others.
The classifier therefore learns from two samples, confirmed toxic texts and
texts of any kind, by the non-negative positive-unlabelled risk: the loss of
calling unlabelled texts clean, less the share of it that toxic texts among
them cause (known from the class prior), and never below zero.

A text is the set of its words, with their first four and six bytes as features
of their own, so that inflected and compound forms count too. The model is a
logistic one on the features that stand out among the toxic texts against all
documents, trained in numpy on the driver from bounded samples; all texts are
then scored in place.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.wordhash import Run, segment_hashes, text_runs, words_of
from ledgermatch.session import work_dir

#: Features are numbers below this.
SLOTS = 1 << 20
#: Bytes outside words: all of ASCII but letters and digits.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def features(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for every word and its two beginnings; repeats included."""
    words = words_of(run, lower=True, spaces=_BREAKS)
    data, parts = _LOWER[run.data], [words.hash]
    for size in (4, 6):
        parts.append(segment_hashes(data, words.start, np.minimum(words.end, words.start + size)) + np.uint64(size))
    mask = np.uint64(SLOTS - 1)
    return np.tile(words.text, 3), np.concatenate([(p & mask).astype(np.int64) for p in parts])


def _feature_sets(texts: pa.Array) -> pa.Array:
    lists = []
    for run in text_runs(texts):
        text, feature = features(run)
        pairs = np.unique(text * SLOTS + feature)
        cuts = np.searchsorted(pairs, np.arange(1, len(run.offsets) - 1) * SLOTS)
        lists += np.split((pairs % SLOTS).astype(np.int32), cuts)
    return pa.array(lists, pa.list_(pa.int32()))


class Model(NamedTuple):
    weights: np.ndarray  # float32, one for each feature
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1 for each text; texts without known features all score the same."""
        out = []
        for run in text_runs(texts):
            text, feature = features(run)
            known = self.weights[feature] != 0
            pairs = np.unique(text[known] * SLOTS + feature[known])
            out.append(np.bincount(pairs // SLOTS, self.weights[pairs % SLOTS], len(run.offsets) - 1))
        total = np.concatenate(out) if out else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -50, 50)))


def choose_features(feature: np.ndarray, toxic: np.ndarray, any_kind: np.ndarray, n_toxic: int, n_any: int,
                    most: int) -> np.ndarray:
    """The ``most`` features whose share among toxic texts lies furthest above that among all, in standard errors.

    ``toxic`` and ``any_kind`` are the numbers of texts that have each feature.
    """
    share = (any_kind + 1) / (n_any + 2)
    above = (toxic / max(1, n_toxic) - share) / np.sqrt(share * (1 - share) / max(1, n_toxic))
    best = np.lexsort([feature, -above])[:most]
    return np.sort(feature[best[(above[best] > 4) & (toxic[best] >= 3)]])


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300,
          rate: float = 0.1, decay: float = 1e-4) -> Model:
    """Minimise the non-negative risk with the sigmoid loss by gradient steps (Adam).

    Each text is the array of its chosen features. Without toxic or unlabelled texts every score is
    ``prior``.
    """
    weights = np.zeros(SLOTS, np.float32)
    low = float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6)))
    if not len(positive) or not len(unlabelled):
        return Model(weights, low)
    n_p, n_u = len(positive), len(unlabelled)
    texts = [*positive, *unlabelled]
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    chosen, column = np.unique(np.concatenate(texts).astype(np.int64), return_inverse=True)
    toxic = np.arange(len(texts)) < n_p
    w = np.zeros(len(chosen) + 1)
    w[-1] = low
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        total = np.bincount(row, w[column], len(texts)) + w[-1]
        s = 1 / (1 + np.exp(-np.clip(total, -50, 50)))  # loss of "clean" is s, of "toxic" 1 - s
        slope = s * (1 - s)
        clean_risk = s[~toxic].mean() - prior * s[toxic].mean()
        if clean_risk >= 0:
            g = np.where(toxic, -2 * prior / n_p, 1 / n_u) * slope
        else:  # the estimate has gone below what a risk can be: step back from it alone
            g = np.where(toxic, prior / n_p, -1 / n_u) * slope
        grad = np.append(np.bincount(column, g[row], len(chosen)), g.sum()) + decay * w
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    weights[chosen] = w[:-1]
    return Model(weights, float(w[-1]))


def calibrate(model: Model, toxic: np.ndarray, clean: np.ndarray) -> Model:
    """Shift the bias so that a score of 0.5 tells labelled toxic texts from clean ones best.

    ``toxic`` and ``clean`` are sums of weights. Among equally good places, the middle is taken.
    """
    if not len(toxic) or not len(clean):
        return model
    edges = np.unique(np.concatenate([toxic, clean]))
    cuts = (edges[1:] + edges[:-1]) / 2
    if not len(cuts):
        return model
    right = (np.searchsorted(np.sort(clean), cuts) / len(clean)
             + 1 - np.searchsorted(np.sort(toxic), cuts) / len(toxic))
    best = cuts[np.isclose(right, right.max())]
    return model._replace(bias=-float((best[0] + best[-1]) / 2))


def _document_counts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(f, any): how many documents have each of the ``wanted`` features, if any has."""
    asked = np.zeros(SLOTS, bool)
    asked[wanted] = True

    def count(batches):
        found = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for run in text_runs(batch.column(0)):
                text, feature = features(run)
                known = asked[feature]
                slot, n = np.unique(np.unique(text[known] * SLOTS + feature[known]) % SLOTS, return_counts=True)
                found[slot] += n
        slot = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(found[slot])], ["f", "any"])

    return docs.select("text").mapInArrow(count, "f int, any long").groupBy("f").agg(F.sum("any").alias("any"))


def fit(docs: DataFrame, labels: DataFrame, most_positive: int = 3000, most_unlabelled: int = 9000,
        most_features: int = 2000, folds: int = 5, seed: int = 3) -> Model:
    """Train on documents outside the held-out fold.

    All of them count for the choice of features; the gradient steps take bounded samples, by a hash of the ids.
    The class prior is the share of toxic rows among all labelled ones outside that fold. As many
    labelled clean texts as toxic ones, at most, serve only to place the score of 0.5.
    """
    def learnt(column: str):
        return F.crc32(F.col(column).cast("string").cast("binary")) % folds != 0

    labelled = labels.where(F.col("toxic").isNotNull() & learnt("doc_id"))
    prior = labelled.agg(F.avg("toxic")).head()[0] or 0.0
    corpus = docs.where(F.col("doc_id").isNotNull() & learnt("doc_id"))
    chance = F.xxhash64("doc_id", F.lit(seed))
    def some(rows: DataFrame, most: int, kind: str) -> DataFrame:
        return rows.orderBy(chance).limit(most).select(F.col("doc_id").alias("_id"), F.lit(kind).alias("_kind"))

    wanted = (some(labelled.where("toxic = 1"), most_positive, "toxic")
              .unionByName(some(labelled.where("toxic = 0"), most_positive, "clean"))
              .unionByName(some(corpus, most_unlabelled, "any")))
    work_dir(docs.sparkSession)
    rows = (docs.select("doc_id", "text").join(F.broadcast(wanted), F.col("doc_id") == F.col("_id"))
            .select("doc_id", "_kind", F.arrow_udf(_feature_sets, "array<int>")("text").alias("f")).checkpoint())
    sizes = {r["_kind"]: r["count"] for r in rows.groupBy("_kind").count().collect()}
    seen = (rows.where(F.col("_kind") == "toxic").select(F.explode("f").alias("f")).groupBy("f")
            .agg(F.count(F.lit(1)).alias("toxic")).where("toxic >= 3").toPandas())
    everywhere = _document_counts(corpus, seen["f"].to_numpy(np.int64)).toPandas()
    seen = seen.merge(everywhere, "left", "f").fillna({"any": 0})
    chosen = choose_features(*(seen[c].to_numpy(np.int64) for c in ("f", "toxic", "any")), sizes.get("toxic", 0),
                             corpus.count(), most_features)
    known = F.array_intersect("f", F.lit(chosen.astype(np.int32))) if len(chosen) else F.array().cast("array<int>")
    texts = rows.select("_kind", "doc_id", known.alias("f")).toPandas().sort_values(["_kind", "doc_id"], kind="stable")
    sets = {k: [np.asarray(f, np.int64) for f in texts.loc[texts["_kind"] == k, "f"]] for k in ("toxic", "clean", "any")}
    model = train(sets["toxic"], sets["any"], float(prior))
    sums = {k: np.array([model.weights[f].sum() for f in v]) for k, v in sets.items()}
    return calibrate(model, sums["toxic"], sums["clean"])


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, keep: tuple[str, ...] = (),
                   **sizes) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1 from a score of 0.5), and ``keep``.

    ``held_out`` marks ids with crc32 mod ``folds`` = 0, whose labels are never learnt from. Only the
    text is an input; null and empty texts have no features and score the same low value. Repeated
    rows are scored each for itself. Without toxic labels every score is the class prior.
    """
    model = fit(docs, labels, folds=folds, **sizes)
    score = F.arrow_udf(lambda texts: pa.array(model.score(texts)), "double")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0
    return (docs.select("doc_id", F.struct(F.lit(0).alias("_"), *keep).alias("_row"), held_out.alias("held_out"),
                        score("text").alias("score"))
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                    *[F.col("_row")[c].alias(c) for c in keep]))
