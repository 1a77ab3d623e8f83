"""Quality rules: fixed rule statistics of every text, judged by an isolation forest.

The statistics (symbols, repeated lines and word sequences, capitals, marks) are
counted for whole texts in numpy. Two fixed rules reject a text outright; the
rest is judged by an isolation forest: trees of random splits, in which unusual
documents end on short paths. The trees split the whole range of each statistic
over the labelled rows and are grown from the good ones, so a region without
good documents is cut off after few splits. The threshold on the mean path is
calibrated on labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.wordhash import Run, mix, ngrams, segment_hashes, text_runs, words_of

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_STARTS = (np.arange(256) & 0xC0) != 0x80  # first bytes of characters
_KINDS = {"letters": _STARTS & ~_SPACES, "symbols": np.isin(np.arange(256), list(b"#*$%&|<>")),
          "capitals": np.isin(np.arange(256), range(65, 91)),
          "marks": np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]),
          "digits": np.isin(np.arange(256), range(48, 58))}


def _per_text(run: Run, kind: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(kind[run.data], dtype=np.int64)))
    return np.diff(sums[run.offsets])


def _seen_before(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each (text, value) stands at an earlier place too; whether it stands anywhere else."""
    key = mix(value ^ mix(text.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    earlier, other = np.zeros(len(key), bool), np.zeros(len(key), bool)
    earlier[order[1:]] = same
    other[order[1:]] |= same
    other[order[:-1]] |= same
    return earlier, other


def rule_counts(texts: pa.Array | pa.ChunkedArray) -> pd.DataFrame:
    """BASE and the counts of capitals, marks and digits of each text; null and empty texts count 0."""
    parts = []
    for run in text_runs(texts):
        n = len(run.offsets) - 1
        words = words_of(run)
        kinds = {k: _per_text(run, v) for k, v in _KINDS.items()}
        # lines: cut at \n and at the ends of texts; only those with a word count
        cuts = np.union1d(np.flatnonzero(run.data == 0x0A), run.offsets[1:] - 1)
        line = np.searchsorted(cuts, words.start, "left")
        line = np.unique(line)
        start = np.where(line > 0, cuts[line - 1] + 1, 0) if len(cuts) else line
        end = cuts[line] if len(cuts) else line
        end = end + (run.data[end] != 0x0A) if len(line) else end
        owner = np.searchsorted(run.offsets, start, "right") - 1
        dup, _ = _seen_before(owner, segment_hashes(run.data, start, end))
        text, grams = ngrams(words, 3)
        inside = np.flatnonzero(text >= 0)
        _, again = _seen_before(text[inside], grams[inside])
        repeated = np.zeros(len(words.hash) + 2, bool)
        for k in range(3):
            repeated[inside[again] + k] = True
        parts.append(pd.DataFrame({
            "n_words": np.bincount(words.text, minlength=n), "word_chars": kinds["letters"],
            "n_symbols": kinds["symbols"], "n_dup_lines": np.bincount(owner[dup], minlength=n),
            "n_repeat_words": np.bincount(words.text[repeated[:len(words.hash)]], minlength=n),
            "capitals": kinds["capitals"], "marks": kinds["marks"], "digits": kinds["digits"],
            "n_lines": np.bincount(owner, minlength=n)}))
    return pd.concat(parts, ignore_index=True).astype("int64") if parts else pd.DataFrame(
        {c: pd.Series(dtype="int64") for c in [*BASE, "capitals", "marks", "digits", "n_lines"]})


def statistics(counts: pd.DataFrame) -> np.ndarray:
    """The shares that the forest splits, one row per text, all between 0 and 1."""
    chars, words = counts["word_chars"].clip(lower=1), counts["n_words"].clip(lower=1)
    return np.column_stack([
        counts["n_symbols"] / chars, counts["marks"] / chars, counts["capitals"] / chars,
        counts["n_repeat_words"] / words, counts["n_dup_lines"] / counts["n_lines"].clip(lower=1)]).astype(float)


def base_failed(counts: pd.DataFrame) -> pd.Series:
    """The fixed rules: under 50 words, or over half of them in repeated 3-word windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


class Forest(NamedTuple):
    """Trees as rows of nodes; a node's children are 2k+1 and 2k+2."""

    feature: np.ndarray    # (trees, nodes); -1 at a leaf
    split: np.ndarray
    path: np.ndarray       # length of the path that ends at the node
    least: float           # documents with a shorter mean path are rejected

    def paths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(rows), np.int64)
            while (inner := feature[node] >= 0).any():
                right = rows[every, np.maximum(feature[node], 0)] > split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += path[node]
        return total / len(self.path)


def _expected_path(n: int) -> float:
    """Mean path of an unsuccessful search in a random tree of n rows: what a full leaf still hides."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow_forest(good: np.ndarray, top: np.ndarray, trees: int = 100, rows: int = 256, depth: int = 10,
                seed: int = 5) -> Forest:
    """Random splits between 0 and ``top`` of each statistic, until a region is empty or ``depth`` is reached."""
    draw, nodes = np.random.default_rng(seed), 2 ** (depth + 1) - 1
    feature, split, path = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
    usable = np.flatnonzero(top > 0)
    for t in range(trees):
        sample = good[draw.choice(len(good), min(rows, len(good)), replace=False)]
        waiting = [(0, 0, sample, np.zeros(len(top)), top.astype(float))]
        while waiting:
            k, level, inside, low, high = waiting.pop()
            path[t, k] = level + _expected_path(len(inside))
            if level == depth or len(inside) < 2 or not len(usable):
                continue
            f = feature[t, k] = draw.choice(usable)
            at = split[t, k] = draw.uniform(low[f], high[f])
            below, above = high.copy(), low.copy()
            below[f] = above[f] = at
            right = inside[:, f] > at
            waiting += [(2 * k + 1, level + 1, inside[~right], low, below),
                        (2 * k + 2, level + 1, inside[right], above, high)]
    return Forest(feature, split, path, 0.0)


def fit_forest(counts: pd.DataFrame, quality: np.ndarray, wrong: float = 0.002) -> Forest | None:
    """Grow on rows of quality 1 and set the threshold that tells the two kinds apart best.

    Of the good rows a share of ``wrong`` at most is rejected. None without good rows: then the
    fixed rules judge alone.
    """
    passed = ~base_failed(counts).to_numpy()  # the others never come before the forest
    top = statistics(counts).max(0, initial=0)
    rows, good = statistics(counts[passed]), quality[passed] == 1
    if not good.any():
        return None
    forest = grow_forest(rows[good], top)
    paths = forest.paths(rows)
    highest = np.quantile(paths[good], wrong)
    cuts = np.append(np.unique(paths[paths <= highest]), highest)
    gain = [(paths[~good] < c).sum() / max(1, (~good).sum()) - (paths[good] < c).mean() for c in cuts]
    best = np.flatnonzero(np.isclose(gain, max(gain)))
    return forest._replace(least=float(cuts[best[len(best) // 2]]))


COUNTS = [*BASE, "capitals", "marks", "digits", "n_lines"]


def _count(texts: pa.Array) -> pa.Array:
    counts = rule_counts(texts)
    return pa.StructArray.from_arrays([pa.array(counts[c]) for c in COUNTS], COUNTS)


def labelled_counts(docs: DataFrame, labels: DataFrame, most: int, seed: int) -> pd.DataFrame:
    """Rule counts and quality of at most ``most`` labelled documents, chosen by a hash of their ids."""
    chosen = (labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").alias("_id"), "quality")
              .orderBy(F.xxhash64("_id", F.lit(seed)), "quality").limit(most))
    count = F.arrow_udf(_count, "struct<" + ",".join(f"{c}:long" for c in COUNTS) + ">")
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
            .select("doc_id", "quality", count("text").alias("c")).select("doc_id", "quality", "c.*").toPandas()
            .sort_values(["doc_id", "quality", *COUNTS], ignore_index=True))


def judge_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 5000, seed: int = 5,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, the BASE counts, base_failed, path, kept, and the columns of ``keep``.

    ``base_failed``: under 50 words, or over half of the words in repeated 3-word windows. Null and
    empty texts have no words and fail. Repeated rows are judged each for itself. The forest is fitted
    on at most ``most_labelled`` rows of ``labels`` (doc_id, quality); without good ones among them,
    ``kept`` is the opposite of ``base_failed``.
    """
    sample = labelled_counts(docs, labels, most_labelled, seed)
    forest = fit_forest(sample, sample["quality"].to_numpy())

    def judge(texts: pa.Array) -> pa.Array:
        counts = rule_counts(texts)
        failed = base_failed(counts)
        path = forest.paths(statistics(counts)) if forest else np.zeros(len(counts))
        kept = ~failed & (path >= forest.least if forest else True)
        return pa.StructArray.from_arrays([*[pa.array(counts[c]) for c in BASE], pa.array(failed), pa.array(path),
                                           pa.array(kept)], [*BASE, "base_failed", "path", "kept"])

    kind = "struct<" + ",".join(f"{c}:long" for c in BASE) + ",base_failed:boolean,path:double,kept:boolean>"
    verdict = docs.select("doc_id", F.struct(F.lit(0).alias("_"), *keep).alias("_row"),
                          F.arrow_udf(judge, kind)("text").alias("_v"))
    return verdict.select("doc_id", "_v.*", *[F.col("_row")[c].alias(c) for c in keep])
