"""Text and vector groups against a comparison of every pair."""

from __future__ import annotations

import random
import re

import numpy as np

from ledgermatch.llm import textjoin, vectors


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def shingles(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def made_up_texts():
    draw = random.Random(9)
    vocabulary = [f"w{k}" for k in range(400)]
    passage = " ".join(draw.choices(vocabulary, k=40))
    texts = ["", None, "  \n", "Two words", "two WORDS", "two words more"]
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.choice([6, 30, 120, 300]))
        for change in (0, 0, 1, 2, 5):
            words = list(base)
            for k in draw.sample(range(len(words)), min(change, len(words))):
                words[k] = draw.choice(vocabulary)
            texts.append(" ".join(words))
        texts.append(passage + " " + " ".join(draw.choices(vocabulary, k=25)))
    return texts


def test_text_groups_equal_all_pairs(spark, monkeypatch):
    texts = dict(enumerate(made_up_texts()))
    sets = {k: shingles(t) for k, t in texts.items()}
    want = components(list(texts), lambda a, b: bool(sets[a]) and bool(sets[b])
                      and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, node int")
    for block in (textjoin.BLOCK, 3):  # also with every gathering in several blocks
        monkeypatch.setattr(textjoin, "BLOCK", block)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in textjoin.group_similar_texts(docs).collect()}
        assert got == {k: (len(sets[k]), want[k]) for k in texts}


def test_prefix_tree_finds_what_all_pairs_find():
    draw = np.random.default_rng(3)
    for _ in range(30):
        base = np.unique(draw.integers(0, 500, 80).astype(np.uint64))
        sets = [np.unique(np.where(draw.random(len(base)) < draw.choice([0, .03, .1]),
                                   draw.integers(0, 500, len(base)).astype(np.uint64), base)) for _ in range(12)]
        sets = [np.array(s, np.uint64) for s in sorted({tuple(s.tolist()) for s in sets})]
        same = lambda a, b: 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
        assert textjoin.PrefixTree(sets, 80).components() == list(components(range(len(sets)), same).values())


def test_vector_groups_equal_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(5)
    rows, k = [], 0
    for label in (1, 2):
        for _ in range(20):
            base = draw.standard_normal(16)
            for spread in (0, 0, 0.03, 0.05, 0.08):
                rows.append((k, (base + spread * draw.standard_normal(16)).tolist(), label))
                k += 1
    odd = [(k, None, 1), (k + 1, [0.0] * 16, 1), (k + 2, [float("nan")] * 16, 1), (k + 3, rows[0][1], None),
           (k + 4, [None, *rows[0][1][1:]], 1), (k + 5, [1e200 * x for x in rows[0][1]], 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows} | {k + 5: np.array(rows[0][1]) / np.linalg.norm(rows[0][1])}
    label = {i: one for i, _, one in rows} | {k + 5: 1}
    linked = lambda a, b: a in unit and b in unit and label[a] == label[b] and unit[a] @ unit[b] >= 0.98
    ids = [r[0] for r in [*rows, *odd]]
    want = components(ids, linked)
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    for block in (vectors.BLOCK, 3):
        monkeypatch.setattr(vectors, "BLOCK", block)
        got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"])
               for r in vectors.group_similar_vectors(table).collect()}
        assert got == {i: (sum(linked(i, j) for j in ids if j != i), want[i], want[i] == i) for i in ids}


def test_lone_pairs_among_vectors_of_a_common_direction(spark, monkeypatch):
    draw = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    alone = unit(3 * unit(draw.standard_normal((1, 64))) + unit(draw.standard_normal((3000, 64))))  # mean cosine 0.9
    aside = draw.standard_normal((150, 64))
    aside = unit(aside - (aside * alone[:150]).sum(1, keepdims=True) * alone[:150])
    rows = np.concatenate([alone, 0.981 * alone[:150] + (1 - 0.981 ** 2) ** 0.5 * aside])
    want = {i: i for i in range(3000)} | {3000 + i: i for i in range(150)}
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)],
                                  "vec_id long, embedding array<double>, label int")
    for small in (vectors.SMALL, 20):  # taken to be crowded, then measured
        monkeypatch.setattr(vectors, "SMALL", small)
        got = {r["vec_id"]: r["component_id"] for r in vectors.group_similar_vectors(table).collect()}
        assert got == want


def test_empty_tables(spark):
    assert textjoin.group_similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.group_similar_vectors(none).count() == 0


def test_only_the_first_range_of_common_ngrams_reaches_the_driver(spark):
    counts = spark.range(40_000).selectExpr("id % 20000 AS gram", "4 + id % 50 AS n")  # every n-gram stands there twice
    context, setting = spark.sparkContext, "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    context.setJobGroup("common n-grams", "common n-grams")
    try:
        found = textjoin.common_grams(counts, 100)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.unset(setting)
    assert found.tolist() == [49 + 50 * k for k in range(100)]
    status = context.statusTracker()
    last = status.getJobInfo(max(status.getJobIdsForGroup("common n-grams")))
    assert status.getStageInfo(max(last.stageIds)).numTasks == 1
    assert textjoin.common_grams(counts.where("false")).tolist() == []


def test_ngrams_are_joined_without_passing_the_driver(spark):
    sets = spark.createDataFrame([(1, [7, 8]), (2, [8, 9]), (3, [10])], "node long, grams array<long>")
    gathered = textjoin._gather(sets)
    assert sorted(map(tuple, gathered.collect())) == [(1, 1), (1, 2)]
    assert "Broadcast" not in gathered._jdf.queryExecution().executedPlan().toString()
