"""Quality rules, toxicity, mixing, licences: hand-worked cases and held-out accuracy on made-up rows."""

from __future__ import annotations

import collections
import random
import re
import zlib

import pyarrow as pa
import pytest

from ledgermatch.llm import licences, mixing, rules, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(draw, n):
    return [draw.choice("kalo miru seta pano dovi lura benu tiko".split()) + draw.choice("abcdefghij") for _ in range(n)]


@pytest.fixture(scope="module")
def made_up(spark):
    """Clean, junk and toxic texts invented for the tests, with labels for most of them."""
    draw, docs, labels = random.Random(1), [], []
    for k in range(600):
        own, toxic, good = words(draw, draw.randint(60, 200)), k % 6 == 0, k % 5 != 1
        if toxic:
            own[draw.randrange(len(own))] = draw.choice(["grumsel", "Grumselig,", "grumselow"])
        if not good:
            own = [w + draw.choice(["###", "$$$", "%%%"]) for w in own]
        docs.append((k, " ".join(own), ["a", "b", None][k % 3], "x"))
        if k % 4:
            labels.append((k, int(good), int(toxic)))
    docs += [(600, None, "a", None), (601, "", "b", None)]
    return (spark.createDataFrame(docs, "doc_id long, text string, source string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_rule_counts_equal_plain_python():
    import pyarrow as pa

    def plain(t):
        own = WORD.findall(t)
        lines = [x for x in t.split("\n") if WORD.search(x)]
        grams = collections.Counter(zip(own, own[1:], own[2:]))
        again = {k + j for k, g in enumerate(zip(own, own[1:], own[2:])) if grams[g] > 1 for j in range(3)}
        return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again))

    texts = ["", "a", "\n\n", "a\na\na b\n a\n", "x y z x y z", "é è\né è\n", " a b c a b c ", "\r\na\r\na\r", "a" * 9000]
    counts = rules.rule_counts(pa.array([*texts, None]))
    assert [tuple(r) for r in counts[rules.BASE].itertuples(index=False)] == [plain(t) for t in [*texts, ""]]


def test_quality_keeps_clean_rows_and_drops_junk(made_up):
    docs, labels = made_up
    kept = {r["doc_id"]: r["kept"] for r in rules.judge_quality(docs, labels).collect()}
    assert len(kept) == 602 and not kept[600] and not kept[601]
    assert sum(kept[k] == (k % 5 != 1) for k in range(600)) >= 595


def test_quality_without_labels_uses_the_fixed_rules(made_up):
    docs, labels = made_up
    rows = rules.judge_quality(docs, labels.limit(0)).collect()
    assert all(r["kept"] != r["base_failed"] for r in rows)


def test_toxicity_on_held_out_rows(made_up):
    docs, labels = made_up
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert len(rows) == 602 and all(0 <= r["score"] <= 1 for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 600]
    assert {r["doc_id"] for r in held} == {k for k in range(600) if zlib.crc32(str(k).encode()) % 5 == 0}
    assert sum(r["predicted"] == (r["doc_id"] % 6 == 0) for r in held) >= 0.95 * len(held)
    assert len({r["score"] for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()}) == 1


def test_targets_share_the_excess():
    assert mixing.targets_of([10, 10, 10], [5, 2, 1]) == pytest.approx([18.75, 7.5, 3.75])
    assert mixing.targets_of([1, 10, 10], [5, 2, 1]) == pytest.approx([3, 12, 6])
    assert mixing.targets_of([0, 0], [5, 2]) == [0, 0]


def test_split_quotas_is_exact():
    table = mixing.split_quotas([7, 0, 30, 3], 6, seed=2)
    assert table.sum(0).tolist() == [7, 0, 30, 3]
    assert table.sum(1).max() - table.sum(1).min() <= 1


def test_toxicity_features_are_weighed_against_all_documents(made_up, monkeypatch):
    docs, labels = made_up
    seen, choose = [], toxicity.choose_features
    monkeypatch.setattr(toxicity, "choose_features", lambda *args: seen.append(args) or choose(*args))
    toxicity.fit(docs, labels, most_unlabelled=20)
    learnt = [r["text"] for r in docs.where("doc_id is not null and crc32(cast(cast(doc_id as string) as binary)) % 5 <> 0")
              .select("text").collect()]
    counts = collections.Counter(f for own in toxicity._feature_sets(pa.array(learnt, pa.string())).to_pylist() for f in own)
    feature, _, any_kind, _, n_any, _ = seen[0]
    assert n_any == len(learnt) and len(feature)
    assert dict(zip(feature.tolist(), any_kind.tolist())) == {f: counts[f] for f in feature.tolist()}


def test_mix_meets_targets_and_repeats(made_up):
    docs, _ = made_up
    rows = mixing.mix(docs).collect()
    assert len(rows) == 602
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r["source"]] += len(r["shards"]) * r["size"]
        target[r["source"]] = r["target"]
        assert len(r["shards"]) <= 3
    assert all(abs(taken[s] - target[s]) < 61 for s in target)  # less than the shortest text
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    copies = mixing.mixed_documents(docs, ["doc_id", "text", "source"])
    assert copies.count() == sum(len(r["shards"]) for r in rows)


def test_a_very_long_document_leaves_no_gap(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 100)
    docs = spark.createDataFrame([(k, "word " * (3000 if k == 0 else 10), "ab"[k % 2]) for k in range(1200)],
                                 "doc_id long, text string, source string")
    for seed in range(6):
        rows = mixing.mix(docs, weights=(1, 2), seed=seed).collect()
        for source in "ab":
            own = [r for r in rows if r.source == source]
            assert 0 <= own[0].target - sum(r["size"] * len(r.shards) for r in own) < 16, (seed, source)
        assert {s for r in rows for s in r.shards} <= set(range(16))


def test_licence_phrases_and_places():
    n, base, first, last, base_labels, labels, score = licences.scan("X. CC-BY, cc by\nAll rights RESERVED; cc byte")
    assert (n, base, first, last, base_labels, labels, score) == (10, 3, 1, 5, "cc-by,reserved", "cc-by,reserved", 1.0)
    assert licences.scan("") == (0, 0, None, None, "", "", 0.0)


@pytest.mark.parametrize("text, names, share", [
    ("MIT OR GPL-2.0-only", ["mit", "gpl-2.0-only"], 0.1),
    ("MIT AND GPL-2.0-only", ["mit", "gpl-2.0-only"], 0.6),
    ("(MIT OR GPL-3.0) AND Apache-2.0 -->", ["mit", "gpl-3.0", "apache-2.0"], 0.1),
    ("GPL-2.0 WITH Classpath-exception-2.0", ["gpl-2.0"], 0.3),
    ("MIT OR (", ["mit"], 0.1),
    ("MIT and", ["mit"], 0.1),
])
def test_licence_expressions(text, names, share):
    assert licences.read_expression(text) == (names, share)


def test_licence_expression_without_identifier():
    assert licences.read_expression("*/ and") is None


def test_licence_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, "SPDX-License-Identifier: MIT OR ISC\ncode"), (2, "cc by")],
                                 "doc_id long, text string")
    rows = sorted((r["doc_id"], r["n_base"], r["labels"]) for r in licences.scan_licences(docs).collect())
    assert rows == [(1, 0, ""), (2, 0, "isc,mit"), (2, 1, "cc-by")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for rows in (rules.judge_quality(docs, labels), toxicity.score_toxicity(docs, labels), mixing.mix(docs),
                 licences.scan_licences(docs)):
        assert rows.count() == 0
