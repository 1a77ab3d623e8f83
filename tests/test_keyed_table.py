"""The keyed merge table of the streaming jobs: changes per batch, resolved on read."""

from __future__ import annotations

import uuid

from ledgermatch.sinks.keyed import KeyedTable, diff_changes, latest_per_key

SCHEMA = "k string, v double"


def rows(table, spark, upto=None):
    return sorted((tuple(r) for r in table.read(spark, upto).collect()), key=str)


def test_upsert_delete_and_null_set(spark, scratch):
    t = KeyedTable(str(scratch / f"t-{uuid.uuid4().hex}"), ["k"])
    t.write_batch(0, spark.createDataFrame([("a", 1.0), ("b", 2.0)], SCHEMA),
                  null_rows=spark.createDataFrame([(None, 9.0), (None, 8.0)], SCHEMA))
    assert rows(t, spark) == sorted([("a", 1.0), ("b", 2.0), (None, 9.0), (None, 8.0)], key=str)
    t.write_batch(1, spark.createDataFrame([("b", 3.0), ("c", 4.0)], SCHEMA),
                  deleted_keys=spark.createDataFrame([("a",)], "k string"),
                  null_rows=spark.createDataFrame([], SCHEMA))
    assert rows(t, spark) == [("b", 3.0), ("c", 4.0)]
    assert rows(t, spark, upto=0) == sorted([("a", 1.0), ("b", 2.0), (None, 9.0), (None, 8.0)], key=str)


def test_rerun_of_a_batch_replaces_it(spark, scratch):
    t = KeyedTable(str(scratch / f"t-{uuid.uuid4().hex}"), ["k"])
    t.write_batch(0, spark.createDataFrame([("a", 1.0)], SCHEMA))
    t.write_batch(1, spark.createDataFrame([("a", 2.0), ("b", 5.0)], SCHEMA))
    t.write_batch(1, spark.createDataFrame([("a", 2.0), ("b", 5.0)], SCHEMA))
    assert rows(t, spark) == [("a", 2.0), ("b", 5.0)]
    assert t.read(spark).count() == 2


def test_null_key_as_value(spark, scratch):
    t = KeyedTable(str(scratch / f"t-{uuid.uuid4().hex}"), ["k"], nulls_are_values=True)
    t.write_batch(0, spark.createDataFrame([(None, 1.0), ("a", 1.0)], SCHEMA))
    t.write_batch(1, spark.createDataFrame([(None, 2.0)], SCHEMA))
    assert rows(t, spark) == sorted([(None, 2.0), ("a", 1.0)], key=str)


def test_diff_changes(spark):
    current = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", None)], SCHEMA)
    target = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", None), ("d", 4.0)], SCHEMA)
    upserts, deleted = diff_changes(current, target, ["k"])
    assert sorted(tuple(r) for r in upserts.collect()) == [("b", 3.0), ("d", 4.0)]
    assert deleted.count() == 0
    _, deleted = diff_changes(target, current, ["k"])
    assert [r.k for r in deleted.collect()] == ["d"]


def test_latest_per_key_breaks_ties_by_the_row(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 1.0), ("a", 2, 3.0), (None, 9, 9.0)],
                               "k string, t int, v double")
    got = [tuple(r) for r in latest_per_key(df.repartition(3), ["k"], ["t"]).collect()]
    assert got == [("a", 2, 3.0)]


def test_compaction_keeps_the_same_rows(spark, scratch):
    t = KeyedTable(str(scratch / f"t-{uuid.uuid4().hex}"), ["k"])
    t.write_batch(0, spark.createDataFrame([("a", 1.0), ("b", 2.0)], SCHEMA),
                  null_rows=spark.createDataFrame([(None, 9.0)], SCHEMA))
    t.write_batch(1, spark.createDataFrame([("c", 3.0)], SCHEMA),
                  deleted_keys=spark.createDataFrame([("a",)], "k string"))
    before = rows(t, spark)
    t.compact(spark, 1)
    assert rows(t, spark) == before
    t.write_batch(2, spark.createDataFrame([("b", 5.0)], SCHEMA),
                  deleted_keys=spark.createDataFrame([("c",)], "k string"))
    assert rows(t, spark) == sorted([("b", 5.0), (None, 9.0)], key=str)
    t.write_batch(3, spark.createDataFrame([], SCHEMA), null_rows=spark.createDataFrame([], SCHEMA))
    assert rows(t, spark) == [("b", 5.0)]
    assert rows(t, spark, upto=1) == before


def test_snapshot_without_later_changes_is_read_as_it_is(spark, scratch):
    t = KeyedTable(str(scratch / f"t-{uuid.uuid4().hex}"), ["k"])
    t.write_batch(0, spark.createDataFrame([("a", 1.0), ("b", 2.0)], SCHEMA),
                  null_rows=spark.createDataFrame([(None, 9.0)], SCHEMA))
    t.write_batch(1, spark.createDataFrame([("b", 3.0)], SCHEMA))
    t.compact(spark, 1)
    assert "Exchange" not in t.read(spark)._jdf.queryExecution().executedPlan().toString()
    assert rows(t, spark) == sorted([("a", 1.0), ("b", 3.0), (None, 9.0)], key=str)
