"""Comparisons kept current batch by batch end equal to those of all rows at once."""

from __future__ import annotations

from functools import reduce

from compare import assert_same_rows, duck
from conftest import data_folder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.plans import jobs
from ledgermatch.sinks.keyed import complete_batches
from ledgermatch.sources.tables import open_tables
from ledgermatch.streaming.jobs import ARRIVING_TABLES, arrival_envelope
from ledgermatch.streaming.linked import BucketedRows, IncrementalReconcile


def test_batches_reach_the_whole_result(spark, tmp_path):
    tables = open_tables(spark, data_folder("odd"))
    schemas = {t: tables.table(t).schema for t in ARRIVING_TABLES}
    rows = reduce(DataFrame.unionByName, [arrival_envelope(t, tables.table(t), schemas) for t in ARRIVING_TABLES])
    part = F.pmod(F.xxhash64(*ARRIVING_TABLES), F.lit(10))  # not in the order of loading
    job = lambda: IncrementalReconcile(tables, str(tmp_path / "store"), compact_every=1)
    for batch_id, chosen in [(0, part < 8), (1, part >= 8), (1, part >= 8)]:  # the last one is tried again after a stop
        job().process(rows.where(chosen), batch_id)
    views = duck(data_folder("odd"))
    assert_same_rows(job().freight.read(spark), views, jobs.FREIGHT_RECONCILE_WIDE_SQL)
    assert_same_rows(job().customs.read(spark), views, jobs.CUSTOMS_RECONCILE_WIDE_SQL)


def test_only_buckets_of_the_keys_are_read(spark, tmp_path):
    rows = BucketedRows(str(tmp_path / "rows"), "k", buckets=8)
    table = spark.createDataFrame([(f"k{i % 50}" if i % 10 else None, i) for i in range(200)], "k string, v int")
    rows.write_batch(0, table.where("v < 100"))
    rows.write_batch(1, table.where("v >= 100"))
    rows.write_batch(1, table.where("v >= 100"))
    keys = spark.createDataFrame([("k7",)], "k string")
    for upto in (0, 1):
        found = rows.with_keys(spark, keys, upto)
        assert sorted(r.v for r in found.collect()) == [7, 57, 107, 157][:2 * upto + 2]
    rows.fold(spark, 1)
    found = rows.with_keys(spark, keys, 1)
    assert sorted(r.v for r in found.collect()) == [7, 57, 107, 157]
    scan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in scan
    assert rows.without_key(spark, 1).count() == 20


def test_joined_files_hold_every_batch_once(spark, tmp_path):
    rows = BucketedRows(str(tmp_path / "rows"), "k", buckets=2, joined=2)
    keys = spark.createDataFrame([("a",)], "k string")
    for i in range(7):
        for _ in range(2):  # each batch is tried again after a stop
            rows.write_batch(i, spark.createDataFrame([("a", i), (None, i)], "k string, v int"))
            rows.fold(spark, i)
        for upto in range(i + 1):
            assert sorted(r.v for r in rows.with_keys(spark, keys, upto).collect()) == list(range(upto + 1))
    assert complete_batches(spark, rows.folded_path) == [2, 4, 6]
    read = {f.split("/batch_id=")[0].rsplit("/", 1)[1] + f.split("/batch_id=")[1][0]
            for f in rows.with_keys(spark, keys, 6).inputFiles()}
    assert read == {"rows0", "rows_joined4", "rows_joined6"}  # the first batch is not written again


def test_first_batch_looks_up_no_keys(spark, tmp_path):
    tables = open_tables(spark, data_folder("sf0.001"))
    schemas = {t: tables.table(t).schema for t in ARRIVING_TABLES}
    rows = reduce(DataFrame.unionByName, [arrival_envelope(t, tables.table(t), schemas) for t in ARRIVING_TABLES])
    job = IncrementalReconcile(tables, str(tmp_path / "store"), ("freight",))
    job.process(rows, 0)
    assert [p.name for p in (tmp_path / "store" / "steps" / "batch_id=0").iterdir()] == ["freight"]
    assert_same_rows(job.freight.read(spark), duck(data_folder("sf0.001")), jobs.FREIGHT_RECONCILE_WIDE_SQL)
