"""Restarts of keyed tables, exact text in delimited outputs, row-level price scores, long waybill chains."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from ledgermatch.functions.numbers import plain_decimal
from ledgermatch.operators.graph import connected_components
from ledgermatch.operators.outliers import price_outliers
from ledgermatch.sinks.keyed import KeyedTable


def test_stop_while_the_first_batch_is_written(spark, scratch):
    table = KeyedTable(str(scratch / f"t-{uuid.uuid4().hex}"), ["k"])
    os.makedirs(os.path.join(table.path, "batch_id=0", "_temporary"))  # what a stopped write leaves
    assert not table.exists(spark)
    table.write_batch(0, spark.createDataFrame([(1, "a")], "k int, v string"))
    assert table.exists(spark)
    assert [tuple(r) for r in table.read(spark).collect()] == [(1, "a")]


def test_snapshot_written_again_after_a_stop(spark, scratch):
    table = KeyedTable(str(scratch / f"t-{uuid.uuid4().hex}"), ["k"])
    table.write_batch(0, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    table.write_batch(1, spark.createDataFrame([(2, "c")], "k int, v string"))
    for _ in range(2):
        table.compact(spark, 1)
        assert sorted(tuple(r) for r in table.read(spark).collect()) == [(1, "a"), (2, "c")]


def test_number_text_must_end_with_the_number(spark):
    df = spark.createDataFrame([("250",), ("250\n",), ("2.5 ",)], "t string")
    assert [r[0] for r in df.select(plain_decimal(F.col("t"))).collect()] == [250.0, None, None]


def test_every_priced_row_is_scored_once(spark):
    day = dt.date(2026, 3, 5)
    bills = [(1, f"w{k}", "F", "A", day, 4.0 + k % 3 / 10) for k in range(30)]
    bills += [(1, "w0", "F", "A", day, 4.0), (1, "thin", "F", "B", day, 40.0), (1, "no lane", None, None, None, 5.0),
              (1, "no price", "F", "A", day, None)]
    kind = "source_id long, waybill_no string, forwarder string, warehouse_code string, ship_date date, unit_price double"
    df = spark.createDataFrame(bills, kind)
    rows = price_outliers(df, df.limit(0)).collect()
    assert len(rows) == 33
    assert {r["waybill_no"] for r in rows if r["is_outlier"]} == {"thin"}


def test_long_chain_ends_within_few_rounds(spark):
    path = [0, *range(200, 0, -1)]
    links = spark.createDataFrame(list(zip(path, path[1:])), "a long, b long")
    found = connected_components(links, max_rounds=12).collect()
    assert len(found) == 201 and {r["component"] for r in found} == {0}
