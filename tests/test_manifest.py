"""Effective header labels of chosen sources, with overrides."""

from __future__ import annotations

import datetime as dt

from conftest import data_folder
from ledgermatch.sources.manifest import source_manifest
from ledgermatch.sources.tables import TableSet


def test_overrides_last_wins_and_unknown_ignored(spark):
    base = TableSet(spark, data_folder("sf0.001"))
    when = dt.datetime(2026, 6, 1)
    # made-up sources: one with overrides, one not chosen
    sources = spark.createDataFrame([
        (1, "wb", "carrier", "f", "xlsx", "a.xlsx", "s", 2026,
         [("日期", "发货日期"), ("日期", "出货日期"), ("未知列", "备注")], True, when),
        (2, "wb", "carrier", "f", "xlsx", "b.xlsx", "s", 2026, [], False, when),
    ], base.bill_sources.schema)
    tables = base.with_table("bill_sources", sources)
    labels = {(r.source_id, r.field): r.label for r in source_manifest(tables).collect()}
    preset = {r.field: r.label for r in base.layout_labels.where("layout = 'wb'").collect()}
    assert labels[(1, "ship_date")] == "出货日期"
    assert all(labels[(1, f)] == preset[f] for f in preset if f != "ship_date")
    assert len(labels) == len(preset)
    assert not any(k[0] == 2 for k in labels)
