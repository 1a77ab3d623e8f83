"""Queries without an exact SQL statement, checked against brute force or their error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from ledgermatch.operators.graph import waybill_groups
from ledgermatch.operators.outliers import price_outliers
from ledgermatch.plans import jobs


def union_find_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    waybills = set()
    for w, ships in rows:
        if w is None:
            continue
        waybills.add(w)
        find(("W", w))
        for e in (ships.split(",") if ships is not None else []):
            if e:
                union(("W", w), ("S", e))
    members, elements = {}, {}
    for node in list(parent):
        root = find(node)
        (members if node[0] == "W" else elements).setdefault(root, set()).add(node[1])
    out = {}
    for root, ws in members.items():
        for w in ws:
            out[w] = (min(ws), len(ws), len(elements.get(root, ())))
    return out


def test_groups_on_built_rows(spark):
    bills = spark.createDataFrame([
        ("W3", "A,B"), ("W1", "B"), ("W2", "C,,D"), ("W4", "D"), ("W5", None), (None, "A"), ("W6", ""),
        ("W7", "E"), ("W8", "E,F"), ("W9", "F,G"), ("W0", "G"),
    ], "waybill_no string, shipment_nos string")
    got = {r.waybill_no: (r.group_id, r.group_size, r.n_shipments) for r in waybill_groups(bills).collect()}
    assert got == union_find_groups(bills.collect())
    assert got["W7"] == ("W0", 4, 3)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_groups_equal_union_find(spark, name):
    folder = data_folder(name)
    bills = jobs.validate_bill(spark, folder).select("waybill_no", "shipment_nos")
    got = {r.waybill_no: (r.group_id, r.group_size, r.n_shipments)
           for r in jobs.waybill_groups(spark, folder).collect()}
    assert got == union_find_groups(bills.collect())


def test_distinct_shipments_within_five_percent(spark):
    folder = data_folder("sf0.01")
    rows = jobs.canonical_bill_rows_of(spark, folder)
    exact = (rows.select("forwarder", F.explode(F.split("shipment_nos", ",")).alias("e")).where("e != ''")
                 .groupBy("forwarder").agg(F.count_distinct("e").alias("n")))
    approx = {r.forwarder: r.approx_shipments for r in jobs.approx_distinct_shipments(spark, folder).collect()}
    exact = {r.forwarder: r.n for r in exact.collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_heavy_weeks_bounds(spark):
    folder = data_folder("sf0.01")
    ledger = jobs.normalise_ledger(spark, folder)
    total = ledger.count()
    shares = {r.customs_week: r.n / total for r in ledger.groupBy("customs_week").agg(F.count("*").alias("n"))
              .collect()}
    got = {r.customs_week: r.approx_share for r in jobs.approx_heavy_customs_weeks(spark, folder).collect()}
    assert all(w in got for w, s in shares.items() if s >= 0.05)
    assert all(shares[w] >= 0.04 and abs(got[w] - shares[w]) <= 0.005 for w in got)


def test_weight_quantile_ranks(spark):
    folder = data_folder("sf0.01")
    master = jobs.shipment_master(spark, folder).where(F.col("chargeable_weight").isNotNull())
    weights = {}
    for r in master.select("warehouse_code", "chargeable_weight").collect():
        weights.setdefault(r.warehouse_code, []).append(r.chargeable_weight)
    for r in jobs.approx_weight_quantiles(spark, folder).collect():
        ws = weights[r.warehouse_code]
        n = len(ws)
        assert r.n_weights == n
        for p, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert v in ws
            rank = sum(1 for w in ws if w <= v)
            assert abs(rank - p * n) <= max(0.01 * n, 1) + 1


def test_price_outliers_find_planted_prices(spark):
    # made-up freight rows: steady prices per lane with a few planted mistakes
    rows, planted = [], set()
    for lane in range(3):
        for i in range(40):
            price = 5.0 + 0.25 * (i % 5) + lane
            if i in (7, 23):
                price *= 4
                planted.add((lane, i))
            rows.append((1, f"L{lane}-{i}", f"f{lane}", f"WH{lane}", price, "2026-03-05"))
    bills = (spark.createDataFrame(rows, "source_id long, waybill_no string, forwarder string, "
                                         "warehouse_code string, unit_price double, d string")
                  .withColumn("ship_date", F.to_date("d")).drop("d"))
    own = spark.createDataFrame([], "forwarder string, warehouse_code string, ship_date date, unit_price double")
    flagged = {r.waybill_no for r in price_outliers(bills, own).where("is_outlier").collect()}
    assert flagged == {f"L{lane}-{i}" for lane, i in planted}
