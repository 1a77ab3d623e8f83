"""Freight per consignment group on small rows made up for the test, and texts of waybills that grow too long."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from ledgermatch.operators import rollup
from ledgermatch.operators.graph import waybill_groups
from ledgermatch.operators.payments import consignment_group_reconcile

CARRIER_COLUMNS = "waybill_no string, n_pieces double, chargeable_weight double, unit_price double"


def groups_of(spark, lists, carrier, master):
    bills = spark.createDataFrame(lists, "waybill_no string, shipment_nos string")
    sides = spark.createDataFrame(carrier, CARRIER_COLUMNS)
    ledger = spark.createDataFrame(master, CARRIER_COLUMNS.replace("waybill_no", "shipment_no"))
    rows = consignment_group_reconcile(waybill_groups(bills), sides, ledger, bills).collect()
    return {r["group_id"]: r.asDict() for r in rows}


def test_split_consignment_is_compared_as_a_whole(spark):
    lists = [("w1", "a,b"), ("w2", "b,c"), ("w3", "d"), ("w4", "x"), ("w5", "e"), (None, "a"), ("w6", None)]
    carrier = [("w1", 1.0, 10.0, 2.0), ("w2", 2.0, 20.0, 2.0), ("w3", 1.0, None, 3.0), ("w4", 1.0, 1.0, 1.0),
               (None, 9.0, 9.0, 9.0)]
    master = [("a", 1.0, 5.0, 2.0), ("b", 1.0, 10.0, 2.0), ("c", 1.0, 15.5, 2.0), ("d", 1.0, 4.0, 3.0),
              ("e", 1.0, 1.0, 1.0), ("unlisted", 7.0, 7.0, 7.0), (None, 8.0, 8.0, 8.0)]
    got = groups_of(spark, lists, carrier, master)
    assert set(got) == {"w1", "w3", "w4", "w5"}
    assert got["w1"] == {
        "group_id": "w1", "n_waybills": 2, "side": "both", "n_pieces_carrier": 3.0, "n_pieces_own": 3.0,
        "chargeable_weight_carrier": 30.0, "chargeable_weight_own": 30.5, "estimated_freight_carrier": 60.0,
        "estimated_freight_own": 61.0, "differing": ["chargeable_weight", "estimated_freight"]}
    assert got["w3"]["chargeable_weight_carrier"] is None and got["w3"]["differing"] == []
    assert (got["w4"]["side"], got["w5"]["side"]) == ("carrier", "own")
    # a second listing inside the group changes nothing
    assert groups_of(spark, [*lists, ("w2", "a")], carrier, master) == got


def test_text_of_waybills_fails_by_name_when_too_long(spark, monkeypatch):
    rows = spark.createDataFrame([(1, k, "week 7", f"w{k}", "f", 2.0) for k in range(9)],
                                 "source_id long, first_seq_no int, customs_week string, waybill_no string, "
                                 "forwarder string, customs_fee double")
    pairs = rollup.customs_own_waybills(rows)
    weeks = rollup.customs_weeks(pairs, list_null_week=True)
    assert rollup.with_waybill_texts(pairs, weeks).head()["waybill_nos"] == ",".join(f"w{k}" for k in range(9))
    monkeypatch.setattr(rollup, "MAX_LIST_CHARS", 20)
    with pytest.raises(PySparkException, match="week 7"):
        rollup.with_waybill_texts(pairs, weeks).collect()
