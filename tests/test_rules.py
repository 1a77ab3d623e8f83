"""Rules of the reconciliation on small rows built here (not from the test tables)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgermatch.errors import RuleError, SchemaMismatchError
from ledgermatch.functions.numbers import number_text
from ledgermatch.operators.linking import build_relation, patch_shipments
from ledgermatch.operators.normalise import (
    normalise_ddd_rows,
    normalise_ledger_rows,
    normalise_wb_family_rows,
)
from ledgermatch.operators.reconcile import EXACT, INFO, KEY, Comparison, numeric, plain_text
from ledgermatch.operators.rollup import freight_own_side
from ledgermatch.operators.validate import validate_bills, validate_shipments

WB_RAW = ("source_id bigint, seq_no int, ship_date string, waybill_no string, shipment_nos string, "
          "warehouse_code string, n_pieces double, chargeable_weight double, unit_price string, "
          "layout string, _src_forwarder string, bill_year int")
LEDGER_RAW = ("source_id bigint, seq_no int, customs_week string, shipment_no string, warehouse_code string, "
              "n_cartons double, chargeable_weight double, unit_price double, customs_fee string, "
              "pickup_date string, layout string, _src_forwarder string, bill_year int")


def test_wb_row(spark):
    # made-up row: a clearance charge with short date parts, a padded list and no weight
    raw = spark.createDataFrame([(3, 17, "2026/6/9", "  K77-31", "S1，S2", "QX", 4.0, None, "95.5/票", "jm", "Carrier", 2026)],
                                WB_RAW)
    row = normalise_wb_family_rows(raw).first()
    assert (row.ship_date, row.waybill_no, row.shipment_nos) == (dt.date(2026, 6, 9), "K77-31", "S1,S2")
    assert (row.unit_price, row.charge_type, row.n_pieces, row.chargeable_weight) == (95.5, "customs", 4.0, None)


@pytest.mark.parametrize("price,expected", [
    ("3.60/KG", (3.6, "freight")), ("3.6/kg", (3.6, "customs")), ("3.6/立方", (3.6, "freight")),
    ("250.0/票", (250.0, "customs")), ("250.0", (250.0, "customs")), (None, (None, "customs")),
    ("abc/KG", (None, "freight")),
])
def test_wb_price_and_unit(spark, price, expected):
    raw = spark.createDataFrame([(1, 1, "2026/4/4", "W", "A", "X", 1.0, 1.0, price, "wb", "f", 2026)], WB_RAW)
    row = normalise_wb_family_rows(raw).first()
    assert (row.unit_price, row.charge_type) == expected


@pytest.mark.parametrize("text,expected", [
    ("2026/4/4", dt.date(2026, 4, 4)), ("2026/02/30", None), ("2026/13/40", None), ("", None),
    ("待定", None), (" 2026/4/4", None), ("2026-04-04", None),
])
def test_wb_dates(spark, text, expected):
    raw = spark.createDataFrame([(1, 1, text, "W", "A", "X", 1.0, 1.0, "1/KG", "wb", "f", 2026)], WB_RAW)
    assert normalise_wb_family_rows(raw).first().ship_date == expected


def test_shipment_list_cleanup(spark):
    raw = spark.createDataFrame([(1, 1, "2026/4/4", "W", " A，B C ", "X", 1.0, 1.0, "1/KG", "wb", "f", 2026)],
                                WB_RAW)
    assert normalise_wb_family_rows(raw).first().shipment_nos == "A,B,C"


@pytest.mark.parametrize("formula,expected", [
    ("<8*3.6><250><30.5>", [("customs", 280.5), ("freight", 3.6)]),
    ("<12.5*3.6><250>", [("customs", 250.0)]),
    ("<938*11.0>", [("freight", 11.0)]),
    ("另议", []),
    (None, []),
])
def test_formula_charges(spark, formula, expected):
    schema = ("source_id bigint, seq_no int, checkin_date string, waybill_no string, fba_nos string, "
              "destination string, n_pieces double, chargeable_weight double, formula string, "
              "layout string, _src_forwarder string, bill_year int")
    raw = spark.createDataFrame([(1, 1, "2026-04-04", "D", "A", "X", 1.0, 1.0, formula, "ddd", "f", 2026)], schema)
    got = sorted((r.charge_type, r.unit_price) for r in normalise_ddd_rows(raw).collect())
    assert got == expected


def test_ledger_row(spark):
    # made-up row: a fee that is no number and no price
    raw = spark.createDataFrame([(5, 2, "W07001", " S9 ", "QX", 3.0, 41.5, None, "free", "2026-02-28", "ledger", None, 2026)],
                                LEDGER_RAW)
    row = normalise_ledger_rows(raw).first()
    assert (row.customs_week, row.shipment_no, row.ship_date) == ("Y2026W07001", "S9", dt.date(2026, 2, 28))
    assert (row.n_pieces, row.chargeable_weight, row.unit_price, row.customs_fee) == (3.0, 41.5, None, None)


@pytest.mark.parametrize("week", [" W15", "w15002", "N/A", None])
def test_ledger_week_needs_leading_upper_w(spark, week):
    raw = spark.createDataFrame([(9, 1, week, "S", "X", 1.0, 1.0, 1.0, "250", "2026-4-1", "ledger", None, 2026)],
                                LEDGER_RAW)
    assert normalise_ledger_rows(raw).first().customs_week is None


def test_sums_of_all_null_group_are_zero(spark):
    rows = spark.createDataFrame([(1, 1, "S", None, None), (1, 2, "S", None, None)],
                                 "source_id bigint, seq_no int, shipment_no string, n_pieces double, "
                                 "chargeable_weight double")
    rows = rows.select("*", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("customs_week", "string"), ("ship_date", "date"), ("warehouse_code", "string"),
        ("unit_price", "double"), ("customs_fee", "double")]])
    row = validate_shipments(rows).first()
    assert (row.n_pieces, row.chargeable_weight, row.first_seq_no) == (0.0, 0.0, 1)


def test_repeated_bill_rows_double_the_price_and_first_wins(spark):
    schema = ("source_id bigint, seq_no int, ship_date date, waybill_no string, shipment_nos string, "
              "warehouse_code string, forwarder string, n_pieces double, chargeable_weight double, "
              "unit_price double, charge_type string")
    rows = spark.createDataFrame([
        (1, 3, None, "W", "A", "X2", "f", 2.0, 20.0, 3.5, "freight"),
        (1, 1, None, "W", None, "X1", "f", None, 10.0, 3.5, "freight"),
        (1, 2, None, "W", "B", None, "f", 1.0, None, None, "freight"),
    ], schema).repartition(3)
    row = validate_bills(rows).first()
    assert row.unit_price == 7.0
    assert (row.shipment_nos, row.warehouse_code, row.n_pieces, row.chargeable_weight) == ("B", "X1", 1.0, 10.0)
    assert row.first_seq_no == 1


def test_shipment_in_two_ledgers_counts_four_times(spark):
    bills = spark.createDataFrame([(1, "W", "S", "f", 1)],
                                  "source_id bigint, waybill_no string, shipment_nos string, forwarder string, "
                                  "first_seq_no int")
    ships = spark.createDataFrame([
        (9, "S", "Y2026W01", None, "X", 2.0, 10.0, 5.0, 250.0, 1),
        (10, "S", "Y2026W01", None, "X", 2.0, 10.0, 5.0, 250.0, 1),
    ], "source_id bigint, shipment_no string, customs_week string, ship_date date, warehouse_code string, "
       "n_pieces double, chargeable_weight double, unit_price double, customs_fee double, first_seq_no int")
    rel = build_relation(bills, ships)
    assert rel.count() == 2
    own = freight_own_side(patch_shipments(ships, rel)).first()
    assert (own.n_pieces, own.chargeable_weight, own.shipment_nos) == (8.0, 40.0, "S")


# -- comparison ------------------------------------------------------------------

# Made-up pallets, weighed and charged by a warehouse and by its customer.
PALLET_RULES = [("pallet", KEY), ("weight", numeric(0.5)), ("fee", numeric(0.02)), ("dock", EXACT), ("remark", INFO)]
SIDES = ("warehouse", "customer")


def pallets(spark, *rows):
    return spark.createDataFrame([(*row, None) for row in rows],
                                 "pallet string, weight double, fee double, dock string, remark string")


def summaries(comparison):
    return {r.pallet: (r.side, r.summary) for r in comparison.wide().collect()}


def test_each_column_has_its_own_tolerance(spark):
    ours = pallets(spark, ("light", 80.0, 3.0, "north"), ("heavy", 410.0, 12.5, "north"), ("lost", 95.0, 3.5, "south"),
                   ("moved", 60.0, 2.25, "north"))
    theirs = pallets(spark, ("light", 80.5, 3.015625, "north"), ("heavy", 411.0, 12.75, "north"), ("moved", 60.0, 2.25, "south"),
                     ("extra", 70.0, 2.5, "south"))
    comparison = Comparison(ours, theirs, PALLET_RULES, SIDES)
    assert summaries(comparison) == {
        "light": ("both", None),  # half a kilogram apart is still within the tolerance
        "heavy": ("both", "weight:|410.0 - 411.0| > 0.5;fee:|12.5 - 12.75| > 0.02"),
        "moved": ("both", "dock:north != south"),
        "lost": ("warehouse", "warehouse only"), "extra": ("customer", "customer only")}
    assert [(r.pallet, r.source) for r in comparison.long().collect()] == [
        ("extra", "customer"), ("heavy", "customer"), ("heavy", "warehouse"), ("light", "customer"), ("light", "warehouse"),
        ("lost", "warehouse"), ("moved", "customer"), ("moved", "warehouse")]


def test_what_one_side_did_not_record_is_no_difference(spark):
    ours, theirs = pallets(spark, ("p", 55.0, None, None)), pallets(spark, ("p", None, 2.0, "north"))
    assert summaries(Comparison(ours, theirs, PALLET_RULES, SIDES)) == {"p": ("both", None)}


def test_pallets_without_a_number_stay_alone_and_take_the_right_name(spark):
    ours = pallets(spark, (None, 10.0, 1.0, "north"), (None, 20.0, 2.0, "north"))
    comparison = Comparison(ours, pallets(spark, (None, 10.0, 1.0, "north")), PALLET_RULES, SIDES)
    assert [r.side for r in comparison.wide().collect()] == ["customer"] * 3
    assert {r.summary for r in comparison.long().collect()} == {None}


def test_self_comparison_has_no_summary_and_swap_swaps_names(spark):
    ours = pallets(spark, ("a", 10.0, 1.0, "north"), ("b", 20.0, 2.0, "north"))
    theirs = pallets(spark, ("a", 15.0, 1.0, "north"), ("c", 20.0, 2.0, "south"))
    assert {summary for _, summary in summaries(Comparison(ours, ours, PALLET_RULES, SIDES)).values()} == {None}
    sides = [{pallet: side for pallet, (side, _) in summaries(Comparison(*tables, PALLET_RULES, names)).items()}
             for tables, names in (((ours, theirs), SIDES), ((theirs, ours), SIDES[::-1]))]
    assert sides[0] == sides[1] == {"a": "both", "b": "warehouse", "c": "customer"}


def test_rule_checks(spark):
    table = pallets(spark, ("a", 10.0, 1.0, "north"))
    for kinds in ((KEY, KEY, EXACT, EXACT, INFO), (INFO, EXACT, EXACT, EXACT, INFO)):  # two keys, none
        with pytest.raises(RuleError):
            Comparison(table, table, list(zip(table.columns, kinds)))
    with pytest.raises(SchemaMismatchError):
        Comparison(table, table.drop("dock"), PALLET_RULES)


@pytest.mark.parametrize("x,text", [(250.0, "250.0"), (3.75, "3.75"), (1e7, "10000000.0"), (0.0005, "0.0005"),
                                    (123456789.125, "123456789.125"), (-2.5e-5, "-0.000025"), (0.0, "0.0")])
def test_number_text(spark, x, text):
    df = spark.createDataFrame([(x,)], "x double")
    assert df.select(number_text(F.col("x"))).first()[0] == text
    assert plain_text(x) == text
