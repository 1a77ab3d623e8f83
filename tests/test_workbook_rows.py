"""Workbooks and delimited text of every layout supply rows. All sheets and manifest rows here are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgermatch.plans.pipeline import canonical_bill_rows, canonical_ledger_rows
from ledgermatch.sources.deliveries import import_deliveries
from ledgermatch.sources.header_gaps import header_label_gaps
from ledgermatch.sources.sheets import sheet_bill_rows, with_workbook_files
from ledgermatch.sources.tables import RAW_SCHEMAS, TableSet

LABELS = {
    "ts": ["seq_no", "ship_date", "shipment_nos", "waybill_no", "warehouse_code", "n_pieces", "chargeable_weight",
           "unit_price", "unit"],
    "ddd": ["seq_no", "ship_date", "waybill_no", "shipment_nos", "warehouse_code", "n_pieces", "chargeable_weight",
            "formula"],
    "jyd": ["ship_date", "waybill_no", "shipment_nos", "warehouse_code", "n_pieces", "chargeable_weight",
            "unit_price", "customs_fee"],
    "ledger": ["seq_no", "customs_week", "shipment_no", "warehouse_code", "n_pieces", "chargeable_weight",
               "unit_price", "customs_fee", "ship_date"],
}
# Data rows: texts are text cells, ints and floats numbers, dates date cells, None no cell.
ROWS = {
    "ts": [[1, "2026-3-2", " A1，A2 ", 123.0, "W1", "7", 8.5, 3.5, "KG"],
           [2, dt.date(2026, 3, 19), "A3", " T2 ", None, 1, 2, None, "票"]],
    "ddd": [[1, dt.date(2026, 3, 19), "D1", "B1 B2", "W1", 3, 9, "<9*4.5><250><1.5>"]],
    "jyd": [["3月2日", "J1", "C1", "W2", 4, 10, 6, 250.0], ["words", "J2", "C2", "W2", 4, 10, None, "70"]],
    "ledger": [[1, "W11001", " S1 ", "W1", 2, 5, 3.25, "250.0", "2026/3/19"],
               [2, "W11001", "S2", 77.0, 2, 5, None, 250, dt.date(2026, 3, 19)]],
}


def _cell(value):
    if isinstance(value, dt.date):
        return "datetime", str((value - dt.date(1899, 12, 30)).days)
    return {str: "string", int: "int", float: "float"}[type(value)], str(value)


def _sheet(layout: str, header: list[str]) -> list[tuple]:
    rows = {3: header, **{4 + i: row for i, row in enumerate(ROWS[layout])}}
    return [("book", layout, r, "ABCDEFGHIJ"[c], *_cell(v))
            for r, row in rows.items() for c, v in enumerate(row) if v is not None]


@pytest.fixture(scope="module")
def tables(spark):
    when = dt.datetime(2026, 6, 1)
    sources = [(i, layout, "own" if layout == "ledger" else "carrier", f"f-{layout}", "xlsx", "book", layout, 2026,
                [("unit_price", "price")] if layout == "ts" else [], True, when) for i, layout in enumerate(LABELS)]
    cells = [c for layout, fields in LABELS.items()
             for c in _sheet(layout, ["price" if (layout, f) == ("ts", "unit_price") else f for f in fields])]
    frames = {name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()}
    frames["bill_sources"] = spark.createDataFrame(
        sources, "source_id long, layout string, side string, forwarder string, file_format string, path string, "
                 "sheet string, bill_year int, header_overrides array<struct<label: string, actual: string>>, "
                 "chosen boolean, registered_at timestamp_ntz")
    frames["layout_labels"] = spark.createDataFrame(
        [(layout, f, f, i, i == 0) for layout, fields in LABELS.items() for i, f in enumerate(fields)],
        "layout string, field string, label string, position int, is_primary boolean")
    frames["sheet_cells"] = spark.createDataFrame(
        cells, "path string, sheet string, row_no int, col string, cell_type string, value string")
    return TableSet(spark, frames=frames)


def test_bills_of_every_layout(tables):
    day, second = dt.date(2026, 3, 19), dt.date(2026, 3, 2)
    assert {tuple(r) for r in canonical_bill_rows(tables).collect()} == {
        (0, 1, second, "123", "A1,A2", "W1", "f-ts", 7.0, 8.5, 3.5, "freight", "ts"),
        (0, 2, day, "T2", "A3", None, "f-ts", 1.0, 2.0, None, "customs", "ts"),
        (1, 1, day, "D1", "B1,B2", "W1", "f-ddd", 3.0, 9.0, 4.5, "freight", "ddd"),
        (1, 1, day, "D1", "B1,B2", "W1", "f-ddd", 3.0, 9.0, 251.5, "customs", "ddd"),
        (2, None, second, "J1", "C1", "W2", "f-jyd", 4.0, 10.0, 6.0, "freight", "jyd"),
        (2, None, second, "J1", "C1", "W2", "f-jyd", 4.0, 10.0, 250.0, "customs", "jyd"),
        (2, None, None, "J2", "C2", "W2", "f-jyd", 4.0, 10.0, 70.0, "customs", "jyd"),
    }


def test_ledger_values_typed_as_text_or_as_cells(tables):
    day = dt.date(2026, 3, 19)
    assert {tuple(r) for r in canonical_ledger_rows(tables).collect()} == {
        (3, 1, "Y2026W11001", "S1", "W1", 2.0, 5.0, 3.25, 250.0, day),
        (3, 2, "Y2026W11001", "S2", "77", 2.0, 5.0, None, 250.0, day),
    }


def test_unreadable_files_give_no_rows(spark, tables):
    files = spark.createDataFrame([("book", b"not a workbook"), ("other", b"")], "path string, content binary")
    late = tables.bill_sources.limit(0)
    joint = with_workbook_files(tables.with_table("workbook_files", files).with_table("workbook_sources", late))
    assert sheet_bill_rows(joint).count() == 0


def test_closest_row_and_missing_labels(spark, tables):
    cells = tables.sheet_cells.where("sheet <> 'ts' and not (sheet = 'ddd' and row_no = 3 and value = 'formula')")
    extra = spark.createDataFrame([("book", "ddd", 3, "AA", "string", "formula "), ("book", "ddd", 3, "Z", "string", "x")],
                                  cells.schema)
    gaps = header_label_gaps(tables.with_table("sheet_cells", cells.unionByName(extra))).collect()
    assert [tuple(r) for r in gaps if r.source_id == 1] == [(1, "book", "ddd", 3, "formula", "formula", ["x", "formula "])]
    lost = [r for r in gaps if r.source_id == 0]  # a sheet without cells
    assert {r.field for r in lost} == set(LABELS["ts"]) and {r.closest_row for r in lost} == {None}
    assert {r.label for r in lost if r.field == "unit_price"} == {"price"} and lost[0].other_texts is None
    assert {r.source_id for r in gaps} == {0, 1}


def test_delivered_text_by_label(spark, tables, scratch):
    # made-up deliveries: columns in another order with one more, then a repeated and a missing label
    head = "more,unit,price,chargeable_weight,n_pieces,warehouse_code,waybill_no,shipment_nos,ship_date,seq_no"
    place = scratch / "deliveries"
    for source, text in {0: f'{head}\nx,KG,3.5,8.5,7,"a,""b""\nc", T1 ,"","2026-3-2",1\n',
                         1: "seq_no,seq_no,waybill_no\n1,1,D1\n"}.items():
        (place / f"source_id={source}").mkdir(parents=True)
        (place / f"source_id={source}" / "bill.csv").write_text(text)
    assert [tuple(r) for r in import_deliveries(tables, str(place)).collect()] == [
        ("carrier", 0, 1, dt.date(2026, 3, 2), "T1", "", None, None, 'a,"b"\nc', "f-ts", 7.0, 8.5, 3.5, None,
         "freight")]


def test_delivered_text_with_many_further_columns(spark, tables, scratch):
    place = scratch / "wide"
    (place / "source_id=0").mkdir(parents=True)
    head = "unit,price,chargeable_weight,n_pieces,warehouse_code,waybill_no,shipment_nos,ship_date,seq_no"
    more = ",".join(f"more{k}" for k in range(100))
    (place / "source_id=0" / "bill.csv").write_text(f"{more},{head}\n{',' * 100}KG,3.5,8.5,7,W1,T1,A1,2026-3-2,1\n")
    assert [(r.waybill_no, r.unit_price) for r in import_deliveries(tables, str(place)).collect()] == [("T1", 3.5)]
