"""Raw rows of every layout, carrier bills and own ledgers alike, out of worksheet cells.

``sheet_rows`` pivots the data regions found by ``sources.cells`` in one pass
and writes the result once to the shared work folder, one part per layout.
The functions below it hand each layout's rows to that layout's normaliser.
``with_workbook_files`` gives a table set whose workbook sources are read from
the bytes of their files instead of a table of decoded cells.

Rules for values: a number in a text field becomes its shortest decimal (whole
numbers without a point), text in a number field counts when it is a plain
decimal number, and a date cell gives the ship date its own day, whatever text
form the layout expects. Missing and error cells give null.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.dates import serial_day_date
from ledgermatch.functions.numbers import number_text, plain_decimal
from ledgermatch.operators.normalise import (
    normalise_ddd_rows,
    normalise_jyd_rows,
    normalise_ledger_rows,
    normalise_ts_rows,
    normalise_wb_family_rows,
)
from ledgermatch.sources.cells import NUMBER_TYPES, bound_region, control_table, header_column_map
from ledgermatch.sources.manifest import CARRIER_LAYOUTS, WB_FAMILY, attach_sources, chosen_sources
from ledgermatch.sources.tables import TableSet
from ledgermatch.sources.workbook import decode_workbooks

log = logging.getLogger(__name__)

TEXT_FIELDS = ("ship_date", "waybill_no", "shipment_nos", "shipment_no", "customs_week", "warehouse_code",
               "unit", "formula")
NUMBER_FIELDS = ("n_pieces", "chargeable_weight")
# Prices and fees: some layouts hold them as text with a unit, others as numbers.
MIXED_FIELDS = ("unit_price", "customs_fee")

# Per group of layouts: its normaliser and the raw columns that are named unlike the fields of the header.
_ADDRESSED = {"fba_nos": "shipment_nos", "destination": "warehouse_code", "checkin_date": "ship_date"}
BILL_NORMALISERS = [
    (WB_FAMILY, normalise_wb_family_rows, {"unit_price": "unit_price_text"}),
    (("ts",), normalise_ts_rows, {"address_code": "warehouse_code"}),
    (("ddd",), normalise_ddd_rows, _ADDRESSED),
    (("jyd",), normalise_jyd_rows, _ADDRESSED | {"freight": "unit_price", "other_fee": "customs_fee"}),
]
LEDGER_COLUMNS = {"n_cartons": "n_pieces", "pickup_date": "ship_date", "customs_fee": "customs_fee_text"}


def with_workbook_files(tables: TableSet) -> TableSet:
    """The same input with the late workbook deliveries added and every workbook read from its file.

    ``workbook_sources`` joins the manifest, and ``workbook_files`` takes the
    place of the decoded cells. Files that no source names are not decoded;
    a file that cannot be opened supplies no cells. All numbers are one type,
    so a row number stored as ``3.0`` does not end a region.
    """
    def build() -> TableSet:
        sources = tables.bill_sources.unionByName(tables.table("workbook_sources"))
        joint = tables.with_table("bill_sources", sources)
        named = sources.where(F.col("file_format") == "xlsx").select("path").distinct()
        cells = decode_workbooks(tables.table("workbook_files").join(named, "path", "left_semi"), skip_unreadable=True)
        numbers = F.when(F.col("cell_type").isin(*NUMBER_TYPES), "float").otherwise(F.col("cell_type"))
        return joint.with_table("sheet_cells", control_table(joint, "cells", cells.withColumn("cell_type", numbers)))

    return tables.derived("with_workbook_files", build)


def _cell_text(kind: Column, value: Column) -> Column:
    number = F.regexp_replace(number_text(value.try_cast("double")), r"\.0$", "")
    return (F.when(kind.isin(*NUMBER_TYPES), number)
             .when(kind == "datetime", F.date_format(serial_day_date(value), "yyyy/MM/dd"))
             .when(kind != "error", value))


def sheet_rows(tables: TableSet) -> DataFrame:
    """One row per region row of every chosen workbook source, under the names of the header fields.

    ``cell_date`` holds the day of a ship date stored as a date cell.
    """
    return tables.derived("sheet_rows", lambda: control_table(
        tables, "sheet_rows", _pivot_regions(tables), partition_by="layout"))


def _pivot_regions(tables: TableSet) -> DataFrame:
    layouts = chosen_sources(tables).where(F.col("file_format") == "xlsx").select("source_id", "layout")
    keys = (bound_region(tables).where(F.col("first_row").isNotNull())
            .select("source_id", "path", "sheet", "first_row", "last_row")
            .join(header_column_map(tables).select("source_id", "field", "col"), "source_id")
            .join(layouts, "source_id"))
    cells = tables.sheet_cells.select("path", "sheet", "row_no", "col", "cell_type", "value")
    kind, value = F.col("cell_type"), F.col("value")
    typed = (cells.join(keys, ["path", "sheet", "col"])
                  .where(F.col("row_no").between(F.col("first_row"), F.col("last_row")))
                  .select("layout", "source_id", "row_no", "field",
                          _cell_text(kind, value).alias("_text"),
                          F.when(kind.isin(*NUMBER_TYPES), value.try_cast("double"))
                           .when(kind == "string", plain_decimal(value)).alias("_number"),
                          F.when(kind == "datetime", serial_day_date(value)).alias("_date")))

    def pick(field: str, column: str, name: str) -> Column:
        return F.max(F.when(F.col("field") == field, F.col(column))).alias(name)

    return (typed.groupBy("layout", "source_id", "row_no").agg(
        pick("seq_no", "_number", "_seq"),
        *[pick(f, "_text", f) for f in TEXT_FIELDS],
        *[pick(f, "_number", f) for f in NUMBER_FIELDS + MIXED_FIELDS],
        *[pick(f, "_text", f"{f}_text") for f in MIXED_FIELDS],
        pick("ship_date", "_date", "cell_date"))
        .withColumn("seq_no", F.col("_seq").try_cast("int")).drop("_seq"))


def _normalised(raw: DataFrame, tables: TableSet, layouts, normalise, columns: dict[str, str],
                carry: tuple[str, ...]) -> DataFrame:
    own = raw.where(F.col("layout").isin(*layouts)).drop("layout")
    lines = attach_sources(own.withColumns({name: F.col(field) for name, field in columns.items()}), tables, layouts)
    rows = normalise(lines, (*carry, "cell_date"))
    return rows.withColumn("ship_date", F.coalesce("cell_date", "ship_date")).drop("cell_date")


def bill_rows_of(raw: DataFrame, tables: TableSet, layouts: tuple[str, ...] = CARRIER_LAYOUTS) -> DataFrame:
    """Canonical bill rows, with their layout, of raw rows shaped like those of ``sheet_rows``."""
    return reduce(DataFrame.unionByName, [
        _normalised(raw, tables, group, normalise, columns, ("layout",))
        for group, normalise, columns in BILL_NORMALISERS if set(group) & set(layouts)])


def ledger_rows_of(raw: DataFrame, tables: TableSet) -> DataFrame:
    """Canonical shipment rows of raw rows shaped like those of ``sheet_rows``."""
    return _normalised(raw, tables, ("ledger",), normalise_ledger_rows, LEDGER_COLUMNS, ())


def sheet_bill_rows(tables: TableSet, layouts: tuple[str, ...] = CARRIER_LAYOUTS) -> DataFrame:
    """Canonical bill rows, with their layout, of the chosen workbook sources of ``layouts``."""
    return bill_rows_of(sheet_rows(tables), tables, layouts)


def sheet_ledger_rows(tables: TableSet) -> DataFrame:
    """Canonical shipment rows of the chosen own ledgers kept as workbooks."""
    return ledger_rows_of(sheet_rows(tables), tables)


def report_unread(readiness: DataFrame, side_layouts: tuple[str, ...]) -> None:
    """Log every chosen workbook source of ``side_layouts`` that gives no rows, with the reason."""
    unread = readiness.where((F.col("file_format") == "xlsx") & (F.col("n_rows") == 0)
                             & F.col("layout").isin(*side_layouts))
    for row in unread.select("source_id", "status").orderBy("source_id").toLocalIterator():
        log.warning("workbook source %s gives no rows: %s", row["source_id"], row["status"])
