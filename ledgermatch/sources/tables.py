"""Access to the tables a reconciliation reads.

A ``TableSet`` names a folder holding one Parquet table per name
(``<folder>/<name>.parquet``) or takes DataFrames directly, so the same jobs run
on files, on a catalog or on frames built in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

BILL_LINE_TABLES = {
    "wb": "wb_bill_lines",
    "grt": "wb_bill_lines",
    "jm": "wb_bill_lines",
    "ts": "ts_bill_lines",
    "ddd": "ddd_bill_lines",
    "jyd": "jyd_bill_lines",
    "ledger": "ledger_lines",
}


# Declared types of the raw line tables, so that files without types (CSV)
# feed the normalisers exactly like Parquet tables do.
RAW_SCHEMAS = {
    "wb_bill_lines": "source_id bigint, seq_no int, ship_date string, waybill_no string, shipment_nos string, "
                     "warehouse_code string, n_pieces double, chargeable_weight double, unit_price string, "
                     "fee_type string, amount double, remark string, loaded_at timestamp_ntz",
    "ts_bill_lines": "source_id bigint, seq_no int, ship_date string, shipment_nos string, waybill_no string, "
                     "address_code string, n_pieces double, chargeable_weight double, unit_price double, "
                     "unit string, amount double, loaded_at timestamp_ntz",
    "ddd_bill_lines": "source_id bigint, seq_no int, checkin_date string, waybill_no string, fba_nos string, "
                      "destination string, n_pieces double, chargeable_weight double, formula string, "
                      "loaded_at timestamp_ntz",
    "jyd_bill_lines": "source_id bigint, checkin_date string, waybill_no string, fba_nos string, "
                      "destination string, n_pieces double, chargeable_weight double, freight double, "
                      "other_fee double, loaded_at timestamp_ntz",
    "ledger_lines": "source_id bigint, seq_no int, customs_week string, shipment_no string, warehouse_code string, "
                    "n_cartons double, chargeable_weight double, unit_price double, customs_fee string, "
                    "pickup_date string, loaded_at timestamp_ntz",
}

# Text is kept exactly: no trimming of leading or trailing spaces on either side.
CSV_READ_OPTIONS = {"header": "true", "nullValue": "", "emptyValue": '""', "escape": '"', "multiLine": "true",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """A raw line table delivered as delimited text with a header row, typed as declared."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(RAW_SCHEMAS[name]).csv(path)


# Tables the derived control values are computed from.
CONTROL_TABLES = ("bill_sources", "layout_labels", "sheet_cells")


class TableSet:
    """Lazily opened tables of one reconciliation input."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._derived: dict[str, object] = {}
        self.run_id = uuid.uuid4().hex

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} was not given")
            self._frames[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._frames[name]

    def derived(self, key: str, build):
        """A value derived from these tables, built once per table set."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def with_table(self, name: str, df: DataFrame) -> TableSet:
        """A copy of this set with ``name`` replaced by ``df``.

        Derived values (the workbook control tables) depend only on the
        manifest, the layout labels and the cells, so they are kept unless one
        of those is replaced.
        """
        frames = dict(self._frames)
        frames[name] = df
        copy = TableSet(self.spark, self.folder, frames)
        if name not in CONTROL_TABLES:
            copy._derived = self._derived
            copy.run_id = self.run_id
        return copy

    @property
    def bill_sources(self) -> DataFrame:
        return self.table("bill_sources")

    @property
    def layout_labels(self) -> DataFrame:
        return self.table("layout_labels")

    @property
    def sheet_cells(self) -> DataFrame:
        return self.table("sheet_cells")

    @property
    def ledger_lines(self) -> DataFrame:
        return self.table("ledger_lines")


def open_tables(spark: SparkSession, folder: str) -> TableSet:
    """The tables of a folder of Parquet files."""
    return TableSet(spark, folder)
