"""Bills and ledgers delivered as delimited text under each file's own header labels.

A delivery place holds one folder per source, ``source_id=<id>``, with text
files that begin with a header row. Columns are found by the source's
effective labels, compared exactly; their order and further columns don't
matter. The widths, the header rows and the data are each read in one pass over
all files, however many different headers there are.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.sinks.export import CSV_OPTIONS, EMPTY
from ledgermatch.sources.manifest import source_manifest
from ledgermatch.sources.sheets import MIXED_FIELDS, NUMBER_FIELDS, TEXT_FIELDS, bill_rows_of, ledger_rows_of
from ledgermatch.sources.tables import TableSet

log = logging.getLogger(__name__)


def _width(tables: TableSet, place: str) -> int:
    """The most columns that a header row can have: one more than its commas, those inside labels included."""
    # a record with more than the one column asked for is handed over whole
    rows = (tables.spark.read.options(**CSV_OPTIONS | {"header": "false", "columnNameOfCorruptRecord": "_record"})
            .schema("_c0 string, _record string, source_id bigint").csv(place))
    headers = (rows.select(F.col("_metadata.file_path").alias("file"), F.coalesce("_record", "_c0").alias("text"),
                           F.monotonically_increasing_id().alias("_at"))
               .groupBy("file").agg(F.min_by("text", "_at").alias("header")))
    return 1 + (headers.agg(F.max(F.regexp_count("header", F.lit(",")))).head()[0] or 0)


def _records(tables: TableSet, place: str, width: int, header: bool) -> DataFrame:
    """Every record as (source_id, file, values); with ``header`` the first one of each file is skipped."""
    names = [f"_c{i}" for i in range(width)]
    schema = ", ".join(f"{n} string" for n in names) + ", source_id bigint"
    rows = (tables.spark.read.options(**CSV_OPTIONS | {"emptyValue": EMPTY, "header": str(header).lower()})
            .schema(schema).csv(place))
    return rows.select("source_id", F.col("_metadata.file_path").alias("file"), F.array(*names).alias("values"))


def label_places(tables: TableSet, place: str, width: int) -> DataFrame:
    """(source_id, file, field, label, places): where each effective label stands in the header of each file."""
    headers = (_records(tables, place, width, False).withColumn("_at", F.monotonically_increasing_id())
               .groupBy("source_id", "file").agg(F.min_by("values", "_at").alias("header")))
    return (headers.join(source_manifest(tables).select("source_id", "field", "label"), "source_id")
            .select("source_id", "file", "field", "label",
                    F.filter(F.transform("header", lambda x, i: F.when(x == F.col("label"), i)),
                             lambda i: i.isNotNull()).alias("places")))


def import_deliveries(tables: TableSet, place: str) -> DataFrame:
    """Canonical rows of all deliveries below ``place``: bills (side 'carrier') and ledgers ('own').

    A file that lacks a label, or holds it twice, gives no rows and is logged.
    """
    width = _width(tables, place)
    places = label_places(tables, place, width).persist()
    faulty = places.where(F.size("places") != 1)
    for row in faulty.select("file", "label", F.size("places").alias("n")).toLocalIterator():
        log.warning("%s gives no rows: label %r stands there %s times", row["file"], row["label"], row["n"])
    columns = (places.join(faulty.select("file").distinct(), "file", "left_anti").groupBy("file")
               .agg(F.map_from_entries(F.collect_list(F.struct("field", F.col("places")[0]))).alias("_places")))
    layouts = tables.bill_sources.select("source_id", "layout")
    rows = _records(tables, place, width, True).join(columns, "file").join(layouts, "source_id")

    def text(field: str):
        value = F.get("values", F.col("_places")[field])
        return F.when(value == EMPTY, "").otherwise(value)

    raw = rows.select("layout", "source_id", text("seq_no").try_cast("int").alias("seq_no"),
                      *[text(f).alias(f) for f in TEXT_FIELDS],
                      *[text(f).try_cast("double").alias(f) for f in NUMBER_FIELDS + MIXED_FIELDS],
                      *[text(f).alias(f"{f}_text") for f in MIXED_FIELDS],
                      F.lit(None).cast("date").alias("cell_date"))
    bills = bill_rows_of(raw, tables).drop("layout").withColumn("side", F.lit("carrier"))
    ledger = ledger_rows_of(raw, tables).withColumn("side", F.lit("own"))
    return bills.unionByName(ledger, allowMissingColumns=True).select(
        "side", "source_id", "seq_no", "ship_date", "waybill_no", "shipment_nos", "shipment_no", "customs_week",
        "warehouse_code", "forwarder", "n_pieces", "chargeable_weight", "unit_price", "customs_fee", "charge_type")
