"""Streaming and incremental variants of the reconciliation jobs.

Inputs arrive as Structured Streaming sources (e.g. Parquet files dropped in a
folder, one micro-batch per arrival). Each job keeps its state in the
checkpoint folder it is given, so a restart continues where the last committed
batch ended, and writes its result through a ``KeyedTable``: every batch
records only its changes under its own batch id, replacing an earlier run of
the same batch, so no row is lost or counted twice.

* ``validated_shipments_stream`` – stateful aggregation: validated shipments
  per (source, shipment), first-non-null picks by row number, not arrival.
* ``freight_totals_stream`` / ``on_time_counts_stream`` – running totals per
  forwarder and month / per forwarder and ship day (late rows never counted).
* ``upsert_shipments`` – the latest delivered ledger row per shipment.

The freight and customs comparisons are kept current by ``streaming.linked``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgermatch.operators.normalise import (
    FREIGHT,
    normalise_ddd_rows,
    normalise_jyd_rows,
    normalise_ledger_rows,
    normalise_ts_rows,
    normalise_wb_family_rows,
)
from ledgermatch.operators.validate import validate_shipments
from ledgermatch.sinks.keyed import KeyedTable, latest_per_key
from ledgermatch.sources.manifest import WB_FAMILY, attach_sources
from ledgermatch.sources.tables import TableSet

LATE_DAYS = 30

# Raw bill tables, the layouts stored in each, and their normaliser.
BILL_STREAMS = {
    "wb_bill_lines": (WB_FAMILY, normalise_wb_family_rows),
    "ts_bill_lines": (("ts",), normalise_ts_rows),
    "ddd_bill_lines": (("ddd",), normalise_ddd_rows),
    "jyd_bill_lines": (("jyd",), normalise_jyd_rows),
}

# Tables whose rows arrive over time (with their ``loaded_at``).
ARRIVING_TABLES = ("wb_bill_lines", "ts_bill_lines", "ddd_bill_lines", "jyd_bill_lines", "ledger_lines")


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None
                ) -> DataFrame:
    """A Parquet folder as a stream; each new file is picked up once, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


# Batches between two snapshots of a keyed result table.
COMPACT_EVERY = 20


def _maybe_compact(table: KeyedTable, spark: SparkSession, batch_id: int, every: int) -> None:
    if every and batch_id > 0 and batch_id % every == 0:
        table.compact(spark, batch_id)


def run_to_table(updates: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True,
                 compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Write the changed rows of a streaming aggregation to ``table`` batch by batch."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch_id, batch)
        _maybe_compact(table, batch.sparkSession, batch_id, compact_every)

    writer = (updates.writeStream.outputMode("update").foreachBatch(merge)
                     .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- validated shipments --------------------------------------------------------

def validated_shipments_stream(ledger_stream: DataFrame, tables: TableSet) -> DataFrame:
    """Validated own-ledger shipments, updated as ledger rows stream in.

    The aggregation state holds, per (source, shipment), the sums and the
    first non-null values by row number, so arrival order does not matter.
    """
    rows = normalise_ledger_rows(attach_sources(ledger_stream, tables, ["ledger"]))
    return validate_shipments(rows)


def shipment_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["source_id", "shipment_no"], nulls_are_values=True)


# -- bill totals -------------------------------------------------------------

def bill_rows_stream(streams: Mapping[str, DataFrame], tables: TableSet) -> DataFrame:
    """Canonical bill rows (with ``loaded_at``) of the chosen sources of streamed bill tables."""
    parts = []
    for table, df in streams.items():
        layouts, normalise = BILL_STREAMS[table]
        parts.append(normalise(attach_sources(df, tables, layouts), ("loaded_at",)))
    return reduce(DataFrame.unionByName, parts)


def freight_totals_stream(bill_rows: DataFrame) -> DataFrame:
    """Running freight row count and estimated freight per forwarder and ship month."""
    freight = bill_rows.where(F.col("charge_type") == FREIGHT)
    return (freight.groupBy("forwarder", F.trunc("ship_date", "month").alias("month"))
                   .agg(F.count(F.lit(1)).alias("n_rows"),
                        F.coalesce(F.sum(F.col("unit_price") * F.col("chargeable_weight")), F.lit(0.0))
                         .alias("estimated_freight")))


def on_time_counts_stream(bill_rows: DataFrame) -> DataFrame:
    """Bill rows per forwarder and ship day, counting only rows loaded within 30 days.

    Whether a row is late depends only on its own ship date and loading time,
    so the result does not depend on how rows are grouped into batches. The
    state holds one count per forwarder and day.
    """
    on_time = bill_rows.where(F.col("ship_date").isNotNull()
                              & (F.col("loaded_at").cast("timestamp_ntz")
                                 <= F.col("ship_date").cast("timestamp_ntz") + F.expr(f"INTERVAL {LATE_DAYS} DAYS")))
    return on_time.groupBy("forwarder", "ship_date").agg(F.count(F.lit(1)).alias("n_rows"))


def totals_table(path: str, keys: list[str]) -> KeyedTable:
    return KeyedTable(path, keys, nulls_are_values=True)


# -- shipment master upserts ---------------------------------------------------

UPSERT_ORDER = ["loaded_at", "source_id", "seq_no"]


def upsert_shipments(ledger_stream: DataFrame, tables: TableSet, table: KeyedTable, checkpoint: str,
                     available_now: bool = True, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Merge ledger rows into a shipment table: the latest delivered row per shipment wins.

    Latest means the largest (loaded_at, source_id, seq_no). Each batch is
    reduced to its best row per shipment, compared with the stored row of the
    same shipments, and only winners are written.
    """
    rows = normalise_ledger_rows(attach_sources(ledger_stream, tables, ["ledger"]), ("loaded_at",))
    spark = ledger_stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        best = latest_per_key(batch, ["shipment_no"], UPSERT_ORDER)
        if table.exists(spark):
            current = table.read(spark, upto=batch_id - 1)
            both = best.unionByName(current.join(best.select("shipment_no"), "shipment_no", "left_semi"))
            best = latest_per_key(both, ["shipment_no"], UPSERT_ORDER)
        table.write_batch(batch_id, best)
        _maybe_compact(table, spark, batch_id, compact_every)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


SHIPMENT_MASTER_COLUMNS = ["shipment_no", "source_id", "seq_no", "customs_week", "warehouse_code", "n_pieces",
                           "chargeable_weight", "unit_price", "customs_fee", "ship_date", "loaded_at"]


# -- arriving rows of all tables -------------------------------------------------

def arrival_envelope(table: str, df: DataFrame, schemas: Mapping[str, T.StructType]) -> DataFrame:
    """Rows of ``table`` wrapped for the shared arrival stream.

    One column per arriving table holds the row as a struct (null for the
    others), with ``table`` and ``loaded_at`` alongside, so rows of all tables
    travel in one stream and keep their types.
    """
    cols = [F.lit(table).alias("table"), F.col("loaded_at")]
    for name in ARRIVING_TABLES:
        if name == table:
            cols.append(F.struct(*[F.col(c) for c in schemas[name].names]).alias(name))
        else:
            cols.append(F.lit(None).cast(schemas[name]).alias(name))
    return df.select(*cols)
