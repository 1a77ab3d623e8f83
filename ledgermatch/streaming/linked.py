"""The freight and customs comparisons kept current as bill and ledger rows arrive in batches.

A new row can move other rows: a bill that names a shipment may take it from
another waybill, a ledger row may move a waybill to another customs week. Which
rows a batch can change follows from two links, shipment to waybill and waybill to
week. Arrived rows are therefore stored in *buckets by key*:

    bills   canonical bill rows          by waybill
    named   (shipment, waybill) links    by shipment
    ledger  canonical ledger rows        by shipment

A batch looks up its own keys, then the keys linked to them, and reads only the
buckets (folders) that hold them. The comparison is worked out again for the
waybills found, from all rows that have a say in theirs, and merged into the target.

A customs week can hold a large part of all rows, so weeks are not worked out from
rows again: each waybill leaves its *share* of every week it touches (the first
customs charge and the first fee, with their place in row order), and a week's
amounts are the first ones among its shares.

Every write belongs to a batch and replaces an earlier try of the same batch, so a
batch that runs again after a stop counts once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgermatch.operators.normalise import CUSTOMS, normalise_ledger
from ledgermatch.operators.reconcile import CARRIER, CUSTOMS_RULES, OWN, Comparison
from ledgermatch.operators.validate import seq_key
from ledgermatch.plans.pipeline import ReconciliationPlan, canonical_bill_rows, canonical_ledger_rows
from ledgermatch.sinks.keyed import KeyedTable, complete_batches, diff_changes
from ledgermatch.sources.manifest import attach_sources
from ledgermatch.sources.tables import TableSet
from ledgermatch.streaming.jobs import ARRIVING_TABLES, BILL_STREAMS, COMPACT_EVERY

BUCKETS = 64
#: Batches, at least, whose files are joined.
JOINED = 16


class BucketedRows:
    """Rows that arrive in batches, in one folder for each batch and bucket of ``key``.

    Rows without a key have a bucket of their own. ``fold`` joins the files of several batches: the last 16 at
    batch 16, 48, 80, the last 32 at batch 32, 96, and so on, always as many as the largest power of two that
    divides the batch's number. So a row is written again only as often as the number of batches doubles, and
    the first batch, which often brings most of the rows, is left as it is.
    """

    def __init__(self, path: str, key: str, buckets: int = BUCKETS, joined: int = JOINED):
        self.path, self.folded_path, self.key, self.buckets, self.joined = path, path + "_joined", key, buckets, joined
        self.schema: T.StructType | None = None

    def _bucket(self) -> Column:
        return F.when(F.col(self.key).isNull(), -1).otherwise(F.pmod(F.xxhash64(self.key), F.lit(self.buckets))).cast("int")

    def _write(self, rows: DataFrame, folder: str) -> None:
        # near keys share most of their text, so sorted ones take less space
        (rows.withColumn("bucket", self._bucket()).repartition("bucket").sortWithinPartitions("bucket", self.key)
             .write.mode("overwrite").option("compression", "zstd").partitionBy("bucket").parquet(folder))

    def write_batch(self, batch_id: int, rows: DataFrame) -> None:
        """Store a batch, in place of an earlier try of it."""
        self.schema = rows.schema
        self._write(rows, f"{self.path}/batch_id={batch_id}")

    def _read(self, spark: SparkSession, root: str, batches: Sequence[int]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("batch_id", T.IntegerType()),
                               T.StructField("bucket", T.IntegerType())])
        folders = [f"{root}/batch_id={i}" for i in batches]
        return spark.read.schema(schema).option("basePath", root).parquet(*folders)

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch."""
        return self._read(spark, self.path, [batch_id]).select(*self.schema.names)

    def _arrived(self, spark: SparkSession, upto: int, folded_upto: int, after: int = -1) -> DataFrame:
        """The rows of the batches later than ``after``, from joined files where there are some."""
        folded, joined, single = set(complete_batches(spark, self.folded_path, folded_upto)), [], []
        for i in reversed(complete_batches(spark, self.path, upto)):
            if i <= after or joined and i > joined[-1] - (joined[-1] & -joined[-1]):
                continue
            (joined if i in folded else single).append(i)
        parts = [self._read(spark, root, own) for root, own in ((self.folded_path, joined), (self.path, single)) if own]
        return reduce(DataFrame.unionByName, parts)

    def with_keys(self, spark: SparkSession, keys: DataFrame, upto: int) -> DataFrame:
        """All rows up to a batch whose key is among ``keys`` (distinct); other buckets are not read."""
        touched = [r[0] for r in keys.select(self._bucket()).distinct().collect()]
        rows = self._arrived(spark, upto, upto).where(F.col("bucket").isin(touched))
        return rows.select(*self.schema.names).join(keys, self.key, "left_semi")

    def without_key(self, spark: SparkSession, upto: int) -> DataFrame:
        """All rows up to a batch that have no key."""
        return self._arrived(spark, upto, upto).where(F.col("bucket") == -1).select(*self.schema.names)

    def fold(self, spark: SparkSession, batch_id: int) -> None:
        """Write the rows of the batches that end with this one as one, if it is their turn."""
        own = batch_id & -batch_id
        if own >= self.joined:
            self._write(self._arrived(spark, batch_id, batch_id - 1, batch_id - own).select(*self.schema.names),
                        f"{self.folded_path}/batch_id={batch_id}")


def shipment_links(bills: DataFrame) -> DataFrame:
    """(shipment_no, waybill_no) of bill rows, repeated where rows name them again; a waybill may be null."""
    return (bills.select(F.explode(F.split("shipment_nos", ",")).alias("shipment_no"), "waybill_no")
                 .where(F.col("shipment_no").isNotNull()))


def week_shares(plan: ReconciliationPlan) -> DataFrame:
    """(waybill_no, shares): what each waybill adds to customs weeks, as (side, customs_week, first).

    ``first`` is the first amount in row order with its place, null when the rows have none.
    """
    def shares(rows: DataFrame, side: str, amount: str) -> DataFrame:
        first = F.struct("source_id", seq_key("first_seq_no").alias("seq_no"), F.col(amount).alias("amount"))
        return (rows.groupBy("waybill_no", F.lit(side).alias("side"), "customs_week")
                    .agg(F.min(F.when(F.col(amount).isNotNull(), first)).alias("first")))

    both = shares(plan.patched_bills.where(F.col("charge_type") == CUSTOMS), CARRIER, "unit_price").unionByName(
        shares(plan.patched_shipments, OWN, "customs_fee"))
    return both.groupBy("waybill_no").agg(
        F.array_sort(F.collect_list(F.struct("side", "customs_week", "first"))).alias("shares"))


def compare_weeks(shares: DataFrame) -> DataFrame:
    """The wide customs comparison of rows (side, customs_week, first)."""
    amounts = shares.groupBy("side", "customs_week").agg(F.min("first").alias("first")).select(
        "side", "customs_week", F.col("first.amount").alias("amount"))
    sides = [amounts.where(F.col("side") == side).drop("side") for side in (CARRIER, OWN)]
    return Comparison(*sides, [(name, rule) for name, rule in CUSTOMS_RULES if rule.kind != "info"], (CARRIER, OWN)).wide()


class IncrementalReconcile:
    """Keeps ``freight`` (by waybill) and ``customs`` (by week) equal to the comparisons of all rows so far.

    Everything is stored below ``path``. ``static`` holds the manifest, labels and workbook cells;
    workbook rows count with the first batch. Name one of ``comparisons`` to keep only that.
    """

    def __init__(self, static: TableSet, path: str, comparisons: Sequence[str] = ("freight", "customs"),
                 compact_every: int = COMPACT_EVERY):
        self.static, self.path, self.comparisons, self.compact_every = static, path, comparisons, compact_every
        self.bills = BucketedRows(f"{path}/bills", "waybill_no")
        self.named = BucketedRows(f"{path}/named", "shipment_no")
        self.ledger = BucketedRows(f"{path}/ledger", "shipment_no")
        self.shares = KeyedTable(f"{path}/week_shares", ["waybill_no"])
        self.freight = KeyedTable(f"{path}/freight", ["waybill_no"])
        self.customs = KeyedTable(f"{path}/customs", ["customs_week"])

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        """Normalise the rows of a batch and put them into their buckets."""
        delta = self.static
        for table in ARRIVING_TABLES:
            delta = delta.with_table(table, batch.where(F.col("table") == table).select(f"{table}.*"))
        if batch_id == 0:
            bills, ledger = canonical_bill_rows(delta).drop("layout"), canonical_ledger_rows(delta)
        else:
            bills = reduce(DataFrame.unionByName, [normalise(attach_sources(delta.table(table), delta, layouts))
                                                   for table, (layouts, normalise) in BILL_STREAMS.items()])
            ledger = normalise_ledger(delta)
        self.bills.write_batch(batch_id, bills)
        self.named.write_batch(batch_id, shipment_links(self.bills.batch(batch.sparkSession, batch_id)).distinct())
        self.ledger.write_batch(batch_id, ledger)

    def _written(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        """``rows``, worked out once and read back, so that plans on top of them stay small."""
        folder = f"{self.path}/steps/batch_id={batch_id}/{name}"
        rows.coalesce(8).write.mode("overwrite").parquet(folder)
        return rows.sparkSession.read.schema(rows.schema).parquet(folder)

    def _rows_with_a_say(self, spark: SparkSession, batch_id: int) -> tuple[DataFrame | None, DataFrame, DataFrame]:
        """(waybills that the batch can change, bill rows and ledger rows that decide on them).

        The first batch changes every waybill, told by None, and all its rows decide.

        A waybill changes with its own rows, and with the rows of any shipment that it names or named
        together with the batch. Rows without a waybill are always worked out again, as one set.
        """
        def keys(column: str, name: str, *parts: DataFrame) -> DataFrame:
            rows = reduce(DataFrame.unionByName, [p.select(column) for p in parts])
            return self._written(rows.where(F.col(column).isNotNull()).distinct(), name, batch_id)

        new_bills = self.bills.batch(spark, batch_id)
        if not complete_batches(spark, self.bills.path, batch_id - 1):
            return None, new_bills, self.ledger.batch(spark, batch_id)
        touched = keys("waybill_no", "touched", new_bills)
        moved = keys("shipment_no", "moved", shipment_links(self.bills.with_keys(spark, touched, batch_id)),
                     shipment_links(new_bills), self.ledger.batch(spark, batch_id))
        affected = keys("waybill_no", "affected", touched, self.named.with_keys(spark, moved, batch_id))
        unnamed = self.bills.without_key(spark, batch_id)
        needed = keys("shipment_no", "needed", shipment_links(self.bills.with_keys(spark, affected, batch_id)),
                      shipment_links(unnamed))
        deciding = keys("waybill_no", "deciding", affected, self.named.with_keys(spark, needed, batch_id))
        return (affected, self.bills.with_keys(spark, deciding, batch_id).unionByName(unnamed),
                self.ledger.with_keys(spark, needed, batch_id))

    def _merge(self, table: KeyedTable, fresh: DataFrame, affected: DataFrame | None, batch_id: int
               ) -> tuple[DataFrame, DataFrame]:
        """Merge ``fresh`` in place of the rows of ``affected`` keys; (rows before, rows after) of what changed."""
        spark, key = fresh.sparkSession, table.keys[0]
        null_rows = fresh.where(F.col(key).isNull())
        if affected is None or not table.exists(spark, batch_id - 1):
            keyed = fresh.where(F.col(key).isNotNull())
            if affected is not None:
                keyed = keyed.join(affected, key, "left_semi")
            table.write_batch(batch_id, keyed, null_rows=null_rows)
            return fresh.limit(0), spark.read.parquet(f"{table.path}/batch_id={batch_id}").drop("_kind")
        before = table.read(spark, upto=batch_id - 1)
        own = before.join(affected, key, "left_semi")
        upserts, deleted = diff_changes(own, fresh.join(affected, key, "left_semi"), [key])
        table.write_batch(batch_id, upserts, deleted, null_rows=null_rows)
        written = spark.read.parquet(f"{table.path}/batch_id={batch_id}").drop("_kind")
        return (own.join(written.select(key), key, "left_semi").unionByName(before.where(F.col(key).isNull())), written)

    def _merge_weeks(self, plan: ReconciliationPlan, affected: DataFrame | None, batch_id: int) -> None:
        spark = plan.tables.spark
        shares = self._written(week_shares(plan), "shares", batch_id)
        changed = reduce(DataFrame.unionByName, self._merge(self.shares, shares, affected, batch_id))
        weeks = self._written(changed.select(F.explode("shares.customs_week").alias("customs_week")).distinct(), "weeks",
                              batch_id)
        every = self.shares.read(spark, upto=batch_id).select(F.inline("shares"))
        touched = every.join(weeks, "customs_week", "left_semi").select(*every.columns).unionByName(
            every.where(F.col("customs_week").isNull()))
        self._merge(self.customs, self._written(compare_weeks(touched), "customs", batch_id), weeks, batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store one batch and bring the comparisons up to date."""
        spark, plan = batch.sparkSession, None
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._store(batch, batch_id)
            affected, bill_rows, ledger_rows = self._rows_with_a_say(spark, batch_id)
            plan = ReconciliationPlan(self.static, check_sides=False, bill_rows=bill_rows, ledger_rows=ledger_rows)
            if "freight" in self.comparisons:
                self._merge(self.freight, self._written(plan.freight_wide, "freight", batch_id), affected, batch_id)
            if "customs" in self.comparisons:
                self._merge_weeks(plan, affected, batch_id)
            for rows in (self.bills, self.named, self.ledger):
                rows.fold(spark, batch_id)
            if self.compact_every and batch_id and batch_id % self.compact_every == 0:
                for table in (self.shares, self.freight, self.customs):
                    if table.exists(spark):
                        table.compact(spark, batch_id)
        finally:
            batch.unpersist()
            if plan is not None:
                plan.release()

    def start(self, arrivals: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run on a stream of ``arrival_envelope`` rows; a restart on the same ``checkpoint`` goes on."""
        writer = arrivals.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
