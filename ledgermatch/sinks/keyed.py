"""A keyed result table kept up to date batch by batch (merge on read).

Each batch of a streaming or incremental job writes only its changes to its
own folder ``<path>/batch_id=<n>``: upserted rows and deletion marks. Writing a
batch replaces that folder, so a batch that is run again after a restart
leaves the same files (no row is added twice). Reading resolves every key to
its latest change and drops deleted keys. Rows whose key is null cannot be
told apart by key, so they are kept as one set: a batch that changes them
writes the whole set again and notes its id under ``<path>_null_sets``.
``compact`` folds the changes up to a batch into a snapshot
(``<path>_snapshots``) that later reads start from, so reading does not grow
with the number of batches.

Every batch writes in proportion to its changes, the table needs no format
beyond Parquet, and it survives lost executors and restarts.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW = "row"
DELETE = "delete"
NULL_SET = "null_set"


def any_null(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else (cond | c)
    return cond


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def complete_batches(spark: SparkSession, folder: str, upto: int | None = None) -> list[int]:
    """Ids of the batches below ``folder``, up to ``upto``, whose write has ended (listing only)."""
    if not _exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(i for i in ids if upto is None or i <= upto)


class KeyedTable:
    """A table at ``path`` whose rows are identified by ``keys``.

    With ``nulls_are_values`` a null key part is an ordinary value (e.g. the
    group of rows without a forwarder); otherwise rows with a null key part
    are kept as one set, replaced as a whole.
    """

    def __init__(self, path: str, keys: Sequence[str], nulls_are_values: bool = False):
        self.path = path
        self.keys = list(keys)
        self.nulls_are_values = nulls_are_values
        self.null_sets_path = path + "_null_sets"
        self.snapshots_path = path + "_snapshots"

    def write_batch(self, batch_id: int, upserts: DataFrame, deleted_keys: DataFrame | None = None,
                    null_rows: DataFrame | None = None) -> None:
        """Record one batch of changes (replacing an earlier run of the same batch).

        ``upserts`` hold new or changed rows with non-null keys, ``deleted_keys``
        the keys that disappeared, ``null_rows`` (when given) the complete new
        set of rows whose key is null.
        """
        out = upserts.withColumn("_kind", F.lit(ROW))
        if deleted_keys is not None:
            cols = [F.col(c) if c in self.keys else F.lit(None).cast(upserts.schema[c].dataType).alias(c)
                    for c in upserts.columns]
            out = out.unionByName(deleted_keys.select(*cols).withColumn("_kind", F.lit(DELETE)))
        if null_rows is not None:
            out = out.unionByName(null_rows.select(*upserts.columns).withColumn("_kind", F.lit(NULL_SET)))
        out.write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))
        if null_rows is not None:
            spark = upserts.sparkSession
            (spark.createDataFrame([(batch_id,)], "batch_id int").write.mode("overwrite")
                  .parquet(os.path.join(self.null_sets_path, f"batch_id={batch_id}")))

    def exists(self, spark: SparkSession, upto: int | None = None) -> bool:
        """Whether some batch (up to ``upto``) has been written whole."""
        return bool(complete_batches(spark, self.path, upto))

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Fold all changes up to ``batch_id`` into one snapshot that later reads start from.

        Reads after this touch the snapshot and the changes of later batches
        only. Writing the snapshot again for the same batch replaces it; it is
        built from the one before, never from the files being replaced.
        """
        current = self.read(spark, upto=batch_id, snapshot_upto=batch_id - 1)
        current.write.mode("overwrite").parquet(os.path.join(self.snapshots_path, f"batch_id={batch_id}"))

    def read(self, spark: SparkSession, upto: int | None = None, snapshot_upto: int | None = None) -> DataFrame:
        """The current rows: latest change per key, deletions dropped, latest null set.

        Starts from the newest snapshot (at or before ``snapshot_upto``) and reads only later
        batches, and only those written whole: one cut short by a stop will be written again.
        """
        snapshots = complete_batches(spark, self.snapshots_path, upto if snapshot_upto is None else snapshot_upto)
        snapshot = snapshots[-1] if snapshots else None
        batches = complete_batches(spark, self.path, upto)
        if snapshot is not None and batches and batches[-1] <= snapshot:  # it holds each key once
            return spark.read.parquet(os.path.join(self.snapshots_path, f"batch_id={snapshot}"))
        later = [i for i in batches if snapshot is None or i > snapshot] or batches[-1:]
        changes = (spark.read.option("basePath", self.path)
                        .parquet(*[os.path.join(self.path, f"batch_id={i}") for i in later]))
        if snapshot is not None:
            base = (spark.read.parquet(os.path.join(self.snapshots_path, f"batch_id={snapshot}"))
                         .withColumn("batch_id", F.lit(snapshot))
                         .withColumn("_kind", F.when(any_null(self.keys) & F.lit(not self.nulls_are_values),
                                                     F.lit(NULL_SET)).otherwise(F.lit(ROW))))
            changes = base.unionByName(changes.where(F.col("batch_id") > snapshot).select(*base.columns))
        data_cols = [c for c in changes.columns if c not in ("_kind", "batch_id")]
        values = [c for c in data_cols if c not in self.keys]
        keyed = changes.where(F.col("_kind").isin(ROW, DELETE))
        if not self.nulls_are_values:
            keyed = keyed.where(~any_null(self.keys))
        latest = keyed.groupBy(*self.keys).agg(F.max_by(F.struct(*values, "_kind"), "batch_id").alias("_v"))
        rows = (latest.where(F.col("_v._kind") == ROW)
                      .select(*[F.col(c) if c in self.keys else F.col(f"_v.{c}").alias(c) for c in data_cols]))
        if self.nulls_are_values:
            return rows
        marks = (spark.read.parquet(self.null_sets_path) if _exists(spark, self.null_sets_path)
                 else spark.createDataFrame([], "batch_id int"))
        if upto is not None:
            marks = marks.where(F.col("batch_id") <= upto)
        if snapshot is not None:
            marks = marks.where(F.col("batch_id") > snapshot).unionByName(
                spark.createDataFrame([(snapshot,)], "batch_id int"))
        last = marks.agg(F.max("batch_id").alias("_last"))
        nulls = (changes.where(F.col("_kind") == NULL_SET)
                        .join(F.broadcast(last), F.col("batch_id") == F.col("_last"), "inner")
                        .select(*data_cols))
        return rows.unionByName(nulls)


def diff_changes(current: DataFrame, target: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows of ``target`` that are new or changed, keys of ``current`` no longer in ``target``).

    Both frames hold rows with non-null keys and the same columns; rows are
    compared on all columns, null equal to null.
    """
    cols = target.columns
    t = target.select(*keys, F.struct(*[F.col(c) for c in cols]).alias("_t"))
    c = current.select(*keys, F.struct(*[F.col(x) for x in cols]).alias("_c"))
    joined = t.join(c, list(keys), "full")
    changed = joined.where(F.col("_t").isNotNull() & ~F.col("_t").eqNullSafe(F.col("_c")))
    upserts = changed.select(*[F.col(f"_t.{x}").alias(x) for x in cols])
    deleted = joined.where(F.col("_t").isNull()).select(*keys)
    return upserts, deleted


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per non-null key: the row with the largest ``order`` values.

    Rows tied on ``order`` are told apart by their other columns, so the pick
    does not depend on partitioning or arrival.
    """
    cols = [c for c in df.columns if c not in keys]
    rank = F.struct(*[F.col(o) for o in order], F.struct(*cols))
    best = (df.where(~any_null(keys))
              .groupBy(*keys)
              .agg(F.max_by(F.struct(*cols), rank).alias("_v")))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols]).select(*df.columns)
