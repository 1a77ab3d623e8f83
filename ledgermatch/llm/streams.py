"""Work on groups of rows inside sorted partitions, without one call for each group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand rows to Python in smaller batches from now on, unless the session sets a size of its own.

    Spark's default of 10,000 rows suits short rows. Whole documents of some kilobytes fill tens of MB
    with it, several times over in the executor and its Python workers.
    """
    if spark.conf.get(_BATCH) == "10000":
        spark.conf.set(_BATCH, str(rows))


def group_slices(keys: np.ndarray) -> Iterator[slice]:
    """Slices of equal neighbouring keys."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return map(slice, [0, *cuts.tolist()], [*cuts.tolist(), len(keys)]) if len(keys) else iter(())


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The same rows in frames that never cut a group; rows come sorted by ``key``."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        if held and keys[0] != held[-1][key].iloc[-1]:
            yield pd.concat(held, ignore_index=True)
            held = []
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
        if last:
            yield pd.concat([*held, batch.iloc[:last]], ignore_index=True)
            held = []
        held.append(batch.iloc[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


def map_groups(rows: DataFrame, key: str, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``work`` on frames of whole groups; a group's rows are together in one frame and stand side by side.

    For groups of bounded size: callers divide larger ones first.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, key):
            yield work(frame)

    return rows.repartition(key).sortWithinPartitions(key).mapInPandas(each, schema)
