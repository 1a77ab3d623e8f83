"""Session settings and the shared work folder.

Jobs that cut lineage or keep state (checkpoints, streaming state, exported
results) write under the folder the cluster names in ``spark.checkpoint.dir``.
It is read from the session; only a local-mode session without one gets a
fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job of the library expects; shuffle partitions and file split
# size are left to the caller because they depend on the cluster and the data.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # plans with persisted stages print their cached plans; cap the text that
    # adaptive execution builds on every re-plan
    "spark.sql.maxPlanStringLength": str(1_000_000),
    # streaming state (e.g. one entry per validated shipment) lives on local
    # disk in RocksDB instead of executor memory, checkpointed with each batch
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ledgermatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session runs in local mode, a new temporary
    folder is created and registered; on a cluster an unset folder is an error,
    because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="ledgermatch-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder of the cluster")


def sub_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder (not created here)."""
    return os.path.join(work_dir(spark), *parts)


def ship_by_value(module_name: str) -> None:
    """Send the functions of a module to Python workers by value.

    Functions run inside tasks (``mapInPandas``, ``applyInPandas``) are
    normally found on the workers by module name; registering their module
    here lets jobs run where the package is not installed on the executors.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
