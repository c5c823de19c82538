"""Session settings and the shared working folder.

Jobs that write tables, checkpoints or streaming state put them under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach. Only a local session without that setting gets a scratch folder of
its own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings tuned for the trip jobs: adaptive execution re-plans joins from
# measured sizes, coalesces small shuffle partitions and splits skewed ones
# (one hub station holds a tenth of all rides).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.ui.enabled": "false",
    # Skip capturing a Python call site for every column expression; with
    # it, building a report plan costs thousands of extra gateway calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(
    app_name: str = "tripflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the one named in the ``spark.checkpoint.dir`` setting.

    The path comes from the setting itself, so a later session with the same
    setting finds what an earlier one stored. When it is unset and the session
    runs in local mode, a scratch folder is created for this process; on a
    cluster an unset folder is an error, because a machine-local folder would
    not be visible to the executors.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base is None:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared "
                "by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripflow-"))
        base = sc.getCheckpointDir()
    return "/".join([base.rstrip("/"), *parts])


def local_path(path: str) -> str | None:
    """The local file-system path behind a ``file:`` URI, else None."""
    if path.startswith("file:"):
        stripped = path[len("file:"):]
        while stripped.startswith("//"):
            stripped = stripped[1:]
        return stripped
    if "://" not in path and os.path.isabs(path):
        return path
    return None
