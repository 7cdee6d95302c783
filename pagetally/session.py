"""Session helpers: recommended settings and the shared scratch location."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE coalesces small shuffle partitions, splits skewed
# ones, and turns a sort-merge join into a broadcast join once the runtime size of one
# side is known to be small. Streaming state (every line id seen, running counts) lives
# in RocksDB on the executors' local disks, so it can outgrow executor memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "pagetally",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a location every executor can reach (HDFS, S3, ...). When
    the setting is missing and the session runs in local mode, a fresh local folder is
    made and registered; on a cluster a missing setting is an error.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return os.path.dirname(sc_dir.rstrip("/"))
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="pagetally-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the checkpoint root, for one job's output."""
    return f"{checkpoint_root(spark)}/pagetally/{name}-{uuid.uuid4().hex}"


_SIZE_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
               "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def broadcast_rows(spark: SparkSession, row_bytes: int) -> int:
    """How many rows of about ``row_bytes`` fit under the session's broadcast threshold
    (``spark.sql.autoBroadcastJoinThreshold``); 0 when broadcasting is switched off."""
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB")).strip().lower()
    size = re.fullmatch(r"(\d+)\s*([a-z]*)", raw)
    if size is None or size.group(2) not in _SIZE_UNITS:
        return 0
    return int(size.group(1)) * _SIZE_UNITS[size.group(2)] // max(int(row_bytes), 1)
