"""Spark session settings and the shared work folder.

The jobs rely on a few session settings: ANSI mode (overflow and bad casts
raise instead of producing silent nulls), UTC as the session time zone (the
tables hold zone-less wall-clock times), and adaptive query execution, which
re-plans joins at run time, coalesces small shuffle partitions and splits
skewed join partitions.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "ordertrail",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, leave ``master`` unset so that spark-submit decides, and
    size ``shuffle_partitions`` so that one shuffle partition holds about
    128-256 MB; adaptive execution coalesces them when they are smaller.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone"):
        spark.conf.set(key, settings[key])
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts (``DataFrame.checkpoint``), streaming progress and
    intermediate tables go there, so that they survive the loss of an
    executor. When the setting is missing and Spark runs in local mode, a
    fresh temporary folder is used; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="ordertrail-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/ordertrail/{purpose}-{uuid.uuid4().hex[:12]}"
