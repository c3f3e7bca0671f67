"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every tradeflow session should have. Time arithmetic in the
#: package never depends on the session time zone; UTC only makes shown
#: timestamps read the same as the stored instants.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tradeflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults.

    ``master`` is only set when given, so a cluster submit keeps its own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and model files there,
    so every executor and a restarted driver can see them. Where the setting
    is unset, a local-mode session (tests, a laptop) gets a fresh temporary
    folder; a cluster session without the setting is an error, because a
    machine-local folder would be invisible to the other nodes.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; tradeflow needs a shared folder "
            "for intermediate tables and stream checkpoints")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradeflow-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run.

    The folder is removed when the session's JVM ends, as later reads of the
    result may still need it until then.
    """
    path = f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(jvm_path)
    files.deleteOnExit(jvm_path)
    return f"{path}/data"


def matching_files(spark: SparkSession, pattern: str) -> dict[str, int]:
    """The files and folders that a glob pattern matches in any file system that
    Spark reads, in name order, with their sizes in bytes."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return dict(sorted((status.getPath().toString(), status.getLen()) for status in found or []))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Put an empty file ``_complete`` into a folder whose content is whole."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_complete")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path).close()


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the checkpoint folder and return it.

    Several branches of one plan that read the table (a ranking, a relabelling,
    a grid) then do not each recompute it from the raw data, and a lost
    executor later re-reads it instead of recomputing it.
    """
    path = scratch_path(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
