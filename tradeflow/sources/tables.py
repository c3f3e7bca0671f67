"""Readers for the landed raw tables.

A folder of landed tables holds one Parquet dataset per table, named
``<table>.parquet``. The readers only build the scan; Catalyst prunes the
columns and pushes the filters of whatever query follows into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The raw tables of the trade workload.
TRADE_RECORDS = "trade_records"
FEED_FRAMES = "feed_frames"
INSTRUMENT_RESPONSES = "instrument_responses"
TRADE_STORE = "trade_store"
TRAINING_LINES = "training_lines"
SCORE_REQUESTS = "score_requests"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one landed table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def table_version(spark: SparkSession, folder: str, name: str) -> int:
    """A number that changes when files of a landed table come, go or change."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hash(tuple(sorted(found)))
