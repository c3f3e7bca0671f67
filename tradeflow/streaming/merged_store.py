"""A trade store that a stream appends to and whose small files are merged.

Every micro-batch adds small files to each date, and queries slow down with the
number of files. Merging writes the rows of many files once more, so readers must
see either the old files or the new ones, never both.

Each run, a micro-batch or a merge, writes a folder of its own and marks it once it
is complete::

    last=<batch>/attempt=<kind>-<time>/trade_date=<date>/since=<batch>/*.parquet

The files of a date stand for its rows of the batches ``since`` to ``last``. Where
runs overlap, the one that covers most takes the place of the others. Nothing is
ever changed or removed, so a reader that began earlier still finds its files.
"""

from __future__ import annotations

import re
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.operators import trades
from tradeflow.session import mark_complete, matching_files

#: Columns of the stored rows, as ``enrich_records`` gives them without a model.
STORE_SCHEMA = ("record_id bigint, trade_id string, original_time bigint, event_time timestamp, timestamp string, "
                "price double, quantity double, symbol string, side string, is_block_trade boolean, "
                "reduce_position_indicator boolean, is_buy double, scored boolean, prediction int, trade_date date")
TARGET_SIZE = 128 << 20

_FOLDER = re.compile(r"(.*)/last=(\d+)/attempt=([^/]+)/trade_date=([^/]+)/since=(\d+)$")


@dataclass(frozen=True)
class Span:
    """The files of one date for the batches ``since`` to ``last``."""

    folder: str
    date: str
    since: int
    last: int
    attempt: str


def visible_spans(spark: SparkSession, store: str) -> list[Span]:
    """The spans that together hold every row of the store once, by date and batch."""
    runs = f"{store.rstrip('/')}/last=*/attempt=*"
    complete = {path.rpartition("/")[0] for path in matching_files(spark, f"{runs}/_complete")}
    found = []
    for folder in matching_files(spark, f"{runs}/trade_date=*/since=*"):
        root, last, attempt, date, since = _FOLDER.match(folder).groups()
        if f"{root}/last={last}/attempt={attempt}" in complete:
            found.append(Span(folder, date, int(since), int(last), attempt))
    # Latest batches first; of spans that end alike, the longest, then the newest.
    found.sort(key=lambda span: span.attempt, reverse=True)
    found.sort(key=lambda span: (span.date, -span.last, span.since))
    visible: list[Span] = []
    for span in found:
        if not visible or visible[-1].date != span.date or span.last < visible[-1].since:
            visible.append(span)
    return visible[::-1]


def _read(spark: SparkSession, store: str, spans: list[Span]) -> DataFrame:
    if not spans:
        return spark.createDataFrame([], STORE_SCHEMA)
    reader = spark.read.schema(STORE_SCHEMA).option("basePath", store)
    return reader.parquet(*(span.folder for span in spans)).select(*trades.ENRICHED_COLUMNS)


def read_merged_store(spark: SparkSession, store: str) -> DataFrame:
    """The rows of all complete micro-batches, each once."""
    return _read(spark, store, visible_spans(spark, store))


def _write_run(rows: DataFrame, store: str, last: int, kind: str) -> None:
    folder = f"{store.rstrip('/')}/last={last:012d}/attempt={kind}-{time.time_ns():020d}"
    rows.write.partitionBy("trade_date", "since").parquet(folder)
    mark_complete(rows.sparkSession, folder)


def start_merged_store(records: DataFrame, store: str, available_now: bool = False) -> StreamingQuery:
    """Enrich every topic record and append it to a store that can be merged.

    The checkpoint lies in the store, since both count the same batches. A batch
    that is repeated after a crash isn't written twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        done = f"{store.rstrip('/')}/last={batch_id:012d}/attempt=batch-*/_complete"
        if not matching_files(batch.sparkSession, done):
            _write_run(batch.withColumn("since", F.lit(batch_id)), store, batch_id, "batch")

    rows = trades.enrich_records(records).hint("rebalance", "trade_date")
    writer = rows.writeStream.option("checkpointLocation", f"{store.rstrip('/')}/_checkpoint").foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def merge_small_files(spark: SparkSession, store: str, target_size: int = TARGET_SIZE) -> int:
    """Merge the files of each date that has more than one under half of
    ``target_size`` bytes; afterwards it has one at the most. Returns the number of
    dates merged.

    A date's files are taken from the first small one on, so those that earlier
    merges filled stay as they are. The stream and readers may go on meanwhile, and
    a merge that was broken off leaves nothing that counts.
    """
    spans = visible_spans(spark, store)
    sizes: dict[str, list[int]] = {span.folder: [] for span in spans}
    for file, size in matching_files(
            spark, f"{store.rstrip('/')}/last=*/attempt=*/trade_date=*/since=*/*.parquet").items():
        if file.rpartition("/")[0] in sizes:
            sizes[file.rpartition("/")[0]].append(size)

    merged, plan = [], []
    for date in sorted({span.date for span in spans}):
        own = [span for span in spans if span.date == date]
        small = [sum(size < target_size / 2 for size in sizes[span.folder]) for span in own]
        if sum(small) > 1:
            own = own[next(at for at, count in enumerate(small) if count):]
            merged += own
            size = sum(sum(sizes[span.folder]) for span in own)
            plan.append((None if date.startswith("__HIVE") else date, own[0].since, max(1, size // target_size)))
    if not merged:
        return 0
    dates = spark.createDataFrame(plan, "date string, since bigint, files bigint")
    rows = _read(spark, store, merged)
    # The plan has one row for each date.
    planned = rows.join(F.broadcast(dates), F.col("trade_date").eqNullSafe(F.col("date").cast("date"))).drop("date")
    part = F.pmod(F.xxhash64(*trades.ENRICHED_COLUMNS[:-1]), "files")
    dealt = planned.repartition(sum(files for _, _, files in plan), "trade_date", part).drop("files")
    _write_run(dealt, store, max(span.last for span in spans), "merge")
    return len(plan)
