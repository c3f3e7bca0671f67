"""The enriched trade store: wildcard scans, trade time and time filters.

A store is a set of named indices (``trades-live``, ``trades-live-v2``, ...).
Dashboards read every index whose name matches a glob, as one table aligned
by column name. Two physical layouts are supported:

* an exported table with a ``store_index`` column naming each row's index
  (:func:`store_union`), and
* one folder per index, as written by the enrichment jobs
  (:func:`read_store_roots`), unioned by name with missing columns as NULL.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.timefmt import event_time, store_text_to_ms

#: Default index pattern of the dashboards and the training job.
DEFAULT_PATTERN = "trades-live*"

#: Columns of a store document, in the exported layout.
STORE_COLUMNS = (
    "doc_id", "store_index", "trade_id", "price", "quantity", "symbol", "side",
    "is_block_trade", "reduce_position_indicator", "timestamp", "is_buy",
    "prediction", "original_time")


def glob_to_regex(pattern: str) -> str:
    """Translate a case-sensitive glob (``*``, ``?``) to an anchored regex."""
    parts = []
    for ch in pattern:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "^" + "".join(parts) + "$"


def matches_glob(name: Column, pattern: str) -> Column:
    """Glob match as a column predicate.

    A pattern that is a plain prefix followed by one ``*`` becomes
    ``startswith``, which Parquet can push down to row-group statistics.
    """
    head = pattern[:-1]
    if pattern.endswith("*") and not any(c in head for c in "*?[]"):
        return name.startswith(head)
    return name.rlike(glob_to_regex(pattern))


def store_union(store: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Every document of the indices matching ``pattern``; duplicates stay.

    On the exported layout this is a pushed-down filter on ``store_index``;
    columns an older index lacks are already NULL there.
    """
    return store.where(matches_glob(F.col("store_index"), pattern))


def read_store_roots(spark: SparkSession, roots: Mapping[str, str],
                     pattern: str = DEFAULT_PATTERN,
                     fmt: str = "parquet") -> DataFrame:
    """Union by name of the index folders whose names match ``pattern``.

    ``roots`` maps an index name to its folder. Each matching folder is read
    on its own (so a streaming sink's commit log applies to it), tagged with
    its name, and unioned by column name with missing columns as NULL.
    """
    regex = re.compile(glob_to_regex(pattern))
    frames = [spark.read.format(fmt).load(path)
              .withColumn("store_index", F.lit(name))
              for name, path in sorted(roots.items()) if regex.match(name)]
    if not frames:
        raise ValueError(f"no store matches {pattern!r}")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def trade_time_ms(df: DataFrame) -> Column:
    """Trade time of a store row in epoch ms.

    ``original_time`` when present, else the instant written in ``timestamp``
    (whole seconds); NULL when neither is usable.
    """
    if "original_time" in df.columns:
        return F.coalesce(F.col("original_time"), store_text_to_ms(F.col("timestamp")))
    return store_text_to_ms(F.col("timestamp"))


def with_trade_time(df: DataFrame, name: str = "t") -> DataFrame:
    """Add the trade time in ms as column ``name``."""
    return df.withColumn(name, trade_time_ms(df))


def in_range(t_ms: Column, start_ms: int | None, end_ms: int | None) -> Column:
    """``start <= t < end`` with open ends when a bound is None; NULL t fails."""
    cond = t_ms.isNotNull()
    if start_ms is not None:
        cond = cond & (t_ms >= F.lit(start_ms))
    if end_ms is not None:
        cond = cond & (t_ms < F.lit(end_ms))
    return cond


def date_partition_filter(start_ms: int | None, end_ms: int | None,
                          column: str = "trade_date") -> Column:
    """The ``trade_date`` predicate implied by a time range.

    Catalyst does not derive a partition predicate from a predicate on
    another column, so range filters on a date-partitioned store add this
    one explicitly to prune whole partitions.
    """
    import datetime as _dt
    cond = F.lit(True)
    day = _dt.timedelta(days=1)
    epoch = _dt.date(1970, 1, 1)
    if start_ms is not None:
        cond = cond & (F.col(column) >= F.lit(epoch + (start_ms // 86_400_000) * day))
    if end_ms is not None:
        cond = cond & (F.col(column) <= F.lit(epoch + ((end_ms - 1) // 86_400_000) * day))
    return cond


def time_range(store: DataFrame, start_ms: int | None, end_ms: int | None,
               pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Store rows whose trade time lies in ``[start, end)``.

    Output: ``doc_id, symbol, price, trade_time`` (a timestamp).
    """
    rows = with_trade_time(store_union(store, pattern))
    if "trade_date" in store.columns:
        rows = rows.where(date_partition_filter(start_ms, end_ms))
    return (rows.where(in_range(F.col("t"), start_ms, end_ms))
            .select("doc_id", "symbol", "price",
                    event_time(F.col("t")).alias("trade_time")))
