"""The collector's symbol universe: tradable filter, volume ranking, batches.

Catalog tables are small (hundreds of instruments per reply), and ranking
works per reply, so the windows here are partitioned by ``response_id`` and
their size is bounded by the catalog, not by trade volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.json_fields import DECIMAL_TEXT
from tradeflow.sources.catalog import successful_replies
from tradeflow.sources.frames import channel

DEFAULT_LIMIT = 100
DEFAULT_BATCH_SIZE = 10


def tradable_instruments(catalog: DataFrame, quote: str = "USDT",
                         status: str = "Trading") -> DataFrame:
    """Instruments quoted in ``quote`` with ``status``, exact text match."""
    return (catalog.where((F.col("quote_coin") == F.lit(quote)) & (F.col("status") == F.lit(status)))
            .select("response_id", "pos", "symbol", "volume24h"))


def volume_number(text: Column) -> Column:
    """24-hour volume as a number; absent, empty or non-numeric text is 0."""
    return F.coalesce(F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")), F.lit(0.0))


def top_instruments(tradable: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Per reply, the ``limit`` highest-volume instruments:
    ``response_id, rank, symbol, volume, pos``. Ties keep catalog order."""
    ranked = tradable.withColumn("volume", volume_number(F.col("volume24h")))
    w = Window.partitionBy("response_id").orderBy(F.col("volume").desc(), F.col("pos").asc())
    return (ranked.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= limit)
            .select("response_id", "rank", "symbol", "volume", "pos"))


def subscription_batches(top: DataFrame, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Cut ranked symbols into consecutive batches of ``size`` (from 0), each
    symbol with its trade channel."""
    return top.select(
        "response_id", ((F.col("rank") - 1) / F.lit(size)).cast("int").alias("batch_id"),
        "rank", "symbol", channel(F.col("symbol")).alias("channel"))


def pick_reply(replies: DataFrame, which: str = "latest", as_of_ms: int | None = None,
               response_id: int | None = None) -> DataFrame:
    """One successful reply id (a one-row DataFrame): the latest or earliest by
    ``fetched_at`` at or before ``as_of``, or the given ``response_id``."""
    ok = successful_replies(replies)
    if response_id is not None:
        return ok.where(F.col("response_id") == F.lit(response_id)).select("response_id")
    if as_of_ms is not None:
        ok = ok.where(F.col("fetched_at") <= F.timestamp_millis(F.lit(as_of_ms)))
    key = F.struct("fetched_at", "response_id")
    pick = F.max_by("response_id", key) if which == "latest" else F.min_by("response_id", key)
    return ok.agg(pick.alias("response_id")).where(F.col("response_id").isNotNull())


def universe_of_reply(catalog: DataFrame, reply: DataFrame, limit: int = DEFAULT_LIMIT,
                      size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Subscription batches of one reply (``reply`` holds its id)."""
    chosen = catalog.join(F.broadcast(reply), on="response_id", how="left_semi")
    return subscription_batches(top_instruments(tradable_instruments(chosen), limit), size)


# Reference SQL (DuckDB) over the raw ``instrument_responses`` view.
CATALOG_CTES = """
cat_ok AS (
  SELECT response_id, fetched_at, body FROM instrument_responses
  WHERE json_valid(body) AND TRY_CAST(json_extract(body, '$.retCode') AS BIGINT) = 0
    AND json_type(body, '$.result.list') = 'ARRAY'
), items AS (
  SELECT response_id, fetched_at,
         unnest(generate_series(0, CAST(json_array_length(body, '$.result.list') AS BIGINT) - 1)) AS pos, body
  FROM cat_ok
), catalog AS (
  SELECT response_id, fetched_at, CAST(pos AS INTEGER) AS pos,
         json_extract_string(body, '$.result.list[' || pos || '].symbol') AS symbol,
         json_extract_string(body, '$.result.list[' || pos || '].quoteCoin') AS quote_coin,
         json_extract_string(body, '$.result.list[' || pos || '].status') AS status,
         json_extract_string(body, '$.result.list[' || pos || '].volume24h') AS volume24h
  FROM items
), tradable AS (
  SELECT response_id, pos, symbol, volume24h FROM catalog WHERE quote_coin = 'USDT' AND status = 'Trading'
), ranked AS (
  SELECT response_id, symbol, pos,
         COALESCE(CASE WHEN regexp_full_match(volume24h, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(volume24h AS DOUBLE) END, 0.0) AS volume
  FROM tradable
), top AS (
  SELECT response_id, CAST(row_number() OVER (PARTITION BY response_id ORDER BY volume DESC, pos) AS INTEGER) AS rank,
         symbol, volume, pos
  FROM ranked QUALIFY rank <= 100
)
"""
_CATALOG_ROWS_SQL = "WITH " + CATALOG_CTES

TRADABLE_INSTRUMENTS_SQL = _CATALOG_ROWS_SQL + "SELECT * FROM tradable"

TOP_INSTRUMENTS_SQL = _CATALOG_ROWS_SQL + "SELECT * FROM top"

_LATEST_TOP_SQL = _CATALOG_ROWS_SQL + """
, latest AS (SELECT arg_max(response_id, (fetched_at, response_id)) AS response_id FROM cat_ok)
"""

SUBSCRIPTION_BATCHES_SQL = _LATEST_TOP_SQL + """
SELECT CAST((rank - 1) // 10 AS INTEGER) AS batch_id, rank, symbol, 'publicTrade.' || symbol AS channel
FROM top WHERE response_id = (SELECT response_id FROM latest)
"""

BUILD_SUBSCRIPTIONS_SQL = _LATEST_TOP_SQL + """
SELECT response_id, CAST((rank - 1) // 10 AS INTEGER) AS batch_id, rank, symbol,
       'publicTrade.' || symbol AS channel
FROM top WHERE response_id = (SELECT response_id FROM latest)
"""
