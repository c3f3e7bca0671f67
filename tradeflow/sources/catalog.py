"""Instrument catalog replies -> one row per listed instrument.

A reply body is the exchange's JSON (``retCode``, ``result.list``). Only
replies with ``retCode`` 0 count; each element of their list becomes a row
with its 0-based list position, which is the catalog order used to break
volume ties. Text values are kept exactly as given (``volume24h`` stays raw
text here; ranking parses it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.json_fields import parse_struct, struct_of

#: The parts of a catalog reply the pipeline reads. Leaf values are declared
#: as strings, so a value of any JSON type is kept as its text.
CATALOG_SCHEMA = ("retCode: bigint, result: struct<list: array<struct<"
                  "symbol: string, quoteCoin: string, status: string, volume24h: string>>>")


def _replies(replies: DataFrame, fields: str, body_col: str) -> DataFrame:
    """``response_id, fetched_at`` and the parsed reply ``_r``; a body that isn't
    one JSON object has none."""
    parsed = replies.select("response_id", "fetched_at", parse_struct(F.col(body_col), fields).alias("_e"))
    return parsed.select("response_id", "fetched_at", struct_of(F.col("_e")).alias("_r"))


def instrument_catalog(replies: DataFrame, body_col: str = "body") -> DataFrame:
    """``response_id, fetched_at, pos, symbol, quote_coin, status, volume24h``."""
    ok = _replies(replies, CATALOG_SCHEMA, body_col).where(F.col("_r.retCode") == 0)
    items = ok.select("response_id", "fetched_at",
                      F.posexplode(F.col("_r.result.list")).alias("pos", "_i"))
    return items.select(
        "response_id", "fetched_at", F.col("pos").cast("int"),
        F.col("_i.symbol").alias("symbol"), F.col("_i.quoteCoin").alias("quote_coin"),
        F.col("_i.status").alias("status"), F.col("_i.volume24h").alias("volume24h"))


def successful_replies(replies: DataFrame, body_col: str = "body") -> DataFrame:
    """``response_id, fetched_at`` of replies whose ``retCode`` is 0."""
    return (_replies(replies, "retCode: bigint", body_col).where(F.col("_r.retCode") == 0)
            .select("response_id", "fetched_at"))


# Reference SQL (DuckDB) over the raw ``instrument_responses`` view.
INSTRUMENT_CATALOG_SQL = """
WITH ok AS (
  SELECT response_id, fetched_at, body FROM instrument_responses
  WHERE json_valid(body) AND TRY_CAST(json_extract(body, '$.retCode') AS BIGINT) = 0
    AND json_type(body, '$.result.list') = 'ARRAY'
), items AS (
  SELECT response_id, fetched_at,
         unnest(generate_series(0, CAST(json_array_length(body, '$.result.list') AS BIGINT) - 1)) AS pos, body
  FROM ok
)
SELECT response_id, timezone('UTC', fetched_at) AS fetched_at, CAST(pos AS INTEGER) AS pos,
       json_extract_string(body, '$.result.list[' || pos || '].symbol') AS symbol,
       json_extract_string(body, '$.result.list[' || pos || '].quoteCoin') AS quote_coin,
       json_extract_string(body, '$.result.list[' || pos || '].status') AS status,
       json_extract_string(body, '$.result.list[' || pos || '].volume24h') AS volume24h
FROM items
"""
