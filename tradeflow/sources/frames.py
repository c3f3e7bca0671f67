"""Feed frames (WebSocket messages) -> one row per trade element.

A trade frame is ``{"topic": "publicTrade.<symbol>", "data": [trade, ...]}``.
Each element of ``data`` becomes a row holding the element's own compact
JSON text, unknown keys included, so nothing of the wire record is lost
before it is published. Acknowledgements, pongs, cut-short text and frames
without a ``data`` array give no rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.json_fields import parse_struct, struct_of

#: Frame envelope: the topic and the raw JSON text of each data element.
FRAME_SCHEMA = "topic: string, data: array<string>"


def parse_frames(frames: DataFrame, message_col: str = "message") -> DataFrame:
    """Frames -> ``frame_id, received_at, topic, _data`` (one parse per frame)."""
    whole = frames.select("frame_id", "received_at", parse_struct(F.col(message_col), FRAME_SCHEMA).alias("_f"))
    frame = struct_of(F.col("_f"))
    parsed = whole.select("frame_id", "received_at", frame["topic"].alias("topic"), frame["data"].alias("_data"))
    # The metrics node keeps topic filters from being pushed into the scan
    # with the parse inlined, so each frame is parsed once.
    return parsed.observe(f"frame_parse_{uuid.uuid4().hex[:12]}",
                          F.count(F.lit(1)).alias("frames"),
                          F.count_if(F.col("_data").isNull()).alias("without_data"))


def unnest_frames(parsed: DataFrame) -> DataFrame:
    """Parsed frames -> ``frame_id, received_at, topic, pos, value``."""
    return parsed.select("frame_id", "received_at", "topic",
                         F.posexplode(F.col("_data")).alias("pos", "value")).select(
        "frame_id", "received_at", "topic", F.col("pos").cast("int"), "value")


def frames_to_trades(frames: DataFrame, message_col: str = "message") -> DataFrame:
    """One row per trade element of every frame with a ``data`` array."""
    return unnest_frames(parse_frames(frames, message_col))


def channel(symbol: Column) -> Column:
    """The trade channel of a symbol: ``publicTrade.<symbol>``."""
    return F.concat(F.lit("publicTrade."), symbol)


# Reference SQL (DuckDB) over the raw ``feed_frames`` view. Values are
# compared as parsed JSON.
FRAMES_TO_TRADES_SQL = """
WITH ok AS (
  SELECT frame_id, received_at, message FROM feed_frames
  WHERE json_valid(message) AND json_type(message) = 'OBJECT' AND json_type(message, '$.data') = 'ARRAY'
), items AS (
  SELECT frame_id, received_at, json_extract_string(message, '$.topic') AS topic,
         unnest(generate_series(0, CAST(json_array_length(message, '$.data') AS BIGINT) - 1)) AS pos, message
  FROM ok
)
SELECT frame_id, timezone('UTC', received_at) AS received_at, topic, CAST(pos AS INTEGER) AS pos,
       CAST(json_extract(message, '$.data[' || pos || ']') AS VARCHAR) AS value
FROM items
"""
