"""Subscription filters on feed frames, and the wire encoding of trades.

The universe is at most ``limit`` symbols (100 by default), so it is always
broadcast: the exact filter is a broadcast hash join on the channel name,
the suffix filter a broadcast left-semi join that keeps each frame element
once however many symbols match it. The filter runs on the frame topic
before the frame's data array is unnested, so unsubscribed frames are never
exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.sources.frames import channel, parse_frames, unnest_frames

PREFIX = "publicTrade."


def _universe(symbols: DataFrame) -> DataFrame:
    return symbols.select("symbol").where(F.col("symbol").isNotNull()).distinct()


def subscribed_frames_exact(parsed: DataFrame, symbols: DataFrame) -> DataFrame:
    """Parsed frames whose topic is exactly a universe symbol's channel, with
    ``symbol_subscribed``."""
    uni = _universe(symbols).select(channel(F.col("symbol")).alias("topic"),
                                    F.col("symbol").alias("symbol_subscribed"))
    return parsed.join(F.broadcast(uni), on="topic", how="inner")


def subscribed_frames_suffix(parsed: DataFrame, symbols: DataFrame) -> DataFrame:
    """Parsed frames whose topic (``""`` when missing) ends with any universe
    symbol; each frame kept once."""
    uni = _universe(symbols).select(F.col("symbol").alias("_sym"))
    topic = F.coalesce(F.col("topic"), F.lit(""))
    return parsed.join(F.broadcast(uni), on=topic.endswith(F.col("_sym")), how="left_semi")


def subscribed_trades(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """``frame_id, pos, topic, symbol_subscribed, value`` of subscribed frames."""
    kept = subscribed_frames_exact(parse_frames(frames), symbols)
    return kept.select("frame_id", "topic", "symbol_subscribed",
                       F.posexplode("_data").alias("pos", "value")).select(
        "frame_id", F.col("pos").cast("int"), "topic", "symbol_subscribed", "value")


def subscribed_trades_suffix(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """``frame_id, pos, topic, value`` of frames kept by the suffix rule."""
    kept = subscribed_frames_suffix(parse_frames(frames), symbols)
    return unnest_frames(kept).select("frame_id", "pos", "topic", "value")


def publishable_records(frames: DataFrame, symbols: DataFrame,
                        match: str = "exact") -> DataFrame:
    """Subscribed trade elements as unkeyed topic records:
    ``frame_id, pos, value`` with ``value`` the element's UTF-8 JSON bytes."""
    parsed = parse_frames(frames)
    if match == "exact":
        kept = subscribed_frames_exact(parsed, symbols)
    elif match == "suffix":
        kept = subscribed_frames_suffix(parsed, symbols)
    else:
        raise ValueError(f"match must be 'exact' or 'suffix', not {match!r}")
    return unnest_frames(kept).select("frame_id", "pos",
                                      F.encode(F.col("value"), "UTF-8").alias("value"))


def wire_encode(trades: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Typed trades -> ``key_col, value``: the wire JSON of each trade as
    UTF-8 bytes. NULL fields are left out; prices and quantities are written
    as decimal text that parses back to the same double."""
    record = F.struct(
        F.col("trade_id").alias("i"),
        F.col("original_time").alias("T"),
        F.col("price").cast("string").alias("p"),
        F.col("quantity").cast("string").alias("v"),
        F.col("side").alias("S"),
        F.col("symbol").alias("s"),
        F.col("is_block_trade").alias("BT"),
        F.col("reduce_position_indicator").alias("RPI"))
    return trades.select(key_col, F.encode(F.to_json(record), "UTF-8").alias("value"))
