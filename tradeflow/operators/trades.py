"""Trade topic records -> typed trades, and the row-level enrichment steps.

A topic record's ``value`` is the UTF-8 JSON of one trade, keyed as on the
exchange feed: ``i`` trade id, ``T`` trade time (epoch ms), ``p`` price and
``v`` quantity (decimal text), ``S`` side, ``s`` symbol, ``BT`` block-trade
flag, ``RPI`` flag. Parsing is strict per field and lenient per record:
every record gives exactly one row, a field of the wrong JSON type is NULL on
its own, and a value that is not a JSON object gives NULL in all fields.

All steps are stateless column expressions, so the same functions serve
batch backfills and the streaming job, and they fuse into one codegen stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import json_fields as jf
from tradeflow.functions.timefmt import event_time, store_time_text, trade_date

#: Typed trade columns in output order, with the wire key each comes from.
TRADE_FIELDS = (
    ("trade_id", "i"), ("original_time", "T"), ("price", "p"), ("quantity", "v"),
    ("symbol", "s"), ("side", "S"), ("is_block_trade", "BT"),
    ("reduce_position_indicator", "RPI"))

#: Declared wire schema of a topic record (as a broker delivers it).
TOPIC_RECORD_SCHEMA = ("record_id bigint, topic_partition int, record_offset bigint, "
                       "broker_time timestamp, value binary")

#: Fields a usable trade must have, in report order.
REQUIRED_FIELDS = ("trade_id", "original_time", "price", "quantity", "side", "symbol")


_CONVERT = {"trade_id": jf.text_of, "original_time": jf.long_of, "price": jf.number_of,
            "quantity": jf.number_of, "symbol": jf.text_of, "side": jf.text_of,
            "is_block_trade": jf.bool_of, "reduce_position_indicator": jf.bool_of}


def parse_documents(records: DataFrame, keep: Sequence[str] = ("record_id",),
                    value_col: str = "value") -> DataFrame:
    """Records -> ``keep`` columns, ``_raw`` text and ``_doc`` variant."""
    raw = F.col(value_col).cast("string")
    parsed = records.select(*keep, raw.alias("_raw"), jf.parse_variant(raw).alias("_envelope"))
    return parsed.withColumn("_doc", jf.document_of(F.col("_envelope"))).drop("_envelope")


def _typed_fields(docs: DataFrame, keep: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Parsed documents -> ``keep``, ``extra`` and the eight typed fields.

    Each wire field is located once (a small sub-variant) and its JSON type
    read once; the conversions then work on those columns. Every step is its
    own projection, so no per-field expression re-walks the whole document.
    """
    located = docs.select(*keep, *extra, *[jf.field_variant(F.col("_doc"), key).alias(f"_v_{name}")
                                           for name, key in TRADE_FIELDS])
    typed = located.select(*keep, *extra, *[F.col(f"_v_{n}") for n, _ in TRADE_FIELDS],
                           *[F.schema_of_variant(F.col(f"_v_{n}")).alias(f"_k_{n}")
                             for n, _ in TRADE_FIELDS])
    fields = typed.select(*keep, *extra, *[
        _CONVERT[n](F.col(f"_v_{n}"), F.col(f"_k_{n}")).alias(n) for n, _ in TRADE_FIELDS])
    return observe_parse(fields)


def observe_parse(fields: DataFrame, name: str | None = None) -> DataFrame:
    """Attach parse-quality metrics (records, records without a time, price
    or symbol) to the parsed rows.

    The metrics node also fixes where parsing happens in the plan: filters
    written on the typed fields stay above it instead of being pushed, with
    the whole JSON parse inlined, into the scan (where the parse would run
    again, and before any repartitioning that spreads the parse over cores).
    Batch jobs read the metrics through an ``Observation`` or the listener
    bus; streams report them in each query progress.
    """
    name = name or f"trade_parse_{uuid.uuid4().hex[:12]}"
    return fields.observe(
        name, F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("original_time").isNull()).alias("without_time"),
        F.count_if(F.col("price").isNull()).alias("without_price"),
        F.count_if(F.col("symbol").isNull()).alias("without_symbol"))


def parse_trades(records: DataFrame, keep: Sequence[str] = ("record_id",),
                 value_col: str = "value") -> DataFrame:
    """One typed row per topic record: ``keep`` columns + the eight fields.

    A value that is not a JSON object has no top-level keys, so all eight
    fields come out NULL without a separate check.
    """
    return _typed_fields(parse_documents(records, keep, value_col), keep)


def malformed_report(records: DataFrame, keep: Sequence[str] = ("record_id",),
                     value_col: str = "value") -> DataFrame:
    """Records that are not a JSON object or lack a usable trade field.

    Output ``keep`` columns, ``raw`` (the text, NULL for a NULL value),
    ``not_json`` and ``bad_fields``: the names among trade id, time, price,
    quantity, side and symbol that are NULL or not finite, in that order.
    """
    docs = parse_documents(records, keep, value_col).withColumn(
        "not_json", ~jf.is_object(F.col("_doc")))
    fields = _typed_fields(docs, keep, ("_raw", "not_json"))
    bad = []
    for name in REQUIRED_FIELDS:
        cond = F.col(name).isNull()
        if name in ("price", "quantity"):
            cond = ~jf.is_finite(F.col(name))
        bad.append(F.when(cond, F.lit(name)))
    report = fields.select(*keep, F.col("_raw").alias("raw"), "not_json",
                           F.array_compact(F.array(*bad)).alias("bad_fields"))
    return report.where(F.col("not_json") | (F.size("bad_fields") > 0))


def quarantine(report: DataFrame, target: str) -> None:
    """Append reported records (with their reasons) to a quarantine folder,
    kept apart from the store so they can be inspected and replayed."""
    report.write.mode("append").parquet(target)


def with_trade_timestamp(trades: DataFrame) -> DataFrame:
    """Add ``event_time`` (ms precision), ``timestamp`` (store text, whole
    seconds, ``.000Z``) and ``trade_date`` (UTC); all NULL without a time."""
    t = F.col("original_time")
    return (trades.withColumn("event_time", event_time(t))
            .withColumn("timestamp", store_time_text(t))
            .withColumn("trade_date", trade_date(t)))


def buy_flag(side: Column) -> Column:
    """1.0 when side is exactly ``Buy``, else 0.0 (never NULL)."""
    return F.when(side == F.lit("Buy"), F.lit(1.0)).otherwise(F.lit(0.0))


def with_buy_flag(trades: DataFrame) -> DataFrame:
    return trades.withColumn("is_buy", buy_flag(F.col("side")))


# Reference SQL (DuckDB) for the parsing steps over the raw ``trade_records`` view.
PARSED_TRADES_SQL = """
WITH r AS (
  SELECT record_id, broker_time, value, TRY(decode(value)) AS raw FROM trade_records
), d AS (
  SELECT *, CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS doc FROM r
), f AS (
  SELECT record_id, broker_time, value, raw, doc IS NULL AS not_json,
    CASE WHEN json_type(doc, '$.i') = 'VARCHAR' THEN json_extract_string(doc, '$.i') END AS trade_id,
    CASE WHEN json_type(doc, '$.T') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(doc, '$.T') AS BIGINT) END AS original_time,
    json_extract_string(doc, '$.p') AS p_text, json_type(doc, '$.p') AS p_kind,
    json_extract_string(doc, '$.v') AS v_text, json_type(doc, '$.v') AS v_kind,
    CASE WHEN json_type(doc, '$.s') = 'VARCHAR' THEN json_extract_string(doc, '$.s') END AS symbol,
    CASE WHEN json_type(doc, '$.S') = 'VARCHAR' THEN json_extract_string(doc, '$.S') END AS side,
    CASE WHEN json_type(doc, '$.BT') = 'BOOLEAN' THEN CAST(json_extract(doc, '$.BT') AS BOOLEAN) END AS is_block_trade,
    CASE WHEN json_type(doc, '$.RPI') = 'BOOLEAN' THEN CAST(json_extract(doc, '$.RPI') AS BOOLEAN) END AS reduce_position_indicator
  FROM d
), parsed AS (
  SELECT *,
    CASE WHEN p_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(p_text AS DOUBLE)
         WHEN p_kind = 'VARCHAR' AND regexp_full_match(p_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(p_text AS DOUBLE)
         WHEN p_kind = 'VARCHAR' AND lower(p_text) IN ('nan', '+nan', '-nan') THEN 'NaN'::DOUBLE
         WHEN p_kind = 'VARCHAR' AND lower(p_text) IN ('infinity', '+infinity', 'inf', '+inf') THEN 'Infinity'::DOUBLE
         WHEN p_kind = 'VARCHAR' AND lower(p_text) IN ('-infinity', '-inf') THEN '-Infinity'::DOUBLE
    END AS price,
    CASE WHEN v_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(v_text AS DOUBLE)
         WHEN v_kind = 'VARCHAR' AND regexp_full_match(v_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(v_text AS DOUBLE)
         WHEN v_kind = 'VARCHAR' AND lower(v_text) IN ('nan', '+nan', '-nan') THEN 'NaN'::DOUBLE
         WHEN v_kind = 'VARCHAR' AND lower(v_text) IN ('infinity', '+infinity', 'inf', '+inf') THEN 'Infinity'::DOUBLE
         WHEN v_kind = 'VARCHAR' AND lower(v_text) IN ('-infinity', '-inf') THEN '-Infinity'::DOUBLE
    END AS quantity
  FROM f
)
"""

PARSE_TRADES_SQL = PARSED_TRADES_SQL + """
SELECT record_id, trade_id, original_time, price, quantity, symbol, side, is_block_trade,
       reduce_position_indicator
FROM parsed
"""

PARSE_MALFORMED_SQL = PARSED_TRADES_SQL + """
, flagged AS (
  SELECT record_id, raw, not_json,
    list_filter([
      CASE WHEN trade_id IS NULL THEN 'trade_id' END,
      CASE WHEN original_time IS NULL THEN 'original_time' END,
      CASE WHEN price IS NULL OR isnan(price) OR isinf(price) THEN 'price' END,
      CASE WHEN quantity IS NULL OR isnan(quantity) OR isinf(quantity) THEN 'quantity' END,
      CASE WHEN side IS NULL THEN 'side' END,
      CASE WHEN symbol IS NULL THEN 'symbol' END], lambda x: x IS NOT NULL) AS bad_fields
  FROM parsed
)
SELECT record_id, raw, not_json, bad_fields FROM flagged WHERE not_json OR len(bad_fields) > 0
"""

TRADE_TIMESTAMP_SQL = PARSED_TRADES_SQL + """
SELECT record_id, original_time, make_timestamp(original_time * 1000) AS event_time,
       strftime(make_timestamp((original_time // 1000) * 1000000), '%Y-%m-%dT%H:%M:%S') || '.000Z' AS "timestamp",
       CAST(make_timestamp(original_time * 1000) AS DATE) AS trade_date
FROM parsed
"""

BUY_FLAG_SQL = PARSED_TRADES_SQL + """
SELECT record_id, side, CASE WHEN side = 'Buy' THEN 1.0 ELSE 0.0 END::DOUBLE AS is_buy FROM parsed
"""


#: Columns of the enriched store, in order; ``trade_date`` is its partition.
ENRICHED_COLUMNS = (
    "record_id", "trade_id", "original_time", "event_time", "timestamp", "price", "quantity",
    "symbol", "side", "is_block_trade", "reduce_position_indicator", "is_buy", "scored",
    "prediction", "trade_date")


#: What names a broker's message in a store, with the time it was accepted.
MESSAGE_KEYS = ("topic_partition", "record_offset", "broker_time")


def enrich_records(records: DataFrame, model=None, keys: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Topic records -> enriched store rows (``ENRICHED_COLUMNS``, with ``keys``
    in place of ``record_id``).

    Stateless and one row per record, so it serves a backfill and a stream
    alike; with a model the forest scores rows in the same JVM stage.
    """
    from tradeflow.operators.model import score

    parsed = parse_trades(records, keys)
    enriched = score(with_buy_flag(with_trade_timestamp(parsed)), model)
    return enriched.select(*keys, *ENRICHED_COLUMNS[1:])


def write_store(rows: DataFrame, target: str) -> None:
    """Append enriched rows to a store folder partitioned by ``trade_date``; the
    first write creates it. Spark deals the rows by date, splits dates that hold
    more than ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` over more tasks
    and joins small ones, so files are of like size however the dates are filled.
    Rows without a time land in the NULL partition."""
    dealt = rows.hint("rebalance", "trade_date")
    dealt.write.mode("append").partitionBy("trade_date").parquet(target)
