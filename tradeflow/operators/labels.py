"""Next-price direction labels and the training projection.

``target`` is 1 when the next trade's price is strictly higher, else 0; the
last trade (of all, or of each symbol) has no next trade and is dropped.
Trades are ordered by ``(t, trade_id, doc_id)`` with a NULL trade id first.

A plain ``lead`` over one window ordered by time would put every trade (or
every trade of a hot symbol) into one task. Instead the window runs inside
chunks of one second. The last trade of a chunk takes its next price from the
first trade of the next chunk of the same hour, and the last chunk of an hour
from the first trade of the next hour that has one. The result equals the
plain global ``lead``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.json_fields import is_finite
from tradeflow.functions.timefmt import bucket_ms
from tradeflow.session import materialize
from tradeflow.sources.store import trade_time_ms

#: Time that the ordered window covers at once, and time in which the first
#: prices of these chunks are put in order.
CHUNK_MS = 1_000
SPAN_MS = 3_600_000

LABEL_COLUMNS = ("doc_id", "symbol", "trade_time_ms", "price", "quantity", "is_buy",
                 "next_price", "target")


def next_price_labels(rows: DataFrame, by: str | None = None, id_col: str = "doc_id",
                      chunk_ms: int = CHUNK_MS, span_ms: int = SPAN_MS) -> DataFrame:
    """Label ``rows`` (with ``trade_time_ms``, ``trade_id``, ``price`` and
    ``id_col``) by the next price, globally or within ``by``.

    Rows need a time and a finite price; with ``by`` a non-NULL key too.
    Returns the rows that have a next trade, plus ``next_price``,
    ``next_time_ms`` and ``target``. ``span_ms`` must be a multiple of ``chunk_ms``.
    """
    kept = rows.where(F.col("trade_time_ms").isNotNull() & is_finite(F.col("price")))
    part = [by] if by else []
    if by:
        kept = kept.where(F.col(by).isNotNull())
    t = F.col("trade_time_ms")
    kept = kept.withColumns({"_span": bucket_ms(t, span_ms), "_chunk": bucket_ms(t, chunk_ms)})
    chunk = [*part, "_span", "_chunk"]
    # Same order as the window: time, trade id with NULL first, then id.
    key = F.struct(t, F.col("trade_id").isNotNull(), F.col("trade_id"), F.col(id_col))
    trade = F.struct("price", "trade_time_ms")
    firsts = materialize(kept.groupBy(*chunk).agg(F.min_by(trade, key).alias("_first")))
    # One row for each span of time, so this table follows the calendar.
    spans = firsts.groupBy(*part, "_span").agg(F.min_by("_first", "_chunk").alias("_first"))
    later = Window.partitionBy(*part).orderBy("_span")
    spans = spans.select(*part, "_span", F.lead("_first").over(later).alias("_next_span"))
    within = Window.partitionBy(*part, "_span").orderBy("_chunk")
    bridges = (firsts.withColumn("_next_chunk", F.lead("_first").over(within))
               .join(spans, [*part, "_span"])
               .select(*chunk, F.coalesce("_next_chunk", "_next_span").alias("_next_outside")))
    inside = Window.partitionBy(*chunk).orderBy(
        t.asc(), F.col("trade_id").asc_nulls_first(), F.col(id_col).asc())
    nxt = F.coalesce(F.lead(trade).over(inside), F.col("_next_outside"))
    return (kept.join(bridges, on=chunk).withColumn("_next", nxt).where(F.col("_next").isNotNull())
            .withColumns({"next_price": F.col("_next.price"), "next_time_ms": F.col("_next.trade_time_ms")})
            .withColumn("target", (F.col("next_price") > F.col("price")).cast("int"))
            .drop("_span", "_chunk", "_next", "_next_outside"))


def store_labels(store_rows: DataFrame, by: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """Direction labels of store documents: ``LABEL_COLUMNS``, with the store's
    own id column in place of ``doc_id`` if another is named."""
    rows = store_rows.withColumn("trade_time_ms", trade_time_ms(store_rows))
    labelled = next_price_labels(rows, by, id_col)
    return labelled.select(id_col, *LABEL_COLUMNS[1:])


def store_labels_with_prediction(store_rows: DataFrame, by: str | None = "symbol") -> DataFrame:
    """Labels that also carry the stored ``prediction`` of each document."""
    rows = store_rows.withColumn("trade_time_ms", trade_time_ms(store_rows))
    labelled = next_price_labels(rows, by)
    return labelled.select(*LABEL_COLUMNS, "prediction")


def training_set(labels: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The model's features and label: ``doc_id, price, quantity, is_buy,
    target`` (plus any ``keep`` columns)."""
    return (labels.where(is_finite(F.col("quantity")))
            .select("doc_id", "price", "quantity", "is_buy", "target", *keep))


# Reference SQL (DuckDB) over the raw ``trade_store`` view, default pattern.
_LABEL_ROWS_SQL = """
WITH rows AS (
  SELECT *, COALESCE(original_time,
                     epoch_ms(TRY_CAST(replace(replace("timestamp", 'T', ' '), 'Z', '') AS TIMESTAMP))) AS t
  FROM trade_store WHERE store_index GLOB 'trades-live*'
), kept AS (
  SELECT * FROM rows WHERE t IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)
)
"""

DIRECTION_LABELS_GLOBAL_SQL = _LABEL_ROWS_SQL + """
, nxt AS (
  SELECT *, lead(price) OVER (ORDER BY t, trade_id ASC NULLS FIRST, doc_id) AS next_price FROM kept
)
SELECT doc_id, symbol, t AS trade_time_ms, price, quantity, is_buy, next_price,
       CAST(next_price > price AS INTEGER) AS target
FROM nxt WHERE next_price IS NOT NULL
"""

DIRECTION_LABELS_BY_SYMBOL_SQL = _LABEL_ROWS_SQL + """
, nxt AS (
  SELECT *, lead(price) OVER (PARTITION BY symbol ORDER BY t, trade_id ASC NULLS FIRST, doc_id) AS next_price
  FROM kept WHERE symbol IS NOT NULL
)
SELECT doc_id, symbol, t AS trade_time_ms, price, quantity, is_buy, next_price,
       CAST(next_price > price AS INTEGER) AS target
FROM nxt WHERE next_price IS NOT NULL
"""

TRAINING_SET_SQL = _LABEL_ROWS_SQL + """
, nxt AS (
  SELECT *, lead(price) OVER (PARTITION BY symbol ORDER BY t, trade_id ASC NULLS FIRST, doc_id) AS next_price
  FROM kept WHERE symbol IS NOT NULL
)
SELECT doc_id, price, quantity, is_buy, CAST(next_price > price AS INTEGER) AS target
FROM nxt WHERE next_price IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(quantity) AND NOT isinf(quantity)
"""
