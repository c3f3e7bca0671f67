"""Dashboard jobs over a folder of landed tables.

Each job reads the exported trade store of ``tables_dir``, keeps the indices
matching the dashboard pattern (``trades-live*``) and returns one panel as a
DataFrame. Parameters default to the saved dashboard: the whole time range
and hourly buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import panels
from tradeflow.operators.histograms import (
    DEFAULT_WIDTH_MS, date_histogram_auto, date_histogram_filled, numeric_histogram)
from tradeflow.operators.term_summaries import hourly_summaries, top_terms_in_range
from tradeflow.operators.top_terms import top_terms_other, trending_terms
from tradeflow.session import materialize, scratch_path
from tradeflow.sources.store import (
    DEFAULT_PATTERN, in_range, store_union, time_range, trade_time_ms, with_trade_time)
from tradeflow.sources.tables import TRADE_STORE, read_table

# Reference SQL (DuckDB, over the raw tables as views) for the dashboard rows:
# the dashboard's store indices with the trade time ``t`` in epoch ms.
STORE_ROWS_SQL = """
SELECT *, COALESCE(original_time,
                   epoch_ms(TRY_CAST(replace(replace("timestamp", 'T', ' '), 'Z', '') AS TIMESTAMP))) AS t
FROM trade_store
WHERE store_index GLOB 'trades-live*'
"""


def dashboard_rows(spark: SparkSession, tables_dir: str,
                   pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The store documents the dashboard reads."""
    return store_union(read_table(spark, tables_dir, TRADE_STORE), pattern)


def store_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the ``trades-live*`` indices, all columns."""
    return dashboard_rows(spark, tables_dir)


def time_range_job(spark: SparkSession, tables_dir: str, start_ms: int | None = None,
                   end_ms: int | None = None) -> DataFrame:
    """Documents whose trade time is in ``[start, end)``; by default the
    first half of the store's week, 2026-03-02 to 2026-03-05 12:00 UTC."""
    start = 1_772_409_600_000 if start_ms is None else start_ms
    end = 1_772_712_000_000 if end_ms is None else end_ms
    return time_range(read_table(spark, tables_dir, TRADE_STORE), start, end)


def time_range_defaults_job(spark: SparkSession, tables_dir: str, start_ms: int | None = None,
                            end_ms: int | None = None) -> DataFrame:
    """Documents in a time range whose ends are open unless given."""
    return time_range(read_table(spark, tables_dir, TRADE_STORE), start_ms, end_ms)


def most_active_symbols_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel 4: the five most active symbols plus Other."""
    return panels.most_active_symbols(dashboard_rows(spark, tables_dir))


def side_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel 3: trades and share per side."""
    return panels.side_share(dashboard_rows(spark, tables_dir))


def price_by_symbol_over_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel 1: hourly median price of the top three symbols by median price."""
    return panels.price_by_symbol_over_time(dashboard_rows(spark, tables_dir))


def price_by_symbol_over_time_auto_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel 1 with the automatic bucket width of the store's whole time span."""
    width = date_histogram_auto_job(spark, tables_dir).first().width_ms
    return panels.price_by_symbol_over_time(dashboard_rows(spark, tables_dir), width_ms=width)


def price_by_side_over_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel 2: hourly median price per side."""
    return panels.price_by_side_over_time(dashboard_rows(spark, tables_dir))


def quantity_by_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel 5: median quantity per predicted direction."""
    return panels.quantity_by_prediction(dashboard_rows(spark, tables_dir))


def price_by_prediction_over_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel 6: hourly median price per predicted direction."""
    return panels.price_by_prediction_over_time(dashboard_rows(spark, tables_dir))


def activity_heatmap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel 7: hourly trades of the five most active symbols plus Other."""
    return panels.activity_heatmap(dashboard_rows(spark, tables_dir))


def hour_of_day_heatmap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades per hour of day for the five most active symbols plus Other."""
    return panels.hour_of_day_heatmap(dashboard_rows(spark, tables_dir))


def approx_median_price_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate hourly median price per symbol."""
    return panels.approx_median_price_buckets(dashboard_rows(spark, tables_dir))


def top_terms_other_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five symbols by trade count plus Other, as ``term, is_other, value``."""
    rows = with_trade_time(dashboard_rows(spark, tables_dir)).where(F.col("t").isNotNull())
    return top_terms_other(rows, "symbol", 5, "count")


def top_terms_in_range_job(spark: SparkSession, tables_dir: str, start_ms: int = 1_772_530_200_000,
                           end_ms: int = 1_772_727_300_000) -> DataFrame:
    """The five most active symbols of any time range from hourly summaries; by
    default from 2026-03-03 09:30 to 2026-03-05 16:15 UTC."""
    rows = with_trade_time(dashboard_rows(spark, tables_dir))
    return top_terms_in_range(rows, materialize(hourly_summaries(rows, "symbol")), start_ms, end_ms)


def trending_symbols_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At every full hour, the five most traded symbols of the last day and the day before."""
    trending = trending_terms(with_trade_time(dashboard_rows(spark, tables_dir)), "symbol", 5)
    return trending.withColumnsRenamed({"rows": "trades", "rows_before": "trades_before"})


def date_histogram_filled_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly trades per symbol on the full grid."""
    rows = with_trade_time(dashboard_rows(spark, tables_dir))
    return date_histogram_filled(rows, "symbol", "t", DEFAULT_WIDTH_MS)


def date_histogram_auto_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatic bucket width for the store's whole time span."""
    rows = with_trade_time(dashboard_rows(spark, tables_dir))
    return date_histogram_auto(rows, "t")


def numeric_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per prediction bin."""
    rows = with_trade_time(dashboard_rows(spark, tables_dir)).where(F.col("t").isNotNull())
    return numeric_histogram(rows, "prediction", 1.0)


#: Panel name -> panel function of store rows, for :func:`dashboard_refresh`.
PANELS = {
    "price_by_symbol_over_time": panels.price_by_symbol_over_time,
    "price_by_side_over_time": panels.price_by_side_over_time,
    "side_share": panels.side_share,
    "most_active_symbols": panels.most_active_symbols,
    "quantity_by_prediction": panels.quantity_by_prediction,
    "price_by_prediction_over_time": panels.price_by_prediction_over_time,
    "activity_heatmap": panels.activity_heatmap,
}
_TIMED = {"price_by_symbol_over_time", "price_by_side_over_time",
          "price_by_prediction_over_time", "activity_heatmap"}


def dashboard_refresh(spark: SparkSession, store_rows: DataFrame, target: str,
                      start_ms: int | None = None, end_ms: int | None = None,
                      width_ms: int = DEFAULT_WIDTH_MS) -> DataFrame:
    """Recompute all seven panels for one range and width; write each as a
    Parquet table ``<target>/<panel>`` and return ``panel, path, rows``.

    The store is scanned once: the seven columns the panels read, limited
    to the range, are written to the shared checkpoint folder, and every
    panel runs from that narrow table.
    """
    cols = ["original_time", "timestamp", "symbol", "side", "price", "quantity", "prediction"]
    narrow = store_rows.select(*cols)
    if start_ms is not None or end_ms is not None:
        narrow = narrow.where(in_range(trade_time_ms(narrow), start_ms, end_ms))
    store_rows = materialize(narrow)
    written = []
    for name, panel in PANELS.items():
        kwargs = {"start_ms": start_ms, "end_ms": end_ms}
        if name in _TIMED:
            kwargs["width_ms"] = width_ms
        path = f"{target.rstrip('/')}/{name}"
        panel(store_rows, **kwargs).write.parquet(path)
        written.append((name, path))
    summaries = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(name).alias("panel"), F.lit(path).alias("path"), "rows")
                 for name, path in written]
    out = summaries[0]
    for frame in summaries[1:]:
        out = out.unionByName(frame)
    return out


def dashboard_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh every panel over the whole store into a new folder."""
    return dashboard_refresh(spark, dashboard_rows(spark, tables_dir),
                             scratch_path(spark, "dashboard"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw tables as views) for the jobs above, with
# their default parameters. Tests compare each job with its statement.
# ---------------------------------------------------------------------------

_ROWS = f"rows AS ({STORE_ROWS_SQL})"
_HOUR = 3_600_000


def _count_top_sql(key: str, n: int, extra: str = "", extra_name: str = "") -> str:
    """Rows relabelled into top-n by count + Other, with an optional column
    ``extra_name`` computed as ``extra``."""
    sel_extra = f", {extra} AS {extra_name}" if extra else ""
    lab_extra = f", {extra_name}" if extra else ""
    return f"""
kept AS (SELECT {key} AS k{sel_extra} FROM rows WHERE t IS NOT NULL AND {key} IS NOT NULL),
per_key AS (SELECT k, count(*) AS n FROM kept GROUP BY k),
top AS (SELECT k FROM per_key ORDER BY n DESC, k ASC LIMIT {n}),
lab AS (SELECT CASE WHEN top.k IS NULL THEN 'Other' ELSE kept.k END AS s,
               top.k IS NULL AS is_other{lab_extra}
        FROM kept LEFT JOIN top ON kept.k = top.k)"""


MOST_ACTIVE_SYMBOLS_SQL = f"""
WITH {_ROWS}, {_count_top_sql('symbol', 5)}
SELECT s AS symbol, is_other, count(*)::BIGINT AS trades FROM lab GROUP BY s, is_other
"""

SIDE_SHARE_SQL = f"""
WITH {_ROWS}, {_count_top_sql('side', 5)},
agg AS (SELECT s, is_other, count(*)::BIGINT AS trades FROM lab GROUP BY s, is_other)
SELECT s AS side, is_other, trades, 100.0 * trades / sum(trades) OVER () AS pct FROM agg
"""

TOP_TERMS_OTHER_SQL = f"""
WITH {_ROWS}, {_count_top_sql('symbol', 5)}
SELECT s AS term, is_other, count(*)::DOUBLE AS value FROM lab GROUP BY s, is_other
"""

ACTIVITY_HEATMAP_SQL = f"""
WITH {_ROWS}, {_count_top_sql('symbol', 5, f"t - (t % {_HOUR})", "b")},
agg AS (SELECT s, is_other, b, count(*)::BIGINT AS trades FROM lab GROUP BY s, is_other, b),
series AS (SELECT DISTINCT s, is_other FROM agg),
bounds AS (SELECT min(b) AS lo, max(b) AS hi FROM agg),
grid AS (SELECT s, is_other, unnest(generate_series(lo, hi, {_HOUR})) AS b FROM series, bounds)
SELECT s AS symbol, is_other, make_timestamp(b * 1000) AS bucket_start, trades
FROM grid LEFT JOIN agg USING (s, is_other, b)
"""

HOUR_OF_DAY_HEATMAP_SQL = f"""
WITH {_ROWS}, {_count_top_sql('symbol', 5, f"CAST((t % 86400000) // {_HOUR} AS INTEGER)", "hour")},
agg AS (SELECT s, is_other, hour, count(*)::BIGINT AS trades FROM lab GROUP BY s, is_other, hour),
series AS (SELECT DISTINCT s, is_other FROM agg),
grid AS (SELECT s, is_other, CAST(unnest(generate_series(0, 23)) AS INTEGER) AS hour FROM series)
SELECT s AS symbol, is_other, hour, trades FROM grid LEFT JOIN agg USING (s, is_other, hour)
"""


def _median_over_time_sql(key: str, n: int) -> str:
    return f"""
WITH {_ROWS},
kept AS (SELECT {key} AS k, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
                t - (t % {_HOUR}) AS b
         FROM rows WHERE t IS NOT NULL AND {key} IS NOT NULL),
per_key AS (SELECT k, median(price) AS m FROM kept GROUP BY k),
top AS (SELECT k FROM per_key ORDER BY m DESC NULLS LAST, k ASC LIMIT {n}),
lab AS (SELECT CASE WHEN top.k IS NULL THEN 'Other' ELSE kept.k END AS s,
               top.k IS NULL AS is_other, b, price
        FROM kept LEFT JOIN top ON kept.k = top.k),
agg AS (SELECT s, is_other, b, median(price) AS median_price FROM lab GROUP BY s, is_other, b),
series AS (SELECT DISTINCT s, is_other FROM agg),
bounds AS (SELECT min(b) AS lo, max(b) AS hi FROM agg),
grid AS (SELECT s, is_other, unnest(generate_series(lo, hi, {_HOUR})) AS b FROM series, bounds)
SELECT s AS {key}, is_other, make_timestamp(b * 1000) AS bucket_start, median_price
FROM grid LEFT JOIN agg USING (s, is_other, b)
"""


PRICE_BY_SYMBOL_OVER_TIME_SQL = _median_over_time_sql("symbol", 3)
PRICE_BY_SIDE_OVER_TIME_SQL = _median_over_time_sql("side", 3)

QUANTITY_BY_PREDICTION_SQL = f"""
WITH {_ROWS},
agg AS (SELECT prediction, median(CASE WHEN isnan(quantity) THEN NULL ELSE quantity END) AS median_quantity
        FROM rows WHERE t IS NOT NULL AND prediction IS NOT NULL GROUP BY prediction),
grid AS (SELECT CAST(unnest(generate_series(min(prediction), max(prediction))) AS INTEGER) AS prediction FROM agg)
SELECT prediction, median_quantity FROM grid LEFT JOIN agg USING (prediction)
"""

PRICE_BY_PREDICTION_OVER_TIME_SQL = f"""
WITH {_ROWS},
agg AS (SELECT t - (t % {_HOUR}) AS b, prediction,
               median(CASE WHEN isnan(price) THEN NULL ELSE price END) AS median_price
        FROM rows WHERE t IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL),
preds AS (SELECT CAST(unnest(generate_series(min(prediction), max(prediction))) AS INTEGER) AS prediction FROM agg),
buckets AS (SELECT unnest(generate_series(min(b), max(b), {_HOUR})) AS b FROM agg),
grid AS (SELECT b, prediction FROM buckets, preds)
SELECT make_timestamp(b * 1000) AS bucket_start, prediction, median_price
FROM grid LEFT JOIN agg USING (b, prediction)
"""

DATE_HISTOGRAM_FILLED_SQL = f"""
WITH {_ROWS},
agg AS (SELECT symbol AS series, t - (t % {_HOUR}) AS b, count(*)::BIGINT AS trades
        FROM rows WHERE t IS NOT NULL AND symbol IS NOT NULL GROUP BY ALL),
series AS (SELECT DISTINCT series FROM agg),
bounds AS (SELECT min(b) AS lo, max(b) AS hi FROM agg),
grid AS (SELECT series, unnest(generate_series(lo, hi, {_HOUR})) AS b FROM series, bounds)
SELECT series, make_timestamp(b * 1000) AS bucket_start, trades FROM grid LEFT JOIN agg USING (series, b)
"""

DATE_HISTOGRAM_AUTO_SQL = f"""
WITH {_ROWS},
b AS (SELECT min(t) AS lo, max(t) AS hi, max(t) - min(t) AS span FROM rows WHERE t IS NOT NULL),
ladder AS (SELECT unnest([1000, 5000, 10000, 30000, 60000, 300000, 600000, 1800000, 3600000,
                          10800000, 43200000, 86400000, 604800000, 2592000000]) AS w),
pick AS (SELECT coalesce((SELECT min(w) FROM ladder, b WHERE span / w <= 100), 2592000000) AS w)
SELECT span::BIGINT AS span_ms, w::BIGINT AS width_ms,
       ((hi - hi % w) - (lo - lo % w)) // w + 1 AS buckets
FROM b, pick
"""

NUMERIC_HISTOGRAM_SQL = f"""
WITH {_ROWS},
agg AS (SELECT CAST(floor(prediction / 1.0) AS BIGINT) AS k, count(*)::BIGINT AS rows
        FROM rows WHERE t IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL),
grid AS (SELECT unnest(generate_series(min(k), max(k))) AS k FROM agg)
SELECT CAST(k AS DOUBLE) AS bin, rows FROM grid LEFT JOIN agg USING (k)
"""

STORE_UNION_SQL = """
SELECT doc_id, store_index, trade_id, price, quantity, symbol, side, is_block_trade,
       reduce_position_indicator, "timestamp", is_buy, prediction, original_time
FROM trade_store WHERE store_index GLOB 'trades-live*'
"""

TIME_RANGE_DEFAULTS_SQL = f"""
WITH {_ROWS}
SELECT doc_id, symbol, price, make_timestamp(t * 1000) AS trade_time FROM rows WHERE t IS NOT NULL
"""

TIME_RANGE_SQL = f"""
WITH {_ROWS}
SELECT doc_id, symbol, price, make_timestamp(t * 1000) AS trade_time FROM rows
WHERE t >= 1772409600000 AND t < 1772712000000
"""

TOP_TERMS_IN_RANGE_SQL = f"""
WITH {_ROWS}, per AS (
  SELECT symbol, count(*) AS n FROM rows
  WHERE symbol IS NOT NULL AND t >= 1772530200000 AND t < 1772727300000 GROUP BY symbol
), top AS (SELECT symbol FROM per ORDER BY n DESC, symbol LIMIT 5)
SELECT CASE WHEN top.symbol IS NULL THEN 'Other' ELSE per.symbol END AS term, top.symbol IS NULL AS is_other,
       sum(n)::DOUBLE AS value
FROM per LEFT JOIN top ON per.symbol = top.symbol GROUP BY ALL
"""

TRENDING_SYMBOLS_SQL = f"""
WITH {_ROWS}, hourly AS (
  SELECT symbol, t // 3600000 AS hour, count(*) AS n FROM rows WHERE t IS NOT NULL AND symbol IS NOT NULL GROUP BY ALL
), ends AS (SELECT DISTINCT hour + k AS as_of FROM hourly, range(1, 25) r(k)),
counted AS (
  SELECT as_of, symbol, sum(CASE WHEN hour >= as_of - 24 THEN n ELSE 0 END)::BIGINT AS trades,
         sum(CASE WHEN hour < as_of - 24 THEN n ELSE 0 END)::BIGINT AS trades_before
  FROM ends JOIN hourly ON hour >= as_of - 48 AND hour < as_of GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY trades DESC, symbol) AS rank FROM counted WHERE trades > 0
)
SELECT make_timestamp(as_of * 3600000000) AS as_of, CAST(rank AS INTEGER) AS rank, symbol, trades, trades_before
FROM ranked WHERE rank <= 5
"""
