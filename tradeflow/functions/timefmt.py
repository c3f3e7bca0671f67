"""Time expressions on epoch milliseconds.

Everything here works on integer milliseconds since the epoch and never on
the session time zone, so results are the same under any
``spark.sql.session.timeZone``. Bucketing is integer arithmetic
(``t - pmod(t, width)``), which is epoch-aligned, half-open and identical in
every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_DAY = 86_400_000

#: Store time text layout: ISO 8601, whole seconds, a literal ``.000Z``.
STORE_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

#: Instants the store can represent: 0001-01-01T00:00:00.000Z to
#: 9999-12-31T23:59:59.999Z, the years of its four-digit ISO text. A trade
#: time outside has no timestamp, text or date (NULL) instead of failing the
#: job with an overflow.
MIN_MS = -62_135_596_800_000
MAX_MS = 253_402_300_799_999


def representable(ms: Column) -> Column:
    return (ms >= F.lit(MIN_MS)) & (ms <= F.lit(MAX_MS))


def event_time(ms: Column) -> Column:
    """Epoch ms -> timestamp at millisecond precision."""
    return F.when(representable(ms), F.timestamp_millis(ms))


def trade_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-ms instant."""
    return F.when(representable(ms),
                  F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int")))


def store_time_text(ms: Column) -> Column:
    """Epoch ms -> ``yyyy-MM-ddTHH:mm:ss.000Z`` in UTC, truncated to the second.

    The fraction is always ``.000``, as in the enriched store. Built from
    integer parts so the session time zone cannot shift it.
    """
    ms = F.when(representable(ms), ms)
    secs = F.floor(ms / MS_PER_SECOND)
    days = F.floor(secs / 86_400)
    sod = secs - days * 86_400

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd"),
        F.lit("T"), two(F.floor(sod / 3600)), F.lit(":"),
        two(F.floor(sod / 60) % 60), F.lit(":"), two(sod % 60), F.lit(".000Z"))


def store_text_to_ms(text: Column) -> Column:
    """Store time text -> epoch ms; NULL when it does not parse.

    The text carries its own zone designator (``Z``), so the result does not
    depend on the session time zone.
    """
    return F.unix_millis(F.try_to_timestamp(text, F.lit(STORE_TIME_PATTERN)))


def bucket_ms(ms: Column, width_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(width_ms))


def bucket_start(ms: Column, width_ms: int) -> Column:
    """Bucket start as a timestamp."""
    return event_time(bucket_ms(ms, width_ms))


def instant_ms(value) -> int | None:
    """A Python ``datetime`` (aware or UTC-naive), epoch ms or None -> epoch ms."""
    if value is None:
        return None
    if isinstance(value, (int,)):
        return int(value)
    import datetime as _dt
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        return (value - epoch) // _dt.timedelta(milliseconds=1)
    if isinstance(value, str):
        parsed = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        return instant_ms(parsed)
    raise TypeError(f"unsupported instant: {value!r}")
