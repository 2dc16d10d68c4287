"""Time arithmetic.

Throughout the library an event time ``ts`` is in epoch seconds, a ``window_end`` is in epoch
milliseconds, and durations are in seconds. Windows are half-open and aligned to the epoch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MILLIS = 1_000
MICROS = 1_000_000
SHOP_UTC_OFFSET = 8 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_to(seconds: Column | str, step: int) -> Column:
    """Round epoch seconds down to a multiple of ``step``."""
    seconds = _to_column(seconds)
    return seconds - F.pmod(seconds, F.lit(step))


def window_end(seconds: Column | str, window_size: int) -> Column:
    """Return the ``window_end`` of the tumbling window containing the given time."""
    return ((floor_to(seconds, window_size) + window_size) * MILLIS).alias("window_end")


def calendar_day(seconds: Column | str, utc_offset: int = SHOP_UTC_OFFSET) -> Column:
    """Convert epoch seconds to a ``day`` date column at a fixed UTC offset, which defaults to the shop's."""
    return F.date_from_unix_date(
        F.floor((_to_column(seconds) + utc_offset) / DAY).cast("int")
    ).alias("day")


def format_utc_timestamp(millis: Column | str) -> Column:
    """Format a window boundary as a UTC string, such as ``2025-03-10 04:00:05.0``."""
    timestamp = F.timestamp_add(
        "SECOND", F.floor(_to_column(millis) / MILLIS), F.expr(_EPOCH)
    )
    return F.concat(timestamp.cast("string"), F.lit(".0"))


def to_epoch_micros(time_col: Column, data_type: DataType) -> Column:
    """Convert a timestamp (with or without a time zone) or numeric epoch seconds to epoch microseconds."""
    if isinstance(data_type, TimestampType):
        return F.unix_micros(time_col)
    if isinstance(data_type, TimestampNTZType):
        time_col = (time_col - F.expr(_EPOCH)).cast("decimal(20, 6)")
    return (time_col * F.lit(MICROS).cast("bigint")).cast("bigint")
