"""Time helpers. All of them assume a UTC session (see ``larkspur.session``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_time(c, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text as a timestamp; text that does not match or is not a real date gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(col, F.lit(pattern))


def format_epoch_ms(c, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render epoch milliseconds as text in the session zone (UTC)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(F.timestamp_millis(col), pattern)


def hours_since(ts, origin: str) -> Column:
    """Whole hours from ``origin`` (``yyyy-MM-dd HH:mm:ss`` in UTC) to ``ts``, rounded down.

    The origin is turned into an instant here, so the result does not depend on the session
    zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    start = dt.datetime.strptime(origin, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    origin_micros = int(start.timestamp()) * 1_000_000
    micros = F.unix_micros(col) - F.lit(origin_micros)
    return F.floor(micros / F.lit(3_600_000_000)).cast("bigint")
