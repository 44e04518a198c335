"""UTC calendar parts of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400
_SECONDS_PER_HOUR = 3600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The UTC hour of day (0-23) of an instant."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(ts: str | Column) -> Column:
    """The instant truncated to its UTC clock hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR)


def wall_hour_start(ts_ntz: str | Column) -> Column:
    """A zone-less timestamp truncated to its clock hour, staying zone-less."""
    return F.to_timestamp_ntz(F.date_format(_col(ts_ntz), "yyyy-MM-dd HH:00:00"))
