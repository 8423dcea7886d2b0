"""Time column expressions.  All times are UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.text import col_

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def utc(value: str | dt.datetime) -> dt.datetime:
    """A run time given as ISO text or datetime, as an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_literal(value: str | dt.datetime) -> Column:
    """A timestamp literal that does not depend on the session time zone."""
    micros = int(utc(value).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def date_literal(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.date_from_unix_date(F.lit((value - dt.date(1970, 1, 1)).days))


def noon_utc(date_col: Column | str) -> Column:
    """12:00 UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(col_(date_col)).cast("bigint") * 86400 + 43200)


def midnight_utc(date_col: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(col_(date_col)).cast("bigint") * 86400)


def epoch_ms(ts: Column | str) -> Column:
    return F.unix_millis(col_(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / 86_400_000_000).cast("int"))


def hour_start(ts: Column | str) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_(ts)) / 3600) * 3600)


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_(ts)) / seconds) * seconds)
