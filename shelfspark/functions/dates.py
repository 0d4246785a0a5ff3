"""Compact feed dates (``yyyyMMdd``, ``yyyyMM``) as Spark column expressions.

Feed dates are compared as strings wherever the feed does so; these helpers
parse them only where a real time or a display label is needed. Invalid dates
such as a 30th of February give NULL instead of failing the query.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def compact_date(col: Column) -> Column:
    """``yyyyMMdd`` as a DATE; anything that is not a valid calendar date gives NULL."""
    return F.when(col.rlike("^[0-9]{8}$"), F.try_to_date(col, "yyyyMMdd"))


def compact_midnight_or(col: Column, fallback: Column) -> Column:
    """``yyyyMMdd`` at midnight as TIMESTAMP_NTZ; NULL, empty or invalid gives ``fallback``."""
    return F.coalesce(compact_date(col).cast("timestamp_ntz"), fallback)


def month_year_label(col: Column, month_names: Sequence[str]) -> Column:
    """``'<month name> <yyyy>'`` for ``yyyyMM`` or a valid ``yyyyMMdd``; otherwise ``''``."""
    months = F.array(*[F.lit(m) for m in month_names])
    six = col.rlike("^[0-9]{6}$")
    month6 = F.substring(col, 5, 2).try_cast("int")
    valid6 = six & month6.between(1, 12)
    eight = compact_date(col)
    label6 = F.concat(F.get(months, month6 - 1), F.lit(" "), F.substring(col, 1, 4))
    label8 = F.concat(F.get(months, F.month(eight) - 1), F.lit(" "), F.substring(col, 1, 4))
    return (F.when(valid6, label6)
            .when(eight.isNotNull(), label8)
            .otherwise(F.lit("")))


def _utc(now: dt.datetime) -> dt.datetime:
    """A time without a zone counts as UTC, whatever zone this process runs in."""
    return now.astimezone(dt.timezone.utc) if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)


def utc_timestamp(now: dt.datetime) -> Column:
    return F.lit(_utc(now))


def utc_timestamp_ntz(now: dt.datetime) -> Column:
    """The UTC wall clock as a timestamp without a zone."""
    return F.lit(_utc(now).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
