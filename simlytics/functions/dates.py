"""Time-zone independent date handling.

Usage records carry instants; their business date is the UTC calendar date.
``to_date`` would follow the session time zone, so the UTC date is derived from
epoch seconds instead.  Range predicates on the raw timestamp column are used
for filtering so that Parquet row-group statistics can skip data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def utc_midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)


def ts_in_dates(ts: Column | str, first: dt.date | None, last: dt.date | None) -> Column:
    """Predicate: the UTC date of ``ts`` lies in [first, last]; open ends allowed.

    Written as a range on the timestamp itself so it is pushed to the scan.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    if first is not None:
        cond = cond & (c >= F.lit(utc_midnight(first)))
    if last is not None:
        cond = cond & (c < F.lit(utc_midnight(last + dt.timedelta(days=1))))
    return cond


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier)
