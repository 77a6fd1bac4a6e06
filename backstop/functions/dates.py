"""Report-date handling.

Dates stored as text are ISO ``YYYY-MM-DD`` and are compared as text, so the
report date must be a valid ISO date before it reaches a plan.  It is bound as
a literal, which lets Catalyst fold it and push it into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = re.compile(r"\d{4}-\d{2}-\d{2}")
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def resolve_report_date(report_date: str | _dt.date | None = None) -> str:
    """Return ``report_date`` as ISO text; today when it is None.

    Raises ValueError for anything that is not a real calendar date written
    ``YYYY-MM-DD``.
    """
    if report_date is None:
        return _dt.date.today().isoformat()
    if isinstance(report_date, _dt.datetime):
        return report_date.date().isoformat()
    if isinstance(report_date, _dt.date):
        return report_date.isoformat()
    text = str(report_date)
    if not _ISO_DATE.fullmatch(text):
        raise ValueError(f"report date must be an ISO date YYYY-MM-DD, got {text!r}")
    try:
        _dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"report date is not a calendar date: {text!r}") from exc
    return text


def lookback_start(report_date: str, months_back: int = 1) -> _dt.date:
    """First day of the calendar month ``months_back`` months before D's month."""
    d = _dt.date.fromisoformat(resolve_report_date(report_date))
    index = d.year * 12 + (d.month - 1) - months_back
    return _dt.date(index // 12, index % 12 + 1, 1)


def previous_month_end(report_date: str) -> str:
    """Last calendar day of the month before D's month."""
    d = _dt.date.fromisoformat(resolve_report_date(report_date))
    return (d.replace(day=1) - _dt.timedelta(days=1)).isoformat()


def month_ends(first: str, last: str) -> list[str]:
    """Last day of every month whose month-end lies in [first, last]."""
    lo = _dt.date.fromisoformat(resolve_report_date(first))
    hi = _dt.date.fromisoformat(resolve_report_date(last))
    out = []
    y, m = lo.year, lo.month
    while True:
        nxt = _dt.date(y + (m // 12), m % 12 + 1, 1)
        end = nxt - _dt.timedelta(days=1)
        if end > hi:
            break
        if end >= lo:
            out.append(end.isoformat())
        y, m = nxt.year, nxt.month
    return out


def is_iso_date(col: Column | str) -> Column:
    """True when the text is a real calendar date written YYYY-MM-DD; never null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(
        c.rlike(ISO_DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
