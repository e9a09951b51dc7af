"""The instant a report is computed at, and the dashboard's time scopes.

``as_of`` stands for "now" and bounds every scan from above, so reruns give the
same answer. Bounds are computed once on the driver as literal instants; a
comparison of the raw ``time`` column with a literal is what Parquet row-group
statistics and ``local_date`` partition pruning can use.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TZ = "Africa/Johannesburg"
# The instant the bundled fleet snapshot was taken; jobs default to it so that a
# report over that snapshot is reproducible.
SNAPSHOT_AS_OF = "2024-02-10 10:30:00"

SCOPES = ("live", "today", "settled", "month", "fortnight")
LIVE_WINDOW = timedelta(minutes=10)


def instant(as_of: str | datetime) -> datetime:
    """Parse ``as_of`` (UTC text or a datetime; naive means UTC) to an aware UTC datetime."""
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.strip().replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def _zone(tz: str):
    if tz.startswith(("+", "-")):
        sign = 1 if tz[0] == "+" else -1
        hh, _, mm = tz[1:].partition(":")
        return timezone(sign * timedelta(hours=int(hh), minutes=int(mm or 0)))
    return ZoneInfo(tz)


def local_day(as_of: str | datetime, tz: str = DEFAULT_TZ) -> date:
    """The local calendar date of ``as_of``."""
    return instant(as_of).astimezone(_zone(tz)).date()


def local_midnight(as_of: str | datetime, tz: str = DEFAULT_TZ) -> datetime:
    """UTC instant of local midnight starting the local day of ``as_of`` (L0)."""
    local = instant(as_of).astimezone(_zone(tz))
    start = datetime(local.year, local.month, local.day, tzinfo=_zone(tz))
    return start.astimezone(timezone.utc)


def month_start(as_of: str | datetime, tz: str = DEFAULT_TZ) -> datetime:
    """UTC instant of local midnight on the first day of the local month of ``as_of``."""
    local = instant(as_of).astimezone(_zone(tz))
    start = datetime(local.year, local.month, 1, tzinfo=_zone(tz))
    return start.astimezone(timezone.utc)


@dataclass(frozen=True)
class Bounds:
    """A half-open or closed time range on ``time``: ``lo (<|<=) time <= hi``."""

    lo: datetime | None
    lo_inclusive: bool
    hi: datetime

    def predicate(self, col: str | Column = "time") -> Column:
        c = F.col(col) if isinstance(col, str) else col
        cond = c <= F.lit(self.hi)
        if self.lo is not None:
            cond = (c >= F.lit(self.lo) if self.lo_inclusive else c > F.lit(self.lo)) & cond
        return cond

    def dates(self, col: str | Column = "local_date") -> Column:
        """A ``local_date`` range holding every row inside the bounds, whatever zone wrote it.

        A local date is within one day of the UTC date (offsets stay under 24
        hours), so one day of slack on each side keeps every matching row; the
        range only serves to skip whole date partitions.
        """
        c = F.col(col) if isinstance(col, str) else col
        cond = c <= F.lit(self.hi.date() + timedelta(days=1))
        if self.lo is not None:
            cond = (c >= F.lit(self.lo.date() - timedelta(days=1))) & cond
        return cond


def restrict(df: DataFrame, bounds: Bounds, col: str = "time", date_col: str = "local_date") -> DataFrame:
    """Rows of ``df`` inside ``bounds``; a table partitioned by ``date_col`` is also pruned by date."""
    cond = bounds.predicate(col)
    if date_col in df.columns:
        cond = cond & bounds.dates(date_col)
    return df.filter(cond)


def scope_bounds(scope: str, as_of: str | datetime, tz: str = DEFAULT_TZ, days: int = 14) -> Bounds:
    """Bounds of one of the five dashboard scopes ending at ``as_of``.

    live: the last ten minutes, a row exactly ten minutes old excluded.
    today: from local midnight. settled: from 01:00 local, once counters have
    restarted. month: from local midnight on the first of the month.
    fortnight: the rolling ``days`` days, which can touch ``days + 1`` dates.
    """
    hi = instant(as_of)
    if scope == "live":
        return Bounds(hi - LIVE_WINDOW, False, hi)
    if scope == "today":
        return Bounds(local_midnight(hi, tz), True, hi)
    if scope == "settled":
        return Bounds(local_midnight(hi, tz) + timedelta(hours=1), True, hi)
    if scope == "month":
        return Bounds(month_start(hi, tz), True, hi)
    if scope == "fortnight":
        return Bounds(hi - timedelta(days=days), False, hi)
    if scope == "all":
        return Bounds(None, True, hi)
    raise ValueError(f"unknown scope {scope!r}; expected one of {SCOPES}")


def local_date_col(col: str | Column = "time", tz: str = DEFAULT_TZ) -> Column:
    """Local calendar date of an instant column (the session runs in UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.from_utc_timestamp(c, tz))


def local_hour_col(col: str | Column, tz: str = DEFAULT_TZ) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.hour(F.from_utc_timestamp(c, tz))


def minute_col(col: str | Column = "time") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("minute", c)
