"""The reporting date and the windows derived from it.

Every report is computed "as of" one business date. The value is frozen and passed to
each operator, so no job ever reads the wall clock.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2026, 6, 30)


def _shift_years(day: dt.date, years: int) -> dt.date:
    year = day.year + years
    last = calendar.monthrange(year, day.month)[1]
    return dt.date(year, day.month, min(day.day, last))


@dataclass(frozen=True)
class AsOf:
    """A reporting date and its derived windows.

    ``cutoff`` is the last second of the day, ``history_start`` opens a three-year look-back
    that ends on the date, ``forecast_end`` closes a one-year look-ahead.
    """

    as_of: dt.date = DEFAULT_AS_OF

    @staticmethod
    def of(value: "AsOf | dt.date | str | None") -> "AsOf":
        if value is None:
            return AsOf()
        if isinstance(value, AsOf):
            return value
        if isinstance(value, str):
            return AsOf(dt.date.fromisoformat(value))
        return AsOf(value)

    @property
    def cutoff(self) -> dt.datetime:
        return dt.datetime.combine(self.as_of, dt.time(23, 59, 59))

    @property
    def history_start(self) -> dt.date:
        return _shift_years(self.as_of, -3) + dt.timedelta(days=1)

    @property
    def forecast_end(self) -> dt.date:
        return _shift_years(self.as_of, 1)

    @property
    def as_of_month(self) -> dt.date:
        return self.as_of.replace(day=1)

    # Column literals -------------------------------------------------------------------
    @property
    def as_of_col(self) -> Column:
        return F.lit(self.as_of)

    @property
    def cutoff_col(self) -> Column:
        return ts_literal(self.cutoff)

    @property
    def history_start_col(self) -> Column:
        return F.lit(self.history_start)

    @property
    def forecast_end_col(self) -> Column:
        return F.lit(self.forecast_end)

    @property
    def as_of_month_col(self) -> Column:
        return F.lit(self.as_of_month)


def ts_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal (independent of the session time zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


_EPOCH = dt.datetime(1970, 1, 1)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp (fractions dropped).

    Differences of these values count second boundaries crossed, which is how elapsed
    service times are measured.
    """
    return F.timestamp_diff("SECOND", ts_literal(_EPOCH), ts)


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def end_of_day(day: Column) -> Column:
    """``day`` at 23:59:59 as a zone-less timestamp."""
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(23), F.lit(59), F.lit(59)
    )


def active_on(from_col: str, to_col: str, day: Column) -> Column:
    """Inclusive validity interval test; a NULL end means open-ended."""
    return (F.col(from_col) <= day) & (F.col(to_col).isNull() | (day <= F.col(to_col)))
