"""Reporting periods and business time zone conversions.

Orders use Moscow wall-clock time and receipts use instants. The conversions here are independent
of the Spark session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_ZONE = "Europe/Moscow"
ORDER_LOAD_TIME = time(2)
OPEN_END_DATE = date(9999, 12, 31)
ONE_DAY = timedelta(days=1)
ONE_WEEK = timedelta(weeks=1)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month that is `month_offset` months from the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def end_of_day(day: date) -> datetime:
    """Return the last second of a day. Order timestamps have no fractional seconds."""
    return datetime.combine(day, time(23, 59, 59))


def order_load_on(day: date) -> datetime:
    """Return the scheduled time of the nightly order load on `day`."""
    return datetime.combine(day, ORDER_LOAD_TIME)


def last_order_load(timestamp: datetime) -> datetime:
    """Return the time of the latest nightly order load at or before a business timestamp."""
    return order_load_on(
        timestamp.date() - ONE_DAY * (timestamp.time() < ORDER_LOAD_TIME)
    )


@dataclass(frozen=True)
class Period:
    """A date range, inclusive at both ends."""

    first: date
    last: date

    @classmethod
    def full_months(cls, as_of: date, num_months: int) -> Period:
        """Return the last `num_months` calendar months completed by the end of `as_of`."""
        current_month = month_start(as_of + ONE_DAY)
        return cls(month_start(current_month, -num_months), current_month - ONE_DAY)

    @classmethod
    def full_quarter(cls, as_of: date) -> Period:
        """Return the last calendar quarter completed by the end of `as_of`."""
        next_day = as_of + ONE_DAY
        return cls.full_months(
            month_start(next_day, -((next_day.month - 1) % 3)) - ONE_DAY, 3
        )

    @classmethod
    def full_year(cls, as_of: date) -> Period:
        """Return the last calendar year completed by the end of `as_of`."""
        return cls.full_months(date((as_of + ONE_DAY).year - 1, 12, 31), 12)

    def contains(self, date_expr: str) -> Column:
        """Return a predicate that is true where the date expression falls within the period."""
        return F.expr(f"{date_expr} BETWEEN DATE '{self.first}' AND DATE '{self.last}'")

    def days(self) -> Column:
        """Return an array of all dates in the period."""
        return F.expr(f"sequence(DATE '{self.first}', DATE '{self.last}')")

    def months(self) -> Column:
        """Return an array with the first day of each month in the period."""
        first_month = month_start(self.first)
        last_month = month_start(self.last)
        return F.expr(
            f"sequence(DATE '{first_month}', DATE '{last_month}', INTERVAL 1 MONTH)"
        )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a business timestamp as a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp}'")


def _to_business_zone_sql(instant: str) -> str:
    return f"from_utc_timestamp({instant}, '{BUSINESS_ZONE}')"


def local_time(instant: str) -> Column:
    """Convert an instant to wall-clock time in the business time zone.

    The result is computed from the epoch, because a cast would apply the session time zone.
    """
    microseconds = f"unix_micros({_to_business_zone_sql(instant)})"
    return F.expr(
        f"timestampadd(MICROSECOND, {microseconds}, TIMESTAMP_NTZ '1970-01-01')"
    )


def local_date(instant: str) -> Column:
    """Return the business date of an instant. The next day starts at 21:00 UTC."""
    return utc_date(_to_business_zone_sql(instant))


def utc_date(instant: str) -> Column:
    """Return the UTC date of an instant."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({instant}) / 86400)))")


def month_of(date_expr: str) -> Column:
    """Truncate a date expression to the first day of its month, aliased as `month`."""
    return F.expr(f"trunc({date_expr}, 'MONTH') AS month")


def next_order_load(local_ts: str) -> Column:
    """Return the time of the first nightly order load at or after a business timestamp."""
    offset = f"INTERVAL '{ORDER_LOAD_TIME}' HOUR TO SECOND"
    previous_load_day = f"CAST({local_ts} - {offset} - INTERVAL 1 MICROSECOND AS DATE)"
    return F.expr(f"CAST(date_add({previous_load_day}, 1) AS TIMESTAMP_NTZ) + {offset}")
