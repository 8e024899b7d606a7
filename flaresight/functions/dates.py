"""Date expressions that do not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_YEAR = 1900
MAX_DATE = date(9999, 12, 31)
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Excel date systems, keyed by datemode: (epoch, minimum valid serial number).
# The 1900 system includes a nonexistent 29 February 1900, so earlier serials are ambiguous.
DATE_SYSTEMS = {0: (date(1899, 12, 30), 61), 1: (date(1904, 1, 1), 1)}

# Maximum number of days in each month, starting with January.
MAX_DAYS_PER_MONTH = (31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def date_literal(day: date) -> Column:
    """Return a date literal. Passing the date to ``lit`` would apply the system time zone."""
    return F.lit(day.isoformat()).cast("date")


def serial_to_date(serial: Column, datemode: Column) -> Column:
    """Convert an Excel serial number to a date, after rounding it to the nearest second."""
    days = serial + 0.5 / SECONDS_PER_DAY
    return F.coalesce(
        *(
            F.when(
                (datemode == mode)
                & (days >= min_serial)
                & (days < (MAX_DATE - epoch).days + 1),
                F.date_add(date_literal(epoch), days.try_cast("int")),
            )
            for mode, (epoch, min_serial) in DATE_SYSTEMS.items()
        )
    )


def extract_day_and_month(calendar_date: Column) -> dict[str, Column]:
    """Return the ``month`` and ``day`` columns of a date, for use with ``withColumns``."""
    return {"month": F.month(calendar_date), "day": F.dayofmonth(calendar_date)}


def real_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null if invalid or outside the years 1900 to 9999."""
    in_range = (
        year.between(MIN_YEAR, MAX_DATE.year)
        & month.between(1, 12)
        & day.between(1, 31)
    )
    candidate = F.when(
        in_range, F.date_add(F.make_date(year, month, F.lit(1)), day - 1)
    )
    return F.when(F.month(candidate) == month, candidate)


def max_days_in_month(month: Column) -> Column:
    """Return the number of days in the month, assuming a leap year."""
    return F.try_element_at(F.lit(list(MAX_DAYS_PER_MONTH)), month)


def utc_year_start(year: int) -> Column:
    """Return the timestamp of the start of the year in UTC."""
    return F.lit(f"{year:04d}-01-01T00:00:00Z").cast("timestamp")


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
