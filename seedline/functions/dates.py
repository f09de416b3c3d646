"""Parsing and validation of dates in the source data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with optional zero padding. Year 0000 is not a valid calendar year.
MONTH_DAY_YEAR_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"

LAST_SEASON_DAY = 366


def parse_date(date_col: str) -> Column:
    """Parse a month/day/year string, returning null for other formats and invalid dates.

    Casting from ISO format keeps the result independent of the session's time zone and parser policy.
    """
    iso_date = F.regexp_replace(date_col, MONTH_DAY_YEAR_PATTERN, "$3-$1-$2")
    return F.when(
        F.col(date_col).rlike(MONTH_DAY_YEAR_PATTERN), iso_date.try_cast("date")
    )


def infer_year(date_col: str) -> Column:
    """Extract the year from a date string in any format, even an invalid date. Two-digit years map to 1950-2049."""
    four_digit_year = F.regexp_substr(
        date_col, F.lit("(?<![0-9])[0-9]{4}(?![0-9])")
    ).cast("int")
    two_digit_year = F.regexp_substr(date_col, F.lit(r"(?<=/)[0-9]{2}\z")).cast("int")
    return F.coalesce(four_digit_year, 1950 + F.pmod(two_digit_year - 50, F.lit(100)))


def is_season_day(day_num_col: str) -> Column:
    """Return whether a day number is between 0 and ``LAST_SEASON_DAY``, inclusive."""
    return F.col(day_num_col).between(0, LAST_SEASON_DAY)
