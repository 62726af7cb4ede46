"""Month arithmetic and period names, independent of locale and time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    format_string,
    lit,
    month,
    quarter,
    rint,
    trunc,
    year,
)

from keepbook.functions.numbers import ColumnOrName

DAYS_PER_MONTH = 30.44
FINANCIAL_YEAR_FIRST_MONTH = 4


def month_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return an index that increases by one each calendar month."""
    return year(date_col) * 12 + month(date_col)


def days_to_months(days: Column) -> Column:
    """Convert days to average-length months, rounded to one decimal place."""
    return rint(days / DAYS_PER_MONTH * 10) / 10


def quarter_name(date_col: ColumnOrName) -> Column:
    """Return the calendar quarter label, 'Q1' to 'Q4'."""
    return format_string("Q%d", quarter(date_col))


def financial_year(date_col: ColumnOrName) -> Column:
    """Return the April-to-March financial year, labelled by end year: April 2025 is in 'FY26'."""
    end_year = year(date_col) + (month(date_col) >= FINANCIAL_YEAR_FIRST_MONTH).cast(
        "int"
    )
    return format_string("FY%02d", end_year % 100)


def explode_dates(dates: Iterable[date]) -> Column:
    """Return a column that explodes each row into one row per distinct date.

    A single date is returned as a literal, which Spark drops from join keys.
    """
    date_literals = [lit(day) for day in sorted(set(dates))]
    return (
        date_literals[0] if len(date_literals) == 1 else explode(array(*date_literals))
    )


def month_ends(as_of: date, count: int) -> list[date]:
    """Return the latest ``count`` month ends on or before ``as_of``, oldest first."""
    end_dates = []
    cursor = as_of + timedelta(days=1)
    for _ in range(count):
        cursor = cursor.replace(day=1) - timedelta(days=1)
        end_dates.append(cursor)
    return end_dates[::-1]
