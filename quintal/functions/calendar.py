"""Calendar and crop-season expressions over date columns."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    element_at,
    explode,
    lit,
    quarter,
    sequence,
    trunc,
    unix_date,
    when,
    year,
)

from quintal.rules import ROLLING_DAYS, SEASON_MONTHS

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_SEASON_BY_MONTH = {
    month: name for name, months in SEASON_MONTHS.items() for month in months
}


def month_name(month_number: Column) -> Column:
    """Return the full English name for a month number (1 to 12)."""
    return element_at(lit(list(MONTH_NAMES)), month_number)


def season(day: Column | str) -> Column:
    """Return the crop season for a date."""
    return element_at(
        lit([_SEASON_BY_MONTH[month] for month in range(1, 13)]), F.month(day)
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first of the month, a cheaper grouping key than the month label."""
    return trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential month index in which consecutive months differ by one."""
    return year(day) * 12 + F.month(day)


def month_key(day: Column | str) -> Column:
    """Return the month as an integer key, such as 202403."""
    return year(day) * 100 + F.month(day)


def year_month(day: Column | str) -> Column:
    """Format a date as a month label, such as ``2024-03``."""
    return date_format(day, "yyyy-MM")


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """Return the calendar columns shared by quotes and the date dimension."""
    return {
        "year": year(day),
        "month_number": F.month(day),
        "month": month_name(F.month(day)),
        "year_month": year_month(day),
        "quarter": concat(lit("Q"), quarter(day).cast("string")),
        "season": season(day),
    }


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive; no rows if ``start > end``."""
    return explode(when(start <= end, sequence(start, end)))


def trailing_30d_window(*keys: Column | str, day: str = "arrival_date") -> WindowSpec:
    """Return a window over a row's date and the 29 preceding days. Expects one row per day."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date(day))
        .rangeBetween(1 - ROLLING_DAYS, 0)
    )
