"""Month arithmetic. Months are represented by their first day, and differences count month boundaries crossed."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, greatest, lit, sequence, trunc, when

DateLike = Column | str | date
# Start and end month, both inclusive.
MonthRange = tuple[date, date]


def add_months_start(day: date, months: int) -> date:
    """Add `months` to `day` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def add_months_clamped(day: date, months: int) -> date:
    """Add `months` to `day`, clamping to the last day of the resulting month."""
    last_day = add_months_start(day, months + 1) - timedelta(days=1)
    return last_day.replace(day=min(day.day, last_day.day))


def month_diff(start: date, end: date) -> int:
    """Return the number of month boundaries between two dates."""
    return (end.year - start.year) * 12 + end.month - start.month


def months_within(dates: Iterable[date], delta: timedelta) -> set[date]:
    """Return the months that overlap the period of `delta` after any of `dates`, or before if `delta` is negative."""
    ranges = (sorted((day, day + delta)) for day in dates)
    return {
        add_months_start(start, offset)
        for start, end in ranges
        for offset in range(month_diff(start, end) + 1)
    }


def trunc_month(day: Column | str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return trunc(day, "month")


def months_apart(start: DateLike, end: DateLike) -> Column:
    """Count the month boundaries from `start` to `end`; for example, 31 January to 1 February is 1."""
    return _month_number(end) - _month_number(start)


def month_sequence(start: date, end: date | Column) -> Column:
    """Return an array of the months from `start` through `end`, or an empty array if there are none."""
    months = sequence(
        lit(start), greatest(lit(start), lit(end)), expr("INTERVAL 1 MONTH")
    )
    return when(lit(end) >= start, months).otherwise(array())


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal from `dates`."""
    return expr(f"array({', '.join(map(_date_literal, dates))})").cast("array<date>")


def count_dates_before(day: str, dates: Sequence[date]) -> Column:
    """Count the sorted `dates` before the SQL expression `day` by binary search. A null `day` counts all of them."""

    def build_search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if({day} <= {_date_literal(dates[mid])}, {build_search(low, mid)}, {build_search(mid + 1, high)})"

    return expr(build_search(0, len(dates)))


def start_of_day(day: date) -> Column:
    """Return midnight on `day` as a `timestamp_ntz`, so that comparisons can be pushed down to the file scan."""
    return lit(day).cast("timestamp_ntz")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Convert a date or naive datetime to a literal that is independent of the session and system time zones."""
    return lit(value.isoformat()).cast(
        "timestamp_ntz" if isinstance(value, datetime) else "date"
    )


def interval_literal(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal that can be added to a timestamp column."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def _date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def _month_number(day: DateLike) -> Column:
    if isinstance(day, date):
        return lit(day.year * 12 + day.month)
    if isinstance(day, str):
        return expr(f"year(`{day}`) * 12 + month(`{day}`)")
    return F.year(day) * 12 + F.month(day)


def is_in_dates(day: str, dates: Iterable[date]) -> Column:
    """Test whether the column `day` is one of `dates`, using a predicate that can be pushed down to the scan."""
    literals = ", ".join(map(_date_literal, dates))
    return expr(f"`{day}` IN ({literals})") if literals else lit(False)
