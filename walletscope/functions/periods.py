"""Month arithmetic on ``YYYY-MM`` text periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Months that a calendar has; extracts may carry others, such as a thirteenth.
CALENDAR_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def month_index(period: Column) -> Column:
    """Whole months since year 0: ``12 * year + month - 1``."""
    return (F.substring(period, 1, 4).try_cast("int") * 12
            + F.substring(period, 6, 2).try_cast("int") - 1)


def month_text(index: Column) -> Column:
    """The ``YYYY-MM`` text of a month index."""
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def months_between(period: Column, end: str | Column) -> Column:
    """Whole months from ``period`` to ``end`` (positive when ``end`` is later)."""
    end_col = F.lit(end) if isinstance(end, str) else end
    return (month_index(end_col) - month_index(period)).cast("int")


def window_length(start: str, end: str) -> int:
    """Inclusive number of months in [start, end]."""
    sy, sm = int(start[:4]), int(start[5:7])
    ey, em = int(end[:4]), int(end[5:7])
    return (ey * 12 + em) - (sy * 12 + sm) + 1


def month_index_sql(expr: str) -> str:
    return f"(CAST(substr({expr}, 1, 4) AS INTEGER) * 12 + CAST(substr({expr}, 6, 2) AS INTEGER) - 1)"


def shift_month(period: str, by: int) -> str:
    """The month ``by`` months after ``period``."""
    year, month = divmod(int(period[:4]) * 12 + int(period[5:7]) - 1 + by, 12)
    return f"{year:04d}-{month + 1:02d}"


def months_until(end: str, count: int) -> list[str]:
    """The ``count`` months that end with ``end``, in order."""
    return [shift_month(end, i - count + 1) for i in range(count)]
