"""Date expressions: pickup dates, strict ISO parsing, month ends and range names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline.schemas import TRIP_FILE_PREFIX, TRIP_FILE_SUFFIX

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pickup_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp.

    For ``TIMESTAMP_NTZ`` input this is the wall-clock date, whatever the
    session time zone; zoned timestamps follow the session zone.
    """
    return F.to_date(_col(ts))


def parse_iso_date(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` strictly, or give NULL.

    The text must be exactly ten characters of ASCII digits and dashes and name
    a real calendar date from year 1 on: no blanks, other separators, wide
    digits, time parts or impossible days such as 2024-02-30.
    """
    t = _col(text)
    parsed = F.try_to_date(t, "yyyy-MM-dd")
    ok = (
        (F.length(t) == 10)
        & t.rlike(_ISO_DATE)
        & parsed.isNotNull()
        & (F.date_format(parsed, "yyyy-MM-dd") == t)
        & (F.year(parsed) >= 1)
    )
    return F.when(ok, parsed)


def month_ends_between(start: Column | str, end: Column | str) -> Column:
    """Array of the first days of the months whose last day lies in [start, end].

    A reversed range, or one that contains no month end, gives an empty array.
    """
    s, e = _col(start), _col(end)
    months = F.sequence(F.trunc(s, "MM"), F.trunc(e, "MM"), F.expr("INTERVAL 1 MONTH"))
    kept = F.filter(months, lambda m: (F.last_day(m) >= s) & (F.last_day(m) <= e))
    return F.when(s <= e, kept).otherwise(F.array().cast("array<date>"))


def month_label(month: Column | str) -> Column:
    """``YYYY-MM`` of a date."""
    return F.date_format(_col(month), "yyyy-MM")


def trip_file_name(month_text: Column | str) -> Column:
    """``yellow_tripdata_YYYY-MM.parquet`` for a ``YYYY-MM`` label."""
    return F.concat(F.lit(TRIP_FILE_PREFIX), _col(month_text), F.lit(TRIP_FILE_SUFFIX))


def file_month(file_name: Column | str) -> Column:
    """``YYYY-MM`` taken from a monthly trip file name, NULL when it has none."""
    label = F.regexp_extract(_col(file_name), r"([0-9]{4}-[0-9]{2})\.parquet$", 1)
    return F.when(label != "", label)


def base_name(path: Column | str) -> Column:
    """Last path segment of a URL or path."""
    return F.substring_index(_col(path), "/", -1)


def range_name(start: Column | str, end: Column | str) -> Column:
    """Published name of a range: ``analytics-<start YYYYMM>-<end YYYYMM>.parquet``."""
    return F.concat(
        F.lit("analytics-"),
        F.date_format(_col(start), "yyyyMM"),
        F.lit("-"),
        F.date_format(_col(end), "yyyyMM"),
        F.lit(".parquet"),
    )


def range_file_name(start: str, end: str) -> str:
    """Published name of a range given as ``YYYY-MM-DD`` strings."""
    return f"analytics-{start[:4]}{start[5:7]}-{end[:4]}{end[5:7]}.parquet"
