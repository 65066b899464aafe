"""Row ids for the daily table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UUID_V4_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"


def random_row_id() -> Column:
    """A random version-4 UUID per row.

    The value is drawn when the row is computed, so every copy that must carry
    the same ids has to be made from one materialised result.
    """
    return F.expr("uuid()")


def keyed_row_id(day: Column | str) -> Column:
    """A repeatable id: the MD5 of the date written ``YYYY-MM-DD``, grouped 8-4-4-4-12."""
    d = F.col(day) if isinstance(day, str) else day
    h = F.md5(F.date_format(d, "yyyy-MM-dd"))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def is_uuid_v4(c: Column | str) -> Column:
    """True for a 36-character lowercase version-4 UUID."""
    return (F.col(c) if isinstance(c, str) else c).rlike(UUID_V4_PATTERN)


def add_row_id(df: DataFrame, key: str | None = None, out: str = "uuid") -> DataFrame:
    """Add a row id: random version-4 by default, or repeatable from the date column ``key``."""
    return df.withColumn(out, random_row_id() if key is None else keyed_row_id(key))
