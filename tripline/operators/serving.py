"""Reading the daily table as the read endpoint does: ranges, order, pages.

Rows are served ordered by ``date, uuid`` so that pages never overlap and all
pages together give every row once.  Positions come from a per-date count
table: a row's position is the number of rows on earlier dates plus its rank
within its own date.  The running count is a window over one row per distinct
date, which is bounded by the calendar, not by the number of rows; ranking
within a date is partitioned by date.  No step sorts all rows in one task.

Many read requests are answered in one pass.  Because a closed date range is a
contiguous block of the ``date, uuid`` order, each request maps to a span of
positions: ``before(start) + (page - 1) * size + 1`` up to
``min(before(start) + page * size, before(end + 1))``, where ``before(x)`` counts
rows dated before ``x``.  ``before`` is looked up in a dense calendar by an
equi-join, and each request expands to at most ``size`` positions, which are
equi-joined to the numbered rows.  No request is ever joined against every
row of its range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.schemas import MAX_SIZE, SERVED_COLUMNS, STORED_SCHEMA
from tripline.sources.trips import conform_schema
from tripline.workspace import shared_root

_TIEBREAK = ["uuid", "passengers", "distance", "max_trip_distance"]


def filter_date_range(daily: DataFrame, start: str, end: str, col: str = "date") -> DataFrame:
    """Rows with ``start <= date <= end``; a reversed range keeps nothing."""
    return daily.where(F.col(col).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def conform_served(daily: DataFrame) -> DataFrame:
    """Rows in served column order and types, values unchanged."""
    types = {f.name: f.dataType for f in STORED_SCHEMA.fields}
    return conform_schema(daily, T.StructType([T.StructField(c, types[c]) for c in SERVED_COLUMNS]))


def date_counts(daily: DataFrame) -> DataFrame:
    """Per distinct date: its row count and the number of rows on earlier dates.

    Rows are first counted per date (a distributed aggregate); the running sum
    is then one window over those counts, which runs in a single task but sees
    at most one row per calendar day, whatever the table's size.
    """
    by_date = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily.groupBy("date")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(by_date), F.lit(0)).cast("bigint"))
    )


def number_rows(daily: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Add the 1-based ``position`` of each row in ``date, uuid`` order.

    With ``first`` and ``last`` only dates that hold some of these positions are read
    further and ranked.
    """
    counts = date_counts(daily)
    if first is not None and last is not None:
        counts = counts.where((F.col("before") < last) & (F.col("before") + F.col("n") >= first))
    within = Window.partitionBy("date").orderBy(*[c for c in _TIEBREAK if c in daily.columns])
    ranked = daily.join(counts.select("date", "before"), "date").withColumn("_rank", F.row_number().over(within))
    return ranked.select(*daily.columns, (F.col("before") + F.col("_rank")).cast("bigint").alias("position"))


def page_count(total: Column, size: Column) -> Column:
    """Number of pages of ``size`` rows for ``total`` rows; 0 when there are none."""
    return F.when(total > 0, F.ceil(total / size)).otherwise(F.lit(0))


def paginate(daily: DataFrame, page: int = 1, size: int = 50) -> DataFrame:
    """One page of the table in ``date, uuid`` order, with each row's position.

    Pages start at 1; a page past the end is empty.
    """
    if page < 1 or not 1 <= size <= MAX_SIZE:
        raise ValueError("page must be at least 1 and size 1 to 100")
    first = (page - 1) * size + 1
    last = first + size - 1
    return number_rows(daily, first, last).where(F.col("position").between(first, last))


def page_totals(daily: DataFrame, page: int = 1, size: int = 50) -> DataFrame:
    """The page envelope: matching rows, page, size and page count (one row)."""
    total = F.count(F.lit(1))
    return daily.agg(
        total.alias("total"),
        F.lit(page).cast("int").alias("page"),
        F.lit(size).cast("int").alias("size"),
        page_count(total, F.lit(size)).cast("int").alias("pages"),
    )


def all_pages(daily: DataFrame, size: int = 50) -> DataFrame:
    """Number every row with its page and its place on the page, in one pass."""
    numbered = number_rows(daily)
    page = F.ceil(F.col("position") / F.lit(size))
    return numbered.select(
        page.cast("int").alias("page"),
        (F.col("position") - F.lit(size) * (page - 1)).cast("int").alias("item"),
        *SERVED_COLUMNS,
    )


def _rows_before(daily: DataFrame) -> tuple[DataFrame, Column, Column]:
    """A dense calendar of ``before(day)`` plus the first date and the row total.

    The calendar covers every day from the first to the last stored date; days
    before it have no earlier rows, days after it have all of them.
    """
    order = Window.orderBy("date")
    counts = date_counts(daily).withColumn("prev_date", F.lag("date").over(order))
    calendar = counts.select(
        F.explode(
            F.sequence(F.coalesce(F.date_add("prev_date", 1), F.col("date")), F.col("date"))
        ).alias("day"),
        F.col("before"),
    )
    first_date = daily.select(F.min("date")).scalar()
    total = daily.select(F.count(F.lit(1))).scalar()
    return calendar, first_date, total


def _lookup_before(requests: DataFrame, calendar: DataFrame, first_date: Column, total: Column,
                   day: Column, out: str) -> DataFrame:
    probe = requests.withColumn("_day", day)
    hit = calendar.select(F.col("day").alias("_day"), F.col("before").alias("_hit"))
    value = F.coalesce(
        F.col("_hit"),
        F.when(F.col("_day") < first_date, F.lit(0)).otherwise(total),
        F.lit(0),
    )
    return probe.join(hit, "_day", "left").withColumn(out, value.cast("bigint")).drop("_day", "_hit")


@dataclass
class PageIndex:
    """The daily table prepared for page lookups: numbered rows and the ``before`` calendar."""

    rows: DataFrame
    calendar: DataFrame
    first_date: Column
    total: Column


def page_index(daily: DataFrame, materialize: bool = False) -> PageIndex:
    """Number the table and build its calendar once, for many batches of requests.

    With ``materialize`` both are checkpointed to the shared checkpoint folder
    and the first date and row count become literals, so a stream of request
    batches against an unchanging table reuses them instead of recomputing.
    """
    rows = number_rows(daily)
    calendar, first_date, total = _rows_before(daily)
    if materialize:
        shared_root(daily.sparkSession)
        rows, calendar = rows.checkpoint(eager=True), calendar.checkpoint(eager=True)
        stats = daily.agg(F.min("date").alias("first"), F.count(F.lit(1)).alias("n")).first()
        first_date, total = F.lit(stats["first"]).cast("date"), F.lit(stats["n"]).cast("bigint")
    return PageIndex(rows, calendar, first_date, total)


def request_spans(requests: DataFrame, daily: DataFrame, index: PageIndex | None = None) -> DataFrame:
    """For each request (``start_date, end_date, page, size``): rows in range and its page span.

    Adds ``total`` (rows with ``start <= date <= end``), ``first_pos`` and
    ``last_pos`` (the page's positions in the whole-table order; empty when
    ``first_pos > last_pos``).
    """
    index = index or page_index(daily)
    calendar, first_date, total = index.calendar, index.first_date, index.total
    spans = _lookup_before(requests, calendar, first_date, total, F.col("start_date"), "_b_start")
    spans = _lookup_before(spans, calendar, first_date, total, F.date_add("end_date", 1), "_b_end")
    # Every page after the last is empty, so the first of them stands for all and no offset overflows.
    in_range = F.greatest(F.col("_b_end") - F.col("_b_start"), F.lit(0))
    page = F.least(F.col("page"), F.floor(in_range / F.col("size")) + 2)
    offset = F.col("_b_start") + (page - 1) * F.col("size")
    return spans.select(
        *requests.columns,
        F.greatest(F.col("_b_end") - F.col("_b_start"), F.lit(0)).cast("bigint").alias("total"),
        (offset + 1).alias("first_pos"),
        F.least(offset + F.col("size"), F.col("_b_end")).alias("last_pos"),
    )


def serve_requests(requests: DataFrame, daily: DataFrame, key: str = "request_id",
                   index: PageIndex | None = None) -> DataFrame:
    """The rows of every request's page, with their 1-based ``item`` on the page."""
    index = index or page_index(daily)
    spans = request_spans(requests.select(key, "start_date", "end_date", "page", "size"), daily, index)
    wanted = spans.where(F.col("first_pos") <= F.col("last_pos")).select(
        key,
        F.col("first_pos"),
        F.explode(F.sequence("first_pos", "last_pos")).alias("position"),
    )
    return wanted.join(index.rows, "position").select(
        key,
        (F.col("position") - F.col("first_pos") + 1).cast("int").alias("item"),
        *SERVED_COLUMNS,
    )


def serve_totals(requests: DataFrame, daily: DataFrame, key: str = "request_id",
                 index: PageIndex | None = None) -> DataFrame:
    """The page envelope of every request: total rows in range, page, size, pages."""
    spans = request_spans(requests.select(key, "start_date", "end_date", "page", "size"), daily, index)
    return spans.select(
        key,
        "total",
        F.col("page").cast("bigint").alias("page"),
        F.col("size").cast("bigint").alias("size"),
        page_count(F.col("total"), F.col("size")).cast("bigint").alias("pages"),
    )


def response_bodies(requests: DataFrame, daily: DataFrame, key: str = "request_id",
                    index: PageIndex | None = None) -> DataFrame:
    """The whole page of every request as one JSON object: ``items``, ``total``, ``page``, ``size``, ``pages``.

    ``items`` lists the page's rows in order, null values included; a page without rows
    has an empty list.  At most ``size`` rows meet in one object.
    """
    index = index or page_index(daily)
    items = serve_requests(requests, daily, key, index).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("item", F.struct(*SERVED_COLUMNS).alias("row")))).alias("rows")
    )
    page = serve_totals(requests, daily, key, index).join(items, key, "left").withColumn(
        "items", F.coalesce(F.transform("rows", lambda r: r["row"]), F.array())
    )
    body = F.to_json(F.struct("items", "total", "page", "size", "pages"), {"ignoreNullFields": "false"})
    return page.select(key, body.alias("body"))
