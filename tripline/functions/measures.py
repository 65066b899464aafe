"""Exact sums and half-up rounding for the daily measures.

Measures are summed exactly, not as doubles.  An exact sum does not depend on
the order rows are added in, so totals are the same however trips are split
into files, partitions or stream batches, and partial sums (per file, per
batch, per run) combine into exactly the totals of one pass.  Each double
enters the sum as its shortest decimal form, so 1.005 is 1.005 and rounds half
up to 1.01.

Summing every value as a wide decimal is several times slower than summing
doubles (a wide decimal aggregation buffer is rewritten on every row), so
every part of the sum is a long.  A double that is the nearest double to
``k / 10**6`` for an integer ``k`` (every measure with at most six decimals
below a billion) is counted as the long ``k``: an exact integer sum that runs
close to double speed.  Any other value, which in practice hardly occurs, is
converted once to a decimal with ten places and counted as its whole part and
its fraction in units of ``10**-10``, if that decimal is the value.  The three
long sums are turned into one decimal only once per group, with result types
small enough that Spark never rounds them.  What is left (NaN, infinities, huge
values, further decimals) is summed as doubles and added at the end, so no value
is dropped or refused.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer units per whole value on the fast path (millionths).
UNITS = 10**6
# Decimal form of values off the fast path, and of a finished total.
EXACT = "decimal(30,10)"
TOTAL = "decimal(34,10)"
# Largest magnitude kept on the fast path; above it millionths are not exact doubles.
FAST_LIMIT = 1e9
# Largest magnitude summed as a whole part and fraction; millions of such values fit a long.
SLOW_LIMIT = 1e12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_parts(c: Column | str) -> tuple[Column, Column, Column, Column]:
    """``(units, whole, frac, rest)``: a value's parts, each of which is summed on its own.

    For a non-NULL value either ``units`` (whole millionths) is set, or ``whole``
    (truncated toward zero) and ``frac`` (in units of ``10**-10``) are, or
    ``rest``, the value itself, where none of these hold it exactly.
    """
    x = _col(c).cast("double")
    scaled = F.rint(x * F.lit(float(UNITS)))
    fast = (F.abs(x) < F.lit(FAST_LIMIT)) & (scaled / F.lit(float(UNITS)) == x)
    value = F.when(~fast & (F.abs(x) < F.lit(SLOW_LIMIT)), x).cast(EXACT)
    slow = value.cast("double") == x
    whole = value.cast("long")
    frac = ((value - whole.cast("decimal(20,0)")) * F.lit(Decimal(10**10))).cast("long")
    return F.when(fast, scaled.cast("long")), F.when(slow, whole), F.when(slow, frac), F.when(~fast & ~F.coalesce(slow, F.lit(False)), x)


def exact_total(units_sum: Column, whole_sum: Column, frac_sum: Column) -> Column:
    """The exact sum as ``decimal(34,10)`` from summed parts; NULL when all are NULL."""
    zero = F.lit(Decimal(0))
    units = F.coalesce(units_sum.cast("decimal(20,0)") * F.lit(Decimal("0.000001")), zero)
    whole = F.coalesce(whole_sum.cast("decimal(20,0)"), zero)
    frac = F.coalesce(frac_sum.cast("decimal(20,0)") * F.lit(Decimal("0.0000000001")), zero)
    total = (units + whole + frac).cast(TOTAL)
    missing = units_sum.isNull() & whole_sum.isNull() & frac_sum.isNull()
    return F.when(missing, F.lit(None).cast(TOTAL)).otherwise(total)


def whole_total(total: Column, rest: Column) -> Column:
    """The exact sum and the sum of the other values together, as a double."""
    return F.when(rest.isNull(), total.cast("double")).otherwise(F.coalesce(total.cast("double"), F.lit(0.0)) + rest)


def passengers_from_sum(total: Column, rest: Column) -> Column:
    """Passenger total: rounded half up to one decimal, then truncated to int.

    A sum of 2.94 gives 2 and 2.96 gives 3; an int overflow raises, and a NaN
    gives NULL, as an int can't show it.
    """
    other = F.round(F.nullif(whole_total(total, rest), F.lit(float("nan"))), 1)
    return F.when(rest.isNull(), F.round(total, 1).cast("int")).otherwise(other.cast("int"))


def distance_from_sum(total: Column, rest: Column) -> Column:
    """Distance total rounded half up to two decimals, as a double."""
    return F.when(rest.isNull(), F.round(total, 2).cast("double")).otherwise(F.round(whole_total(total, rest), 2))


def distance_from_max(longest: Column) -> Column:
    """Longest trip rounded half up to two decimals of its shortest form."""
    return F.round(longest.cast("double"), 2)
