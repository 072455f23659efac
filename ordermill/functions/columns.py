"""Column expressions shared by the operators.

Money columns are stored as doubles holding whole cents.  Adding doubles in
whatever order the shuffle delivers them gives results that change in the
last bits from run to run, so every money total here is an exact decimal sum
turned into a double once at the end; means divide that exact sum by the
count.  Both steps are plain Spark expressions and stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to add whole-cent amounts exactly.  Eighteen digits keep
# the per-row value in Spark's compact (long-backed) decimal form.
CENTS = "decimal(18,2)"

# Decimal type that keeps fractions of a cent.
FINE = "decimal(38,10)"

MICROS_PER_DAY = 86_400_000_000

# The grouping key of the per-group order reports.
REPORT_KEY = ("country", "item_type", "order_year")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_year(c: str | Column = "order_date") -> Column:
    """Calendar year of a timestamp, as INT."""
    return F.year(col(c)).cast("int")


def month_start(c: str | Column = "order_date") -> Column:
    """First day of the calendar month of a timestamp, as DATE."""
    return F.trunc(F.to_date(col(c)), "month")


def cents(c: str | Column) -> Column:
    """A whole-cent double as an exact decimal."""
    return col(c).cast(CENTS)


def exact_sum(c: str | Column) -> Column:
    """Exact sum of whole-cent doubles, returned as a double (null if none)."""
    return F.sum(cents(c)).cast("double")


def exact_sum_decimal(c: str | Column) -> Column:
    """Exact sum of whole-cent doubles, kept as a decimal for later ranking."""
    return F.sum(cents(c))


def total_parts(c: str | Column) -> tuple[Column, Column]:
    """Two sums of doubles that can be added up later: see :func:`total_of`.

    Values are added as decimals with ten places, so the order of rows doesn't
    matter.  The few too large for that are added as doubles.
    """
    exact = col(c).try_cast(FINE)
    return F.sum(exact), F.sum(F.when(exact.isNull(), col(c)))


def total_of(exact: Column, rest: Column) -> Column:
    """The total that :func:`total_parts` are the parts of; 0 if there was no value."""
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0))


def exact_total(c: str | Column) -> Column:
    """Sum of doubles that doesn't depend on the order of rows."""
    return total_of(*total_parts(c))


def exact_mean(c: str | Column) -> Column:
    """Mean of doubles: their exact sum divided by the non-null count."""
    return F.try_divide(exact_total(c), F.count(col(c)).cast("double"))


def epoch_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ wall-clock value.

    Built from the value's own date and clock fields, so no session time
    zone is involved (a wall-clock time inside a daylight-saving gap of the
    session zone is not shifted).
    """
    c = col(c)
    return (F.unix_date(F.to_date(c)).cast("bigint") * F.lit(MICROS_PER_DAY)
            + (F.hour(c) * 3600 + F.minute(c) * 60).cast("bigint") * F.lit(1_000_000)
            + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint"))


def ntz_from_epoch_micros(micros: Column) -> Column:
    """The TIMESTAMP_NTZ wall-clock value ``micros`` after 1970-01-01 00:00:00."""
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    day = F.date_from_unix_date(days)
    rest = micros - days.cast("bigint") * F.lit(MICROS_PER_DAY)
    hour = F.floor(rest / F.lit(3_600_000_000)).cast("int")
    minute = F.floor((rest % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    second = ((rest % F.lit(60_000_000)).cast("decimal(20,0)") / F.lit(1_000_000)) \
        .cast("decimal(16,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute,
                                second)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative if end is earlier),
    for TIMESTAMP_NTZ values as written."""
    return epoch_micros(end) - epoch_micros(start)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def floor_days(micros: Column) -> Column:
    """Whole days in a microsecond span, rounded down."""
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def year_range(c: str | Column, year: int) -> Column:
    """``c`` falls in calendar ``year``, as a range that reaches the scan."""
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (col(c) >= start) & (col(c) < end)


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double, null when whole is 0 or null."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def ntz_to_instant(c: str | Column) -> Column:
    """A TIMESTAMP_NTZ wall-clock value as the TIMESTAMP instant with that
    wall clock in UTC, whatever the session time zone (event-time watermarks
    and windows need TIMESTAMP)."""
    return F.timestamp_micros(epoch_micros(c))


def instant_to_ntz(c: str | Column) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    return ntz_from_epoch_micros(F.unix_micros(col(c)))
