"""Column expressions for the messy text fields of order feeds.

Every helper returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "no value" that order feeds send for text fields.
LIST_MISSING = ("", "null")
# Delivery measurements only treat the literal word as missing; an empty
# string is a value that cannot be read.
MEASURE_MISSING = ("null",)

# Separator of topping-id lists such as '4, 11'.
LIST_SEPARATOR = ", "

# Layout of pickup times sent by couriers, as a regular expression.
PICKUP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Characters removed from distance and duration before reading the number:
# ASCII letters and white space, so units are dropped, never converted.
UNIT_CHARACTERS = r"[A-Za-z\s]"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_in(c: str | Column, tokens: Iterable[str]) -> Column:
    """NULL when the value is one of ``tokens`` (exact, case-sensitive)."""
    c = col(c)
    return F.when(~c.isin(list(tokens)), c)


def is_present(c: str | Column, tokens: Iterable[str] = LIST_MISSING) -> Column:
    """TRUE when the value is neither NULL nor one of the missing spellings."""
    c = col(c)
    return c.isNotNull() & ~c.isin(list(tokens))


def is_delivered(cancellation: str | Column = "cancellation") -> Column:
    """An order is delivered when its cancellation text is missing."""
    return ~is_present(cancellation, LIST_MISSING)


def parse_measure(c: str | Column, scale: str = "decimal(12,3)") -> Column:
    """Read '12.3 km' or '25mins' as a decimal; NULL when unreadable."""
    stripped = F.regexp_replace(null_if_in(c, MEASURE_MISSING), UNIT_CHARACTERS, "")
    return stripped.try_cast(scale)


def measure_unreadable(c: str | Column, scale: str = "decimal(12,3)") -> Column:
    """TRUE when a present measurement cannot be read as a number."""
    present = null_if_in(c, MEASURE_MISSING)
    return present.isNotNull() & parse_measure(c, scale).isNull()


def parse_pickup(c: str | Column) -> Column:
    """Read 'YYYY-MM-DD HH:MM:SS' as TIMESTAMP_NTZ; NULL when unreadable."""
    present = null_if_in(c, MEASURE_MISSING)
    return F.when(present.rlike(PICKUP_PATTERN), present.try_cast("timestamp_ntz"))


def pickup_unreadable(c: str | Column) -> Column:
    present = null_if_in(c, MEASURE_MISSING)
    return present.isNotNull() & parse_pickup(c).isNull()


def split_list(c: str | Column, tokens: Iterable[str] = LIST_MISSING) -> Column:
    """Split a topping list into its text elements; missing lists give []."""
    c = col(c)
    return F.when(is_present(c, tokens), F.split(c, LIST_SEPARATOR)).otherwise(
        F.array().cast("array<string>")
    )


def id_list(c: str | Column) -> Column:
    """Split a topping list into integer ids; unreadable elements become NULL."""
    return F.transform(split_list(c), lambda x: x.try_cast("int"))


def sunday_first_weekday(ts: str | Column) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(col(ts)) - 1).cast("int")


def monday_week_start(ts: str | Column) -> Column:
    """The Monday on or before the date of ``ts``."""
    day = F.to_date(col(ts))
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def week_number(d: str | Column, anchor: str, days: int = 7) -> Column:
    """Periods of ``days`` counted from ``anchor``: days 0..6 are period 1.

    The day difference is divided with truncation toward zero, so the
    ``days - 1`` days before the anchor also fall in period 1.
    """
    diff = F.date_diff(col(d), F.lit(anchor).cast("date")).cast("bigint")
    return (truncating_div(diff, F.lit(days).cast("bigint")) + 1).cast("int")


def truncating_div(n: Column, d: Column) -> Column:
    """Whole-number division rounding toward zero, as SQL ``div`` does."""
    whole = "decimal(38,0)"
    q = floor_div(F.abs(n).cast(whole), F.nullif(F.abs(d), F.lit(0)).cast(whole))
    return F.when((n < 0) != (d < 0), -q).otherwise(q).cast("bigint")


def floor_div(n: Column, d: Column) -> Column:
    """Exact floor of ``n / d`` for whole decimals with ``n >= 0``, ``d > 0``.

    The remainder is taken off first, so the division is exact and the
    result never depends on how Spark rounds a decimal quotient.
    """
    return ((n - F.pmod(n, d)) / d).cast("decimal(38,0)")


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end``; negative when end is earlier.

    Subtracting zone-less timestamps gives an exact day-time interval, whose
    fields are summed here; ``timestamp_diff`` would pass through the
    session time zone and shift times inside a daylight-saving gap.
    """
    interval = col(end) - col(start)
    micros = (_interval_part(interval, "DAY") * 86_400_000_000
              + _interval_part(interval, "HOUR") * 3_600_000_000
              + _interval_part(interval, "MINUTE") * 60_000_000
              + _interval_part(interval, "SECOND") * MICROS_PER_SECOND)
    return micros.cast("bigint")


def micros_since_epoch(ts: str | Column) -> Column:
    """A zone-less timestamp as microseconds since 1970-01-01, whatever the session time zone."""
    return elapsed_micros(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def timestamp_of_micros(micros: str | Column) -> Column:
    """The zone-less timestamp that lies ``micros`` after 1970-01-01."""
    seconds = (col(micros).cast("decimal(20,0)") / MICROS_PER_SECOND).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def plus_minutes(ts: str | Column, minutes: str | Column) -> Column:
    """``ts`` moved by a decimal number of minutes, exactly and whatever the session time zone."""
    seconds = (col(minutes) * 60).cast("decimal(18,6)")
    return col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def _interval_part(interval: Column, field: str) -> Column:
    """One field of a day-time interval (seconds with their fraction)."""
    return F.extract(F.lit(field), interval).cast("decimal(38,6)")


def round_ratio(num: str | Column, den: str | Column, places: int,
                precision: int = 38) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` are whole numbers. The rounding is done on the exact
    ratio with integer arithmetic, so no intermediate rounding of a float or
    of a decimal division can move a half to the wrong side.
    NULL when ``den`` is 0 or either side is NULL.
    """
    whole = "decimal(38,0)"
    n = col(num).cast(whole)
    d = col(den).cast(whole)
    scale = F.lit(10 ** places).cast(whole)
    an, ad = F.abs(n), F.nullif(F.abs(d), F.lit(0).cast(whole))
    units = floor_div(an * scale * 2 + ad, ad * 2)
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    return (signed / scale).cast(f"decimal({precision},{places})")


def decimal_units(c: str | Column, places: int) -> Column:
    """A decimal with ``places`` decimals as a whole number of its units."""
    return (col(c) * F.lit(10 ** places)).cast("decimal(38,0)")


def lookup_map(mapping: Mapping) -> Column:
    """A literal map Column built from a small, fixed Python mapping."""
    items = []
    for key, value in mapping.items():
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items)


def lookup(mapping: Mapping, key: str | Column) -> Column:
    """Value for ``key`` in a fixed mapping, NULL when absent."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(lookup_map(mapping), col(key))
