"""Scalar column expressions: dates, guarded division, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar day written exactly as yyyy-MM-dd.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Text that is wholly a plain decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

SECONDS_PER_DAY = 86400


def strict_day(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` into a DATE; anything else, or an impossible day, is NULL."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(ISO_DAY_PATTERN)
                  & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed)


def day_text(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``a / b`` with IEEE semantics: NULL in, NULL out; x/0 is +-inf, 0/0 is NaN.

    Spark's ANSI division raises on a zero divisor, so the zero case is built
    from a multiplication by infinity, which gives the sign of ``a`` and NaN
    for ``0 * inf``.
    """
    inf = F.lit(float("inf"))
    return (F.when(numerator.isNull() | denominator.isNull(), F.lit(None).cast("double"))
            .when(denominator == 0, numerator.cast("double") * inf)
            .otherwise(numerator.cast("double") / denominator.cast("double")))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def iso_weekday(day: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(day) + 1).cast("int")


def midnight_epoch_seconds(day: Column) -> Column:
    """Epoch seconds of a day's midnight UTC, independent of the session time zone."""
    return F.unix_date(day).cast("long") * SECONDS_PER_DAY


def utc_day(ts: Column) -> Column:
    """The calendar day of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def hours_after_midnight(ts: Column, day: Column) -> Column:
    """Hours from ``day``'s midnight UTC to the instant ``ts``, as a double."""
    micros = F.unix_micros(ts) - midnight_epoch_seconds(day) * 1_000_000
    return micros.cast("double") / 3_600_000_000.0


def whole_seconds_half_even(seconds: Column) -> Column:
    """Round epoch seconds half to even to a whole second, as BIGINT."""
    return F.bround(seconds.cast("double"), 0).cast("long")
