"""Numeric parsing and rounding. Results are the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def to_number(text: Column) -> Column:
    """Parse a finite double or return null. Unlike a cast, reject ``NaN``, ``inf`` and ``12f``."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def to_whole_number(text: Column, kind: str = "bigint") -> Column:
    """Parse an integer of type ``kind``, accepting ``12.0`` or ``1.2e1``; otherwise return null."""
    number = text.try_cast("double")
    return F.coalesce(
        text.try_cast(kind), F.when(number == F.rint(number), number.try_cast(kind))
    )


def to_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case and padding; return null for anything else."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized == "true", True).when(normalized == "false", False)


def require_int(text: Column, field_name: str) -> Column:
    """Parse an integer, or fail the job with an error that includes ``field_name``."""
    error_message = F.concat_ws(" ", F.lit(f"{field_name} is not an integer:"), text)
    return F.coalesce(text.try_cast("int"), F.raise_error(error_message).cast("int"))


def to_tenths(value: Column) -> Column:
    """Convert a non-negative value to integer tenths, rounding half up, so that sums are exact."""
    return F.floor(value * 10 + 0.5)


def round_to_one_decimal(value: Column) -> Column:
    """Round a non-negative value half up to one decimal place."""
    return to_tenths(value) / 10.0


def rounded_ratio(
    numerator: Column, denominator: Column, scale: int = 0, half_even: bool = False
) -> Column:
    """Return the ratio rounded to ``scale`` decimal places, or null if the denominator is 0."""
    return (F.bround if half_even else F.round)(
        F.try_divide(numerator, denominator), scale
    )


def zero_if_null(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return F.coalesce(count, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(value))
