"""Scalar expressions on transaction values and account amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A transferred value in wei: 1 to 38 ASCII digits, leading zeros allowed.
# ``\z`` is the very end; ``$`` would also match before a final line feed.
VALUE_PATTERN = r"^[0-9]{1,38}\z"
VALUE_TYPE = "decimal(38,0)"
# The largest integer of 38 decimal digits, as 32 hex digits.
_MOST_HEX = f"{10**38 - 1:032x}"

# Fraud-rule thresholds and timer: an amount under SMALL_AMOUNT followed by
# one over LARGE_AMOUNT before a TIMEOUT_SECONDS timer fires raises an alert.
SMALL_AMOUNT = 1.00
LARGE_AMOUNT = 500.00
TIMEOUT_SECONDS = 60


def is_valid_value(value: Column) -> Column:
    """Whether a value string is a base-10 integer of 1 to 38 digits."""
    return F.coalesce(value.rlike(VALUE_PATTERN), F.lit(False))


def value_wei(value: Column) -> Column:
    """The exact integer of a value string, or null when it is not one.

    Never goes through a long or a double, so values above 2^63 keep every
    digit.
    """
    return F.when(is_valid_value(value), value.cast(VALUE_TYPE))


def hex_to_decimal(digits: Column) -> Column:
    """The exact integer of 1 to 64 hex digits in any case, or null above 38 decimal digits.

    Two unsigned 64-bit halves are converted and put together as decimals.
    """
    padded = F.lpad(F.lower(digits), 64, "0")
    low = F.substring(padded, 33, 32)
    high, rest = (F.conv(F.substring(low, start, 16), 16, 10).cast("decimal(20,0)") for start in (1, 17))
    fits = padded.startswith("0" * 32) & (low <= F.lit(_MOST_HEX))
    return F.when(fits, (high * F.lit(str(1 << 64)).cast("decimal(20,0)") + rest).cast(VALUE_TYPE))


def value_digits(value: Column) -> Column:
    """Number of decimal digits of a valid value without leading zeros (0 for zero)."""
    stripped = F.regexp_replace(value, "^0+", "")
    return F.length(stripped).cast("int")


def is_small(amount: Column, small: float = SMALL_AMOUNT) -> Column:
    """``amount < small``; null stays null and NaN is never small."""
    return F.when(amount.isNull(), F.lit(None).cast("boolean")).otherwise(
        ~F.isnan(amount) & (amount < F.lit(small))
    )


def is_large(amount: Column, large: float = LARGE_AMOUNT) -> Column:
    """``amount > large``; null stays null and NaN is never large."""
    return F.when(amount.isNull(), F.lit(None).cast("boolean")).otherwise(
        ~F.isnan(amount) & (amount > F.lit(large))
    )


def is_readable(amount: Column) -> Column:
    """An amount that is neither null nor NaN."""
    return amount.isNotNull() & ~F.isnan(amount)


def lower_ascii(text: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
