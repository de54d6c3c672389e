"""Money arithmetic.

Amounts are stored as doubles. Rounding and exact comparisons use an amount's decimal string representation, so 1.005
rounds up even though the nearest double is slightly smaller. Large amounts are never dropped or clamped: a value that
overflows fails the job with an error that includes the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CENTS_TYPE = "decimal(28,0)"
_WHOLE_CENT_LIMIT = 1e13
# Doubles this large have no fractional part, so they round correctly without a cast to decimal.
_FRACTION_LIMIT = 1e16


def cents(amount: Column) -> Column:
    """Convert an amount to whole cents as a decimal, rounded half up. Null if not finite; raises from magnitude 1e26."""
    nearest = F.rint(amount * 100)
    # Fast path: nearly all amounts are already whole cents and skip the much slower string-based decimal cast.
    is_whole = (nearest / 100 == amount) & (F.abs(amount) < _WHOLE_CENT_LIMIT)
    rounded = F.coalesce(
        (amount.try_cast("decimal(28,2)") * 100).cast(_CENTS_TYPE),
        _raise_overflow_error("amount", amount),
    )
    return F.when(is_whole, nearest.cast("long").cast(_CENTS_TYPE)).when(
        F.abs(amount) < float("inf"), rounded
    )


def cents_to_long(exact_cents: Column) -> Column:
    """Cast cents to a long for output, raising an error on overflow."""
    narrowed = F.coalesce(
        exact_cents.try_cast("long"),
        _raise_overflow_error("number of cents", exact_cents),
    )
    return F.when(exact_cents.isNotNull(), narrowed)


def total(amount: Column) -> Column:
    """Sum the non-null amounts without rounding, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def split_amount_for_sum(amount: Column) -> tuple[Column, Column]:
    """Split an amount into (decimal, double) columns to be summed separately.

    Very large and NaN amounts go in the double column, and all others in the decimal column. The unused one is null.
    """
    fits_decimal = F.abs(amount) < _FRACTION_LIMIT
    return F.when(fits_decimal, amount.try_cast("decimal(26,10)")), F.when(
        ~fits_decimal, amount
    )


def rounded_sum_of_parts(decimal_sum: Column, double_sum: Column) -> Column:
    """Add the sums of the two `split_amount_for_sum` columns, rounded half up to cents. Null if both are null."""
    return _null_safe_add(F.round(decimal_sum, 2).cast("double"), double_sum)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide an integer or decimal by a count using exact arithmetic, rounding half up to two decimal places."""
    magnitude = F.abs(numerator).cast("decimal(37,10)")
    count = F.nullif(denominator, F.lit(0)).cast("long")
    remainder = magnitude % count
    quotient = ((magnitude - remainder).cast("decimal(27,0)") / count).cast(
        "decimal(27,0)"
    )
    rounded = (
        quotient
        + F.call_function("div", remainder * 200 + count, count * 2).cast(
            "decimal(3,0)"
        )
        / 100
    )
    return F.when(numerator < 0, -rounded).otherwise(rounded).cast("double")


def rounded_total(amount: Column) -> Column:
    """Sum the non-null amounts, rounded half up to cents, independently of row order."""
    return rounded_sum_of_parts(*map(F.sum, split_amount_for_sum(amount)))


def rounded_mean(amount: Column) -> Column:
    """Average the non-null amounts, rounded half up to cents."""
    decimal_sum, double_sum = map(F.sum, split_amount_for_sum(amount))
    exact = rounded_ratio(
        F.zeroifnull(decimal_sum) + F.zeroifnull(double_sum).try_cast("decimal(26,0)"),
        F.count(amount),
    )
    return F.coalesce(exact, F.round(F.avg(amount), 2))


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _raise_overflow_error(label: str, value: Column) -> Column:
    return F.raise_error(
        F.concat(
            F.lit(f"Too large to count in cents: the {label} "), value.cast("string")
        )
    )
