"""Rounding helpers.

Two kinds of rounding are needed:

* ``round_binary`` rounds a double from its exact binary value with ties to
  even, the way Python's ``round`` does.  Spark's ``round`` works on the
  decimal expansion instead and differs on near-ties, which are routine for
  sums of 0.05-step scores.
* ``ratio_half_up`` rounds an exact rational value half-up, as a database
  rounds averages and percentages of decimal columns.  It divides integers, so
  no intermediate rounding can creep in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_double(c: Column) -> Column:
    """NaN becomes null, so comparisons such as ``NaN > 8000`` never fire."""
    d = c.cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def round_binary(c: Column, digits: int) -> Column:
    """Round a double from its exact binary value to ``digits`` decimals, ties to even.

    ``format_number`` with a pattern uses ``java.text.DecimalFormat``, which
    rounds the exact binary value and writes no grouping separators.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    d = c.cast("double")
    text = F.call_function("format_number", d, F.lit(pattern))
    # DecimalFormat misjudges values below one unit of the last digit, so those
    # are decided here: the tie's double lies above or below the true tie.
    unit = 10.0 ** -digits
    tie = 5.0 * 10.0 ** -(digits + 1)
    up_at_tie = round(tie, digits) != 0.0
    mag = F.abs(d)
    small = F.when((mag > tie) | ((mag == tie) & F.lit(up_at_tie)), F.lit(unit)).otherwise(F.lit(0.0))
    small = F.when(d < 0, -small).otherwise(small)
    return (
        F.when(d.isNull() | F.isnan(d) | (mag == float("inf")), d)
        .when(mag < unit, small)
        .otherwise(text.try_cast("double"))
    )


def ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """Exact ``num / den`` of integral values, rounded half-up to ``digits`` decimals.

    Null when ``den`` is null or zero.  Ties round away from zero.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    scaled = F.abs(n) * F.lit(10 ** digits).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    whole = F.call_function("div", two * scaled + d, two * d)
    signed = F.when(n < 0, -whole).otherwise(whole)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(10 ** digits))
    )


def units(c: Column, scale: int) -> Column:
    """An exact decimal value as an integral count of ``10**-scale`` units."""
    return (c.cast("decimal(38,10)") * F.lit(10 ** scale).cast("decimal(38,0)")).cast("decimal(38,0)")


#: From here on, amounts are summed in floating point.
LARGE_AMOUNT = 1e12


def total_parts(amount: Column) -> list[Column]:
    """Aggregates from which ``total_amount`` takes the sum of amounts that are neither null nor NaN."""
    value = clean_double(amount)
    return [
        F.sum(F.when(F.abs(value) < LARGE_AMOUNT, value.try_cast("decimal(28,10)"))).alias("_exact"),
        F.sum(F.when(F.abs(value) >= LARGE_AMOUNT, value)).alias("_large"),
    ]


def total_amount() -> Column:
    """The sum of amounts, 0 if none: exact and rounded half-up to 2 decimals, or in floating point with amounts of 10**12 or more."""
    exact = F.coalesce(F.round("_exact", 2).cast("double"), F.lit(0.0))
    return F.when(F.col("_large").isNull(), exact).otherwise(exact + F.col("_large"))
