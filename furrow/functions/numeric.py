"""Scalar numeric expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null_sql(name: str) -> str:
    """SQL text: NaN, +infinity and -infinity become null; other doubles pass unchanged.

    x - x is NaN exactly when x is NaN or infinite, so one test covers all three. Keeping
    the test this small matters: across the 34 double columns of a batch row, a two-test
    form makes the generated projection too large for the JVM to compile, and the scan
    then runs interpreted, about three times slower.
    """
    q = f"`{name}`"
    return f"IF(isnan({q} - {q}), CAST(NULL AS DOUBLE), {q})"


def finite_or_null(c: Column | str) -> Column:
    """NaN, +infinity and -infinity become null; other doubles pass unchanged."""
    if isinstance(c, str):
        return F.expr(finite_or_null_sql(c))
    return F.when(~F.isnan(c - c), c)


def decimal_text(c: Column | str, decimals: int) -> Column:
    """The value written with a fixed number of decimals, no thousands separator.

    Rounds half to even on the exact binary value (2.675 gives 2.67), the way printf-style
    formatting does; Spark's `round` and `bround` round the shortest decimal text instead.
    """
    c = F.col(c) if isinstance(c, str) else c
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", c, F.lit(pattern))


def round_exact(c: Column | str, decimals: int) -> Column:
    """Round a double to `decimals` places, half to even on its exact binary value."""
    return decimal_text(c, decimals).cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is 0 or null."""
    return F.try_divide(numerator, denominator)
