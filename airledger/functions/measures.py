"""Sums and ratios shared by the reports.

Reports accept pre-aggregated input, where the ``copies`` column holds the number of identical rows
that each row represents. This avoids row explosion on duplicate ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.sql_text import quoted
from airledger.layouts import TOTAL_TYPE


def with_row_counts(df: DataFrame) -> DataFrame:
    """Add a ``copies`` column set to 1, unless ``df`` already has one."""
    return df if "copies" in df.columns else df.withColumn("copies", F.expr("1L"))


def total(column: str, where: str = "true") -> Column:
    """Return the exact ``copies``-weighted sum over matching rows, or null if no values match."""
    return F.expr(
        f"cast(sum({quoted(column)} * copies) FILTER (WHERE {where}) AS {TOTAL_TYPE})"
    )


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero, preserving the data type."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding; return null if either operand is null or the divisor is zero."""
    dividend, divisor = (
        F.col(x) if isinstance(x, str) else x for x in (numerator, denominator)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
