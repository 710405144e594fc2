"""Exact money arithmetic. Amounts are decimals, so totals don't depend on how rows are partitioned."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(18, 2)
MONEY_LIMIT = 1e16
_TOTAL_TYPE = DecimalType(33, 2)


def to_cents(amount: Column) -> Column:
    """Round to cents, half away from zero; null if the amount is not finite or overflows ``MONEY_TYPE``."""
    return amount.try_cast(MONEY_TYPE)


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round to two decimal places, half away from zero; null if the denominator is zero.

    Spark rounds a decimal quotient before ``round`` is applied, so double rounding can push a value just below the
    midpoint over it. Subtracting the remainder first makes the division exact.
    """
    num = numerator.cast(_TOTAL_TYPE)
    denom = denominator.cast(_TOTAL_TYPE)
    dividend = F.abs(num) * 200 + F.abs(denom)
    divisor = F.abs(denom) * 2
    magnitude = ((dividend - F.try_mod(dividend, divisor)) / divisor / 100).cast(
        _TOTAL_TYPE
    )
    return F.when(
        denom != 0, F.when((num < 0) == (denom < 0), magnitude).otherwise(-magnitude)
    )


def price_per_unit(amount: Column, units: Column) -> Column:
    """Compute :func:`exact_ratio` for a stored positive amount and count, using bigints to keep per-row cost low."""
    cents = (amount * 100).cast("bigint")
    count = units.cast("bigint")
    return to_cents(
        F.call_function("div", cents * 2 + count, count * 2) * F.lit(Decimal("0.01"))
    )


def exact_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded like :func:`exact_ratio`."""
    return exact_ratio(part.cast(_TOTAL_TYPE) * 100, total)


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast the decimal columns of a final result to double, for dashboards and data frames."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
