"""Exact decimal arithmetic for money and quantities.

When a result would need more than 38 digits, Spark rounds it to six decimal places, so a later
rounding to kopecks can introduce a double-rounding error. These expressions keep full precision,
so that a value is rounded only once, half away from zero. Values that overflow become null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.functions.columns import Expression, column, total

_WIDE_DECIMAL = "DECIMAL(38, 14)"
_WIDE_QUOTIENT_SCALE = 6


def _order_value_sql(qty: str, price: str) -> str:
    return f"try_cast({qty} AS DECIMAL(19, 4)) * try_cast({price} AS DECIMAL(18, 4))"


def order_value(qty: str = "qty", price: str = "price") -> Column:
    """Compute quantity * price in the order currency, keeping all eight decimal places."""
    return F.expr(_order_value_sql(qty, price))


def rouble_value(
    qty: str = "qty", price: str = "price", rate: str = "fx_rate_to_rub"
) -> Column:
    """Compute quantity * price * rate, keeping all fourteen decimal places.

    Values and rates with up to eleven integer digits need a single multiplication. For larger ones,
    the integer and fractional parts of the order value are converted separately, because each of
    those products fits into 38 digits.
    """
    direct_product = f"try_cast({_order_value_sql(qty, price)} AS DECIMAL(19, 8)) * try_cast({rate} AS DECIMAL(17, 6))"
    wide_value = f"try_cast({_order_value_sql(qty, price)} AS DECIMAL(36, 8))"
    wide_rate = f"try_cast({rate} AS DECIMAL(29, 6))"
    integer_product = f"try_cast(floor({wide_value}) * {wide_rate} AS DECIMAL(37, 14))"
    fractional_product = (
        f"CAST({wide_value} - floor({wide_value}) AS DECIMAL(8, 8)) * {wide_rate}"
    )
    return F.expr(
        f"coalesce({direct_product}, {integer_product} + CAST({fractional_product} AS DECIMAL(37, 14)))"
    )


def round_decimal(value: Expression, precision: int, scale: int) -> Column:
    """Round half away from zero to `decimal(precision, scale)`."""
    return column(value).try_cast(f"DECIMAL({precision}, {scale})")


def money_total(value: Expression, where: Expression | None = None) -> Column:
    """Sum exact values and round only the total, to two decimal places; 0 if no rows match."""
    return round_decimal(total(value, where), 30, 2)


def rounded_ratio(
    numerator: Expression, denominator: Expression, precision: int, scale: int
) -> Column:
    """Divide exactly and round once, to at most six decimal places; null if the denominator is 0.

    Spark always rounds a quotient of two 38-digit decimals at the sixth decimal place, so the target
    digit is shifted to that position and back. The denominator may have up to six decimal places.
    """
    scale_factor = Decimal(10 ** (_WIDE_QUOTIENT_SCALE - scale))
    quotient = F.try_divide(
        column(numerator).try_cast(_WIDE_DECIMAL),
        (column(denominator) * scale_factor).try_cast(_WIDE_DECIMAL),
    )
    return round_decimal(quotient * scale_factor, precision, scale)


def high_precision_divide(amount: str, quantity: str) -> Column:
    """Divide a `decimal(30, 2)` by a `decimal(28, 4)` to 18 places; null if the divisor is 0.

    Spark would keep only six places, so the remainder is shifted by twelve and divided separately.
    """
    remainder = f"CAST(try_mod({amount}, {quantity}) AS DECIMAL(28, 4))"
    integer_part = (
        f"CAST(try_divide({amount} - {remainder}, {quantity}) AS DECIMAL(18, 0))"
    )
    scaled_fraction = f"CAST(try_divide({remainder} * 1000000, {quantity} * 0.000001) AS DECIMAL(19, 6))"
    return F.expr(
        f"CAST({integer_part} + {scaled_fraction} * 0.000000000001 AS DECIMAL(36, 18))"
    )


def round_double(value: Expression, precision: int, scale: int) -> Column:
    """Round a double, first removing floating-point error that would mask an exact half."""
    return round_decimal(round_decimal(value, 38, scale + 8), precision, scale)


def percent(numerator: str, denominator: str) -> Column:
    """Return a ratio of counts as a percentage to one decimal place; null if the denominator is 0."""
    return rounded_ratio(f"100 * ({numerator})", denominator, 5, 1)


def safe_ratio(numerator: Expression, denominator: Expression) -> Column:
    """Return an unrounded ratio as a double; null if the denominator is 0."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )
