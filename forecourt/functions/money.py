"""Exact monetary arithmetic. Overflow raises an error regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _cast_or_fail(amount: str, target_type: str) -> Column:
    error_sql = f"raise_error(concat('The amount ', string({amount}), ' does not fit {target_type}.'))"
    return expr(
        f"coalesce(try_cast({amount} AS {target_type}), nvl2({amount}, {error_sql}, NULL))"
    )


def to_money(amount: str) -> Column:
    """Round a price or payment SQL expression to cents, with ties rounded away from zero."""
    return _cast_or_fail(amount, "decimal(10,2)")


def to_total(amount: str) -> Column:
    """Cast a SQL expression for a total to the decimal type used by all revenue columns."""
    return _cast_or_fail(amount, "decimal(20,2)")


def money_parts(amount: str) -> tuple[str, str]:
    """Return SQL expressions for the whole units and remaining cents of a `to_money` amount.

    Spark sums decimals of this precision as objects. The two parts are primitive integers, which
    are faster to sum and avoid the overflow risk of summing everything as cents.
    """
    return f"bigint({amount})", f"(bigint({amount} * 100) % 100)"


def from_money_parts(units: str, cents: str) -> Column:
    """Combine summed `money_parts` into a decimal total."""
    return to_total(f"{units} + {cents} * 0.01")


def money_sum(amount: str, weight: str = "1") -> Column:
    """Sum `to_money` amounts, each multiplied by `weight`. Return null if there are none."""
    return from_money_parts(
        *(f"sum({part} * {weight})" for part in money_parts(amount))
    )


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles. Return null if the denominator is null or zero."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")
