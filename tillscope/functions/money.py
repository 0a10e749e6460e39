"""Money rounding, money text and day keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tillscope.schema import MONEY


def round_money(amount: Column) -> Column:
    """Round an exact decimal amount half-up (ties away from zero) to cents, as decimal(18,2)."""
    return F.round(amount, 2).cast(MONEY)


def money_text(amount: Column) -> Column:
    """Fixed two-decimal text of an amount: leading minus when negative, no grouping or exponent.

    Casting a decimal(18,2) to string prints plain notation with exactly two
    decimals, and a zero has no sign.
    """
    return round_money(amount).cast("string")


def day_key(day: Column) -> Column:
    """A date written as the yyyy-MM-dd text key of the daily report."""
    return F.date_format(day, "yyyy-MM-dd")
