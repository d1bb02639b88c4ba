"""Fee parsing and money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rechargeflow.config import MONEY

# A finite decimal number: optional sign, digits with an optional point, optional exponent.
_DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def fee_amount(fee: Column, money_type=MONEY) -> Column:
    """The fee as an exact decimal, rounded half up; NULL for anything that is
    not a plain or exponent-form decimal number (``'abc'``, ``'1,000'``,
    ``'NaN'``, ``''``, ``' 5'``)."""
    return F.when(fee.rlike(_DECIMAL_TEXT), fee.try_cast(money_type))


def is_decimal_text(fee: Column) -> Column:
    """Whether the text is a finite decimal number, however large."""
    return fee.rlike(_DECIMAL_TEXT)


def money_text(amount: Column) -> Column:
    """Plain decimal text with exactly two decimals: ``'7049.99'``, ``'0.00'``, ``'-20.00'``."""
    return amount.cast("decimal(38,2)").cast("string")
