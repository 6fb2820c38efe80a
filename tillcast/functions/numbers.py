"""Lenient number parsing and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An amount written as optional '-', digits, then optionally '.' and digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def parse_amount(c: Column, default: float = 0.0) -> Column:
    """Amount text to double; text not in AMOUNT_PATTERN gives ``default``, null stays null."""
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(c.rlike(AMOUNT_PATTERN), c.try_cast("double"))
            .otherwise(F.lit(default)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(num, den)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den when den > 0, else 0.0."""
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))
