"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space at either end of the text (tabs, line breaks, no-break spaces, ...).
_EDGE_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(c, _EDGE_WHITE_SPACE, "")


def before_first_comma(c: Column) -> Column:
    """Text before the first comma, stripped: 'Company, Contact' gives 'Company'."""
    return strip_white_space(F.substring_index(c, ",", 1))


def contains_ci(c: Column, needle: str) -> Column:
    """Case-insensitive containment; null never matches."""
    return F.coalesce(F.lower(c).contains(needle.lower()), F.lit(False))


def product_code(product: Column) -> Column:
    """The code of a line's product text: '[HWR-00042] Name' gives 'HWR-00042'; null without one."""
    pattern = r"^\[([^\]]*)\]"
    return F.when(product.rlike(pattern), F.regexp_extract(product, pattern, 1))
