"""Strict number recognition for text fields, as native expressions.

Spark's string casts trim blanks and accept non-ASCII digits, and under ANSI
mode a failing ``try_cast`` costs an internal exception, so every parser checks
the exact text shape with a regular expression first and casts second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, ASCII digits and an optional fraction.
DECIMAL_PATTERN = "^[+-]?[0-9]+(\\.[0-9]+)?\\z"


def strict_double(text: Column) -> Column:
    """``text`` as double when it is a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
