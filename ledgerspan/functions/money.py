"""Report text of a monetary amount."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_text(amount: Column) -> Column:
    """Two-decimal text of an exact decimal amount, rounded half-even.

    The decimal is rounded once with ``bround`` and cast to text, which keeps
    exactly two decimals, never uses exponent form or separators, and cannot
    produce ``-0.00`` because a decimal zero has no sign. Null stays null.
    """
    return F.bround(amount, 2).cast("string")
