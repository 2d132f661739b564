"""Column expressions that place a ledger row in a calendar month or quarter.

A transaction date arrives as text, ``M/d/yyyy`` optionally followed by white
space and a time or a note. The date part is the text after leading white
space up to the first white space character; it must have a one- or two-digit
month and day and a four-digit year and name a real calendar day. Anything else
leaves the row undated (null month index).

Periods are handled as integers so that comparisons, spans and year crossings
are plain arithmetic inside whole-stage codegen:

* month index  = year * 12 + month - 1
* quarter index = month index div 3 = year * 4 + quarter - 1

Labels (``2019M03``, ``2019Q1``) are rendered from the indexes only where a
report needs them, usually after aggregation, so the per-row cost is one
regular expression and one strict date parse.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading white space, then the date part, then white space or the end.
_DATE_PART = r"^\s*(\d{1,2}/\d{1,2}/\d{4})(?:\s|$)"
# Month index 12 (January of year 1) is the first month counted by months_between.
_EPOCH = "0001-01-01"


def strip_time(text: Column) -> Column:
    """Trim the date text and cut it before its first remaining white space.

    Null stays null, text of only white space gives an empty string, and no
    validation is done: junk passes through.
    """
    return F.regexp_extract(text, r"^\s*(\S*)", 1)


def text_date(text: Column) -> Column:
    """The day that an ``M/d/yyyy`` date text names, or null when it names no real day.

    The date part is cut out with one regular expression (which also fixes
    the digit counts) and parsed strictly, so impossible days such as 2/30
    give null.
    """
    return F.try_to_date(F.regexp_extract(text, _DATE_PART, 1), "M/d/yyyy")


def text_month_index(text: Column) -> Column:
    """Month index of an ``M/d/yyyy`` date text, or null when it names no real day.

    The index is one chain of expressions with a single reference
    to the parsed day: when Spark inlines it into a filter, which has no
    common-subexpression elimination, the text is still parsed only once.
    """
    whole_months = F.months_between(F.trunc(text_date(text), "MM"), F.lit(_EPOCH).cast("date"))
    return whole_months.cast("int") + 12


def typed_month_index(value: Column) -> Column:
    """Month index of a date or timestamp column; time zones do not matter for dates."""
    return F.year(value) * 12 + F.month(value) - 1


def label_month_index(label: Column) -> Column:
    """Month index of a month label such as ``2019M03``, or null for any other text."""
    year, month = F.substring(label, 1, 4).try_cast("int"), F.substring(label, 6, 2).try_cast("int")
    return F.when(F.substring(label, 5, 1) == "M", year * 12 + month - 1)


def quarter_of_month(month_index: Column) -> Column:
    """Quarter index of a month index."""
    return F.floor(month_index / 3).cast("int")


def month_label(month_index: Column) -> Column:
    """``yyyy'M'MM`` label of a month index, null for null."""
    year = F.floor(month_index / 12).cast("int")
    month = (month_index - year * 12 + 1).cast("int")
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"), F.lit("M"), F.lpad(month.cast("string"), 2, "0")
    )


def quarter_label(quarter_index: Column) -> Column:
    """``yyyy'Q'q`` label of a quarter index, null for null."""
    year = F.floor(quarter_index / 4).cast("int")
    quarter = (quarter_index - year * 4 + 1).cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("Q"), quarter.cast("string"))


def period_label(freq: Column | str, index: Column) -> Column:
    """Label of a month or quarter index, chosen by a ``month``/``quarter`` frequency."""
    freq_col = F.lit(freq) if isinstance(freq, str) else freq
    return F.when(freq_col == "month", month_label(index)).when(
        freq_col == "quarter", quarter_label(index)
    )


def last_closed_month(as_of: Column) -> Column:
    """Month index of the calendar month before the month of ``as_of``."""
    return typed_month_index(as_of) - 1


def last_closed_quarter(as_of: Column) -> Column:
    """Quarter index of the quarter containing the day three months before ``as_of``."""
    return quarter_of_month(typed_month_index(as_of) - 3)


def month_span(freq: Column, index: Column) -> tuple[Column, Column]:
    """Inclusive first and last month index covered by a month or quarter index."""
    first = F.when(freq == "quarter", index * 3).otherwise(index)
    last = F.when(freq == "quarter", index * 3 + 2).otherwise(index)
    return first, last


# ---------------------------------------------------------------------------
# Plain-Python helpers for labels passed as parameters.

_LABEL = re.compile(r"^(\d{4})([MQ])(\d{1,2})$")


def parse_label(label: str) -> tuple[str, int]:
    """Return (freq, index) for a period label such as ``2018M04`` or ``2018Q1``.

    Raises ValueError for anything that is not a valid month or quarter.
    """
    match = _LABEL.match(label.strip()) if label is not None else None
    if not match:
        raise ValueError(f"not a period label: {label!r}")
    year, unit, number = int(match.group(1)), match.group(2), int(match.group(3))
    if unit == "M" and 1 <= number <= 12:
        return "month", year * 12 + number - 1
    if unit == "Q" and 1 <= number <= 4:
        return "quarter", year * 4 + number - 1
    raise ValueError(f"not a period label: {label!r}")


def label_month_span(label: str) -> tuple[str, int, int]:
    """Return (freq, first month index, last month index) of a period label."""
    freq, index = parse_label(label)
    if freq == "quarter":
        return freq, index * 3, index * 3 + 2
    return freq, index, index
