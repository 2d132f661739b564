"""Column expressions for reading and writing single CSV lines.

Landing extracts arrive as text lines. These expressions split a line into
fields the way the extracts are written (commas outside double quotes, ``""``
for a quote inside a quoted field), convert the fields to ledger types, and
render report rows back into CSV text. They are all built-in expressions, so
parsing stays inside the JVM and scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CUT = "\uffff"


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(F.endswith(line, F.lit("\r")), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Fields of a line, split on commas outside double quotes, quotes kept.

    Cut at the quotes, every second piece of a line lies inside quotes. Commas
    in the other pieces become a code point that stands for no character, and
    the line is split there.
    """
    pieces = F.transform(
        F.split(line, '"', -1), lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit(_CUT))).otherwise(piece)
    )
    return F.when(F.contains(line, F.lit('"')), F.split(F.array_join(pieces, '"'), _CUT, -1)).otherwise(F.split(line, ",", -1))


def quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def has_unclosed_quote(line: Column) -> Column:
    """True when the line has an odd number of double quotes."""
    return quote_count(line) % 2 == 1


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and undouble inner quotes; empty text becomes null."""
    quote = F.lit('"')
    enclosed = F.startswith(field, quote) & F.endswith(field, quote) & (F.length(field) > 1)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), quote)
    return F.nullif(F.when(enclosed, inner).otherwise(field), F.lit(""))


def parse_field(text: Column, sql_type: str) -> Column:
    """A field as a ledger value: text unchanged, whole numbers and amounts by their own rules."""
    if sql_type == "string":
        return text
    return (parse_amount if sql_type.startswith("decimal") else parse_long)(text, sql_type)


def parse_long(text: Column, sql_type: str = "bigint") -> Column:
    """Optional minus and digits (leading zeros allowed), else null."""
    return F.when(text.rlike(r"^-?\d+\z"), text.try_cast(sql_type))


def parse_amount(text: Column, sql_type: str = "decimal(28,6)") -> Column:
    """Optional minus, digits, optional point and up to six digits, else null."""
    return F.when(text.rlike(r"^-?\d+(\.\d{0,6})?\z"), F.regexp_replace(text, r"\.$", "").try_cast(sql_type))


def csv_field(value: Column) -> Column:
    """One CSV field: empty for null, quoted only when it holds a comma, a quote,
    a line break, or leading or trailing white space."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(text.isNull(), F.lit(""))
        .when(text.rlike(r'[,"\r\n]|^\s|\s$'), quoted)
        .otherwise(text)
    )


def csv_line(*values: Column) -> Column:
    """A CSV line of the given values, fields rendered by ``csv_field``."""
    return F.concat_ws(",", *[csv_field(v) for v in values])
