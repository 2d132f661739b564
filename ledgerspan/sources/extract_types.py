"""Column types found in the extracts themselves, whatever the order of their columns.

Each value has a narrowest type: ``int``, ``bigint``, ``decimal`` or ``string``. A
column's type is the widest of these over all files, a maximum that tasks and files
can find apart and merge. Fields meet their column by header name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspan.functions.csvtext import parse_field, unquote
from ledgerspan.sources.csv_lines import classify_lines, headers

#: From narrow to wide.
TYPES = ("int", "bigint", "decimal", "string")
#: The type that columns of real numbers are read with.
DECIMAL = "decimal(28,6)"
_NUMBER = r"^-?[0-9]+(\.[0-9]*)?\z"


def _width(value: Column) -> Column:
    """Place of a value's narrowest type in ``TYPES``. Leading zeros do not matter."""
    whole = ~F.contains(value, F.lit("."))
    return (
        F.when(~value.rlike(_NUMBER), 3)
        .when(whole & value.try_cast("int").isNotNull(), 0)
        .when(whole & value.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )


def inferred_types(lines: DataFrame) -> DataFrame:
    """One row for each header name: its type, and what keeps the column from being a number.

    ``lines`` has the text lines of the extracts (``file_id, line_no, line``).
    Malformed lines do not count; files without data lines do. Of the values
    that are no numbers there is a count and the first in code-point order.
    """
    fields = classify_lines(lines).where(~F.col("__bad")).select("file_id", F.explode(F.arrays_zip("names", F.col("__fields").alias("fields"))).alias("c"))
    values = fields.select("file_id", F.col("c.names").alias("column_name"), unquote(F.col("c.fields")).alias("value"))
    named = headers(lines).select("file_id", F.explode("names").alias("column_name"), F.lit(None).cast("string").alias("value"))
    value, width = F.col("value"), F.col("width")
    by_file = (
        values.unionByName(named)
        .withColumn("width", F.when(value.isNotNull(), _width(value)))
        .groupBy("column_name", "file_id")
        .agg(
            F.max(width).alias("width"),
            F.count(value).alias("value_count"),
            F.count_if(width == 3).alias("misfit_count"),
            F.min(F.when(width == 3, value)).alias("first_misfit"),
        )
    )
    kinds = F.array(*map(F.lit, TYPES))
    return by_file.groupBy("column_name").agg(
        F.get(kinds, F.coalesce(F.max("width"), F.lit(3))).alias("type"),
        F.count(F.lit(1)).alias("file_count"),
        F.sum("value_count").alias("value_count"),
        F.sum("misfit_count").alias("misfit_count"),
        F.min("first_misfit").alias("first_misfit"),
    )


def column_types(lines: DataFrame) -> dict[str, str]:
    """Header name to inferred type, to read the extracts with."""
    return {row["column_name"]: row["type"].replace("decimal", DECIMAL) for row in inferred_types(lines).collect()}


def typed_rows(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Well-formed data lines as rows: ``file_id``, ``line_no`` and the columns of ``types``, found by header name.

    A column that a file lacks is null there, as is a field that does not fit its type.
    """
    good = classify_lines(lines).where(~F.col("__bad"))

    def column(name: str) -> Column:
        place = F.array_position("names", F.lit(name)).cast("int")
        return parse_field(F.when(place > 0, unquote(F.try_element_at("__fields", place))), types[name]).alias(name)

    return good.select("file_id", "line_no", *map(column, types))
