"""Typed ledger rows from the text lines of landing CSV extracts.

Input is a lines table ``(file_id, line_no, line)`` with one row per text line
of each file (see ``read_lines`` for building it from files). Line 1 of each
file is its header. Columns are bound by header name, case-insensitively and
in any order; other columns are dropped and missing ones are null. A data
line is quarantined when it has an unclosed double quote or a field count
different from its header's.

The header of every file is reduced to one row (field count and the position
of each ledger column) and joined to the data lines by file_id. That table
has one row per file, so Spark broadcasts it when small; when a single file
holds a large share of the lines, adaptive execution splits the skewed join
partition. Fields are split after the join, so a shuffle moves plain lines.

Columns have the ledger's types. Callers may declare others with ``types``, for
example ``{"DIST_ID": "string"}`` for distributor ids that are not numbers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspan.columns import AMOUNT, BAL_TYPE, COUNTRY, DIST, LEDGER_TYPES, TRX_DT
from ledgerspan.functions.csvtext import (
    has_unclosed_quote,
    parse_field,
    split_fields,
    strip_cr,
    unquote,
)

LEDGER_COLUMNS = (COUNTRY, DIST, BAL_TYPE, AMOUNT, TRX_DT)
ROW_COLUMNS = ("file_id", "line_no", *LEDGER_COLUMNS)


def _trim(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def headers(lines: DataFrame, *carried: str) -> DataFrame:
    """One row per file: expected field count, column ``names`` and 1-based position of each ledger column (0 if absent).

    ``carried`` names more columns of the header lines to keep.
    """
    first = lines.where(F.col("line_no") == 1).select("file_id", *carried, split_fields(strip_cr(F.col("line"))).alias("h"))
    names = F.transform(F.col("h"), lambda x: F.upper(_trim(F.coalesce(unquote(x), F.lit("")))))
    return first.select(
        "file_id",
        *carried,
        F.size("h").alias("field_count"),
        names.alias("names"),
        *[F.array_position(names, F.lit(c)).cast("int").alias(f"pos_{c}") for c in LEDGER_COLUMNS],
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines below the header, with their text as ``__clean``."""
    clean = strip_cr(F.col("line"))
    return lines.where(F.col("line_no") > 1).withColumn("__clean", clean).where(F.col("__clean") != "")


def _flagged(lines: DataFrame) -> DataFrame:
    """Data lines beside their file's header columns, with their fields and a ``__bad`` flag."""
    split = lines.withColumn("__fields", split_fields(F.col("__clean")))
    bad = (
        F.col("field_count").isNull()
        | has_unclosed_quote(F.col("__clean"))
        | (F.size("__fields") != F.col("field_count"))
    )
    return split.withColumn("__bad", bad)


def _classified(lines: DataFrame) -> DataFrame:
    return _flagged(_data_lines(lines).join(headers(lines), "file_id", "left"))


def classify_lines_with_headers(lines: DataFrame) -> DataFrame:
    """As ``classify_lines``, for lines that already carry the columns of ``headers``."""
    return _flagged(_data_lines(lines))


def _field(name: str):
    pos = F.col(f"pos_{name}")
    return F.when(pos > 0, unquote(F.try_element_at(F.col("__fields"), pos)))


def _typed(rows: DataFrame, types: Mapping[str, str] | None = None, *more: Column) -> DataFrame:
    types = {**LEDGER_TYPES, **(types or {})}
    return rows.select(
        F.col("file_id").cast("bigint"),
        F.col("line_no").cast("int"),
        *[parse_field(_field(c), types[c]).alias(c) for c in LEDGER_COLUMNS],
        *more,
    )


def ledger_csv_rows(lines: DataFrame, types: Mapping[str, str] | None = None) -> DataFrame:
    """Typed ledger rows of every well-formed data line, keyed by (file_id, line_no)."""
    return _typed(_classified(lines).where(~F.col("__bad")), types)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line as a typed row, with its ``amount_text`` and whether it is ``quarantined``."""
    return _typed(_classified(lines), None, _field(AMOUNT).alias("amount_text"), F.col("__bad").alias("quarantined"))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines that cannot be read as ledger rows, text unchanged."""
    return _classified(lines).where(F.col("__bad")).select("file_id", F.col("line_no").cast("int"), "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines with their fields, header positions and a ``__bad`` flag.

    Persist the result when both outputs of ``split_classified`` are written,
    so the lines are read and joined to their headers once.
    """
    return _classified(lines)


def split_classified(classified: DataFrame, types: Mapping[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) of classified lines."""
    rows = _typed(classified.where(~F.col("__bad")), types)
    bad = classified.where(F.col("__bad")).select("file_id", F.col("line_no").cast("int"), "line")
    return rows, bad


def parse_ledger_lines(lines: DataFrame, types: Mapping[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Both outputs of one parse: (typed rows, quarantined lines)."""
    return split_classified(_classified(lines), types)


def write_parsed(lines: DataFrame, table_dir: str, types: Mapping[str, str] | None = None) -> DataFrame:
    """Parse the lines once into a new table, and return its typed rows.

    The table is partitioned by ``quarantined``; the text of quarantined lines
    is in its column ``line``.
    """
    bad = F.col("__bad")
    parsed = _typed(_classified(lines), types, F.when(bad, F.col("line")).alias("line"), bad.alias("quarantined"))
    parsed.write.partitionBy("quarantined").parquet(table_dir)
    stored = lines.sparkSession.read.schema(parsed.schema).parquet(table_dir)
    return stored.where(~F.col("quarantined")).select(*ROW_COLUMNS)


def lines_of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the listed files only (a semi-join on file_id, before any parsing)."""
    return lines.join(files.select("file_id"), "file_id", "left_semi")


def header_check(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Header columns of every file and whether they hold the ledger columns in order."""
    names = F.transform(
        F.split(strip_cr(F.col("line")), ",", -1), lambda x: F.upper(_trim(x))
    )
    first = lines.where(F.col("line_no") == 1).select("file_id", names.alias("header_columns"))
    required = F.array(*[F.lit(c) for c in LEDGER_COLUMNS])
    has_required = F.size(F.array_except(required, F.col("header_columns"))) == 0
    standard = F.slice(F.col("header_columns"), 1, len(LEDGER_COLUMNS)) == required
    return first.join(listing.select("file_id", "path"), "file_id", "left").select(
        "file_id",
        "path",
        "header_columns",
        has_required.alias("has_required"),
        standard.alias("standard_order"),
    )
