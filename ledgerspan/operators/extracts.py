"""What each landing extract brings: an intake sheet, and deliveries that repeat an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspan.columns import AMOUNT, TRX_DT
from ledgerspan.functions.csvtext import strip_cr
from ledgerspan.functions.dates import text_date
from ledgerspan.sources.csv_lines import lines_of_files, parsed_lines
from ledgerspan.sources.landing import DATA_SUFFIX, ready_files

_COUNTS = ("row_count", "quarantined", "lost_amounts", "undated")


def _file_totals(lines: DataFrame) -> DataFrame:
    """One row per file with data lines: counts, first and last date and balance of its rows."""
    good = ~F.col("quarantined")
    day = text_date(F.col(TRX_DT))
    return parsed_lines(lines).groupBy("file_id").agg(
        F.count_if(good).alias("row_count"),
        F.count_if("quarantined").alias("quarantined"),
        F.count_if(good & F.col("amount_text").isNotNull() & F.col(AMOUNT).isNull()).alias("lost_amounts"),
        F.count_if(good & day.isNull()).alias("undated"),
        F.min(F.when(good, day)).alias("first_date"),
        F.max(F.when(good, day)).alias("last_date"),
        F.sum(F.when(good, F.col(AMOUNT))).alias("amount_sum"),
    )


def intake_summary(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per data file of the landing directory, ready or not.

    ``lost_amounts`` counts rows whose amount has text that is no number, and
    ``undated`` rows without a usable date; ``amount_sum`` is exact.
    """
    data = listing.where(F.col("path").endswith(DATA_SUFFIX)).select("file_id", "path")
    ready = ready_files(listing).select("file_id", F.lit(True).alias("ready")).distinct()
    return (
        data.join(ready, "file_id", "left")
        .join(_file_totals(lines), "file_id", "left")
        .select(
            "file_id",
            "path",
            F.coalesce("ready", F.lit(False)).alias("ready"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in _COUNTS],
            "first_date",
            "last_date",
            "amount_sum",
        )
    )


def repeated_deliveries(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Ready files whose lines equal those of an earlier one, with the rows and balance that count again.

    A file's content is summed up in two 64-bit hashes per line, each taken
    with the line's number, so files of any size are compared without
    gathering their lines in one task. Line endings do not matter; files
    without a good row are left out.
    """
    ready = ready_files(listing).select("file_id", "path")
    lines = lines_of_files(lines, ready)
    line = strip_cr(F.col("line"))
    wide = "decimal(20,0)"
    content = lines.groupBy("file_id").agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64("line_no", line).cast(wide)).alias("a"),
            F.sum(F.xxhash64(line, F.lit("line"), "line_no").cast(wide)).alias("b"),
        ).alias("content")
    )
    files = (
        ready.join(listing.select("file_id", "modified_ts"), "file_id")
        .join(_file_totals(lines).where("row_count > 0").select("file_id", "row_count", "amount_sum"), "file_id")
        .join(content, "file_id")
    )
    first = files.groupBy("content").agg(F.min(F.struct("modified_ts", "file_id")).alias("first"))
    return (
        files.join(first, "content")
        .where(F.col("file_id") != F.col("first.file_id"))
        .select("file_id", "path", F.col("first.file_id").alias("original_file_id"), "row_count", "amount_sum")
    )
