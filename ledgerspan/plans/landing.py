"""Landing jobs: ready extracts to ledger rows, reports and a typed ledger table."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspan.operators.reports import report_all, report_last, report_upto
from ledgerspan.sources.csv_lines import (
    ROW_COLUMNS,
    classify_lines,
    lines_of_files,
    parse_ledger_lines,
    split_classified,
)
from ledgerspan.sources.files import read_ready_ledger
from ledgerspan.sources.landing import ready_files

TABLE_SCHEMA = (
    "file_id bigint, line_no int, TRX_ISO_CNTRY_CD string, DIST_ID bigint, "
    "BAL_TYPE_ID int, BAL_AMT decimal(28,6), TRX_DT string"
)
QUARANTINE_SCHEMA = "file_id bigint, line_no int, line string"
#: A task writes the quarantined lines of about this many files. Making a file takes longer than filling it.
FILES_PER_TASK = 200


def ready_ledger(listing: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) of the files marked ready.

    Lines of other files are dropped by a semi-join before any parsing.
    """
    return parse_ledger_lines(lines_of_files(lines, ready_files(listing)))


def ready_file_report(
    listing: DataFrame, lines: DataFrame, mode: str, freq: str, as_of: _dt.date | None = None
) -> DataFrame:
    """The report of a mode and frequency over the rows of ready extracts."""
    rows, _ = ready_ledger(listing, lines)
    return report_of(rows, mode, freq, as_of)


def landing_dir_report(
    spark: SparkSession, root: str, mode: str, freq: str, as_of: _dt.date | None = None
) -> DataFrame:
    """The report of a mode and frequency straight from a landing folder.

    Lists the folder (all depths), keeps the ``.csv`` extracts that have a
    ``.done`` marker, reads and parses them in one Spark job and builds the
    report; malformed lines are left out (see ``read_ready_ledger`` for them).
    """
    rows, _ = read_ready_ledger(spark, root)
    return report_of(rows, mode, freq, as_of)


def report_of(rows: DataFrame, mode: str, freq: str, as_of: _dt.date | None, tasks: int | None = None) -> DataFrame:
    """The report of a mode (last, upto or all) and frequency over ledger rows."""
    mode = (mode or "").strip().lower()
    if mode == "all":
        return report_all(rows, freq, tasks=tasks)
    if as_of is None:
        raise ValueError(f"mode {mode!r} needs as_of")
    if mode == "last":
        return report_last(rows, freq, as_of, tasks=tasks)
    if mode == "upto":
        return report_upto(rows, freq, as_of, tasks=tasks)
    raise ValueError(f"mode must be last, upto or all, not {mode!r}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def loaded_file_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """file_id of every file already loaded into the ledger table, files without rows included."""
    fs, path = _fs(spark, _register(table_dir))
    if not fs.exists(path):
        return spark.createDataFrame([], "file_id bigint")
    return spark.read.schema("file_id bigint").parquet(_register(table_dir)).distinct()


def _register(table_dir: str) -> str:
    """The folder beside the table that lists its loaded files."""
    return f"{table_dir.rstrip('/')}-loaded-files"


def register_files(files: DataFrame, table_dir: str) -> None:
    """Add files to the register beside the table."""
    files.select("file_id").write.mode("append").parquet(_register(table_dir))


def read_ledger_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ledger table's rows (committed files only)."""
    fs, path = _fs(spark, table_dir)
    if not fs.exists(path):
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.schema(TABLE_SCHEMA).parquet(table_dir).select(*ROW_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The quarantined lines (file_id, line_no, line) written by ``load_ledger_table``."""
    fs, path = _fs(spark, quarantine_dir)
    if not fs.exists(path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_dir).select("file_id", "line_no", "line")


def load_ledger_table(
    listing: DataFrame,
    lines: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    max_files_per_batch: int | None = None,
    on_batch: Callable[[int], None] | None = None,
) -> int:
    """Load every ready file not yet in the table; return the number of files loaded.

    The table is partitioned by ``file_id``. Files are written with dynamic
    partition overwrite, so a file's rows are committed all at once, and
    loading a file again (after a stop between write and the next run)
    replaces its partition instead of adding duplicates. Loaded files, also
    those without a single good row, are listed in a register beside the table
    and skipped by later runs. Bad lines go to a quarantine table with the same
    partitioning; as these are few, they are dealt out by the number of files, not
    by their size. Rows are gathered by file before they are written, so a small
    file becomes one Parquet file; adaptive execution splits a large one.

    By default all pending files are loaded by one job, which reads the lines
    table once. ``max_files_per_batch`` splits the work into several commits
    (by a hash of the file id, so no file list passes through the driver),
    trading extra reads of the lines table for progress that survives a stop.
    """
    spark = listing.sparkSession
    pending = ready_files(listing).select("file_id").join(loaded_file_ids(spark, table_dir), "file_id", "left_anti")
    n_pending = pending.count()
    if n_pending == 0:
        return 0
    n_batches = 1 if not max_files_per_batch else max(1, -(-n_pending // max_files_per_batch))
    bucket = F.pmod(F.xxhash64("file_id"), F.lit(n_batches))
    for b in range(n_batches):
        batch = pending.where(bucket == b) if n_batches > 1 else pending
        classified = classify_lines(lines_of_files(lines, batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows, bad = split_classified(classified)
            (
                bad.repartition(n_pending // n_batches // FILES_PER_TASK + 1, "file_id").write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("file_id")
                .parquet(quarantine_dir)
            )
            (
                rows.hint("rebalance", "file_id").write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("file_id")
                .parquet(table_dir)
            )
            register_files(batch, table_dir)
        finally:
            classified.unpersist()
        if on_batch is not None:
            on_batch(b)
    return n_pending
