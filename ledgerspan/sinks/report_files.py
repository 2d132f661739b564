"""Writing reports as one headered CSV file per report folder.

All reports of a run are written by one Spark job: each report gets a header
row, rows are dealt out to tasks in file order, as many tasks as their number
asks for, sorted there and rendered to CSV text with built-in expressions. The
job writes into a private staging folder; each report is then published by
renaming its one data file into ``<out>/<report name>/``, atomically replacing the data file of
an earlier run of the same report. A reader never sees a half-written report,
and rerunning a run after a stop replaces that run's reports and leaves other
folders, and any other files, alone.

A report lies in one task, next to others, unless it is too large to be sorted there.
Such a report is sorted in pieces by many tasks. One task then reads the pieces in their order and writes them to the report's file, which takes no
more memory however long the report is.

Header-only files for reports without rows come out of the same job: the
header rows are generated from the names of the reports found and expected.
"""

from __future__ import annotations

import urllib.parse
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerspan.columns import GROUP_KEYS, LEDGER_TYPES, REPORT_ORDER, TOTAL
from ledgerspan.functions.csvtext import csv_field, quote_count, split_fields, unquote
from ledgerspan.operators.totals import task_count
from ledgerspan.sources.files import normalized_path, with_line_numbers
from ledgerspan.sources.records import read_records

FILE_COLUMNS = (*GROUP_KEYS, TOTAL)
HEADER = ",".join(FILE_COLUMNS)
DATA_FILE = "part-00000.csv"
STAGING = "_staging-"
#: Reports with more rows are sorted in pieces. A task sorts about half as many rows.
LARGE_REPORT = 1_000_000
#: Rows that are read back are numbered in blocks of this many lines.
BLOCK_LINES = 100_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _field(reports: DataFrame, name: str) -> Column:
    """A CSV field. Numbers never need quotes."""
    column = F.col(name)
    return csv_field(column) if reports.schema[name].dataType == StringType() else F.coalesce(column.cast("string"), F.lit(""))


def _write_pieces(reports: DataFrame, name_col: str, counts: dict[str, int], folder: str) -> None:
    """Header and rows of every report in file order, in a folder for each report.

    ``counts`` has the number of rows of every report, those without rows included.
    Rows are dealt out by report, and those of a large report by file order too. They
    are then sorted once, which also brings together rows that several requests share.
    Reports are numbered for it, as their names are long and begin alike.
    """
    spark = reports.sparkSession
    names = sorted(counts)
    numbers = spark.createDataFrame(list(enumerate(names)), f"__report int, `{name_col}` string")
    number = F.col("__report")
    data = reports.join(F.broadcast(numbers), name_col).select("__report", F.lit(1).alias("__kind"), *FILE_COLUMNS)
    header = numbers.select(
        "__report", F.lit(0).alias("__kind"), *[F.lit(None).cast(reports.schema[c].dataType).alias(c) for c in FILE_COLUMNS]
    )
    large = [i for i, name in enumerate(names) if counts[name] > LARGE_REPORT]
    cuts = {f"__cut_{c}": F.when(number.isin(large), F.col(c)) for c in REPORT_ORDER} if large else {}
    tasks = task_count(spark, sum(counts.values()), LARGE_REPORT // 2)
    dealt = header.unionByName(data).withColumns(cuts).repartitionByRange(tasks, "__report", *cuts)
    order = ["__report", *cuts, "__kind", *REPORT_ORDER]
    line = F.when(F.col("__kind") == 0, F.lit(HEADER)).otherwise(F.concat_ws(",", *[_field(reports, c) for c in FILE_COLUMNS]))
    (
        dealt.groupBy(*order)
        .agg(F.first(TOTAL).alias(TOTAL))
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
        .select("__report", line.alias("value"))
        .write.option("lineSep", "\n")
        .partitionBy("__report")
        .text(folder)
    )
    fs, _ = _fs(spark, folder)
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        named = pool.map(
            lambda item: fs.rename(Path(folder, f"__report={item[0]}"), Path(folder, f"report={urllib.parse.quote(item[1], safe='')}")),
            enumerate(names),
        )
        if not all(named):
            raise RuntimeError(f"reports are missing in {folder}")


def _join_pieces(spark: SparkSession, pieces_dir: str, files_dir: str) -> None:
    """Bring each report into one file: its pieces in the order of their names, or its only piece as it is."""
    fs, pattern = _fs(spark, f"{pieces_dir}/report=*/part-*")
    pieces: dict[str, list[str]] = {}
    for status in fs.globStatus(pattern):
        piece = status.getPath()
        pieces.setdefault(piece.getParent().getName(), []).append(piece.toString())
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(Path(files_dir))

    def join(item):
        folder, paths = item
        if len(paths) == 1:
            fs.rename(Path(paths[0]).getParent(), Path(files_dir, folder))
            return
        texts = [spark.read.option("lineSep", "\n").text(path).select("value") for path in sorted(paths)]
        # A single partition takes over those of the pieces one after the other.
        (
            reduce(DataFrame.union, texts)
            .coalesce(1)
            .write.option("lineSep", "\n")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .text(f"{files_dir}/{folder}")
        )

    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        list(pool.map(join, pieces.items()))


def write_reports(
    reports: DataFrame,
    out_dir: str,
    name_col: str = "report_name",
    names: DataFrame | None = None,
    on_published: Callable[[str], None] | None = None,
    rows_dir: str | None = None,
) -> list[str]:
    """Write each report to ``<out_dir>/<name>/part-00000.csv`` and return the names.

    ``reports`` has the report columns and a name column. ``names`` (one
    column, ``name_col``) lists reports that must exist even without rows; they
    get a header-only file. ``on_published`` is called after each folder is
    published, e.g. for progress tracking.

    The report rows are first written once to a table, so the plan that
    computes them (for example a scan of the whole ledger) runs once; the
    header rows and the files are then built from that table. It is kept, with
    all columns of ``reports``, if ``rows_dir`` names a new folder for it.

    Several requests may ask for the same report. It has one file, with each of
    its groups once.
    """
    spark = reports.sparkSession
    staging = f"{out_dir.rstrip('/')}/{STAGING}{uuid.uuid4().hex}"
    fs, staging_path = _fs(spark, staging)
    try:
        rows = reports if rows_dir else reports.select(name_col, *FILE_COLUMNS)
        rows_dir = rows_dir or f"{staging}/rows"
        rows.write.parquet(rows_dir)
        staged = spark.read.schema(rows.schema).parquet(rows_dir)
        counts = {} if names is None else {row[0]: 0 for row in names.select(name_col).distinct().collect()}
        counts |= {row[0]: row[1] for row in staged.groupBy(name_col).count().collect()}
        _write_pieces(staged, name_col, counts, f"{staging}/pieces")
        _join_pieces(spark, f"{staging}/pieces", f"{staging}/files")
        return publish(spark, f"{staging}/files", out_dir, on_published)
    finally:
        # The staging folder was made by this call, whatever happened since.
        fs.delete(staging_path, True)


PUBLISH_THREADS = 16


def publish(
    spark: SparkSession, staging: str, out_dir: str, on_published: Callable[[str], None] | None = None
) -> list[str]:
    """Move each staged report into its final folder.

    A new report's staged folder is renamed into place in one step. When the
    folder exists (a rerun), its data file is replaced by an atomic rename,
    so a reader sees either the old report or the new one, and nothing else
    in the folder is touched. Renames are metadata operations; a few run at
    a time on the driver.
    """
    fs, staging_path = _fs(spark, staging)
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(Path(out_dir).toUri(), conf)
    fs.mkdirs(Path(out_dir))
    staged = [
        (status.getPath(), urllib.parse.unquote(status.getPath().getName()[len("report="):]))
        for status in fs.listStatus(staging_path)
        if status.isDirectory() and status.getPath().getName().startswith("report=")
    ]

    def move(item):
        source, name = item
        parts = [s.getPath() for s in fs.listStatus(source) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"report {name!r} was staged as {len(parts)} files")
        data_file = Path(source, DATA_FILE)
        fs.rename(parts[0], data_file)
        target = Path(f"{out_dir.rstrip('/')}/{name}")
        if not fs.exists(target) and fs.rename(source, target):
            return name
        fs.mkdirs(target)
        context.rename(data_file, Path(target, DATA_FILE), overwrite)
        return name

    published = []
    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        for name in pool.map(move, staged):
            published.append(name)
            if on_published is not None:
                on_published(name)
    return published


def _report_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(report_name, line_no, line): the records of report files, line breaks in quoted text included."""
    return read_records(spark, paths).select(F.element_at(F.split("path", "/"), -2).alias("report_name"), "line_no", "line")


def read_report_folders(spark: SparkSession, out_dir: str) -> DataFrame:
    """(report_name, row_count, header) of every report folder under ``out_dir``; ``header`` is the file's first line."""
    pattern = f"{out_dir.rstrip('/')}/*/{DATA_FILE}"
    fs, _ = _fs(spark, out_dir)
    if not fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)):
        return spark.createDataFrame([], "report_name string, row_count bigint, header string")
    text = spark.read.option("lineSep", "\n").text(pattern)
    text = text.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("header"), F.monotonically_increasing_id().alias("first"))
    odd = F.sum((quote_count(F.col("header")) % 2).cast("bigint"))
    # One row for each report. The lines are read once more for the headers, which a sum by file would have to sort.
    sums = text.groupBy("file").agg(F.min("first"), F.count(F.lit(1)), odd).collect()
    files = spark.createDataFrame(sums, "file string, first bigint, lines bigint, odd bigint")
    name = F.element_at(F.split(normalized_path(F.col("file")), "/"), -2).alias("report_name")
    found = text.drop("file").join(F.broadcast(files), "first").select(name, (F.col("lines") - 1).alias("row_count"), "header")
    # Only text with a line break leaves a line with an odd number of quotes.
    broken = [row["report_name"] for row in files.where("odd > 0").select(name).collect()]
    if not broken:
        return found
    records = _report_records(spark, [f"{out_dir.rstrip('/')}/{name}/{DATA_FILE}" for name in broken])
    counted = records.groupBy("report_name").agg((F.count(F.lit(1)) - 1).alias("records"))
    return found.join(F.broadcast(counted), "report_name", "left").select(
        "report_name", F.coalesce("records", "row_count").alias("row_count"), "header"
    )


def read_report_rows(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    """Data rows of the named reports as their files hold them: report_name, file_row (from 1) and the file's columns.

    Rows are numbered in blocks of lines, so that no task sorts a whole report.
    """
    if not names:
        types = ", ".join(f"{c} {LEDGER_TYPES.get(c, 'string')}" for c in FILE_COLUMNS)
        return spark.createDataFrame([], f"report_name string, file_row bigint, {types}")
    records = _report_records(spark, [f"{out_dir.rstrip('/')}/{name}/{DATA_FILE}" for name in names]).where("line_no > 1")
    records = records.withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES))
    earlier = Window.partitionBy("report_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = records.groupBy("report_name", "block").agg(F.count(F.lit(1)).alias("n"))
    # One row for each block.
    blocks = counts.select("report_name", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = records.repartition(task_count(spark, records.count()), "report_name", "block").join(F.broadcast(blocks), ["report_name", "block"])
    in_block = F.row_number().over(Window.partitionBy("report_name", "block").orderBy("line_no"))
    row = (F.col("before") + in_block).cast("bigint")
    fields = placed.select("report_name", row.alias("file_row"), split_fields(F.col("line")).alias("fields"))
    return fields.select(
        "report_name",
        "file_row",
        *[unquote(F.col("fields")[i]).cast(LEDGER_TYPES.get(c, "string")).alias(c) for i, c in enumerate(FILE_COLUMNS)],
    )


def read_report_file(spark: SparkSession, folder: str) -> DataFrame:
    """(line_no, line) of a report folder's data file, in file order."""
    text = spark.read.option("lineSep", "\n").text(f"{folder.rstrip('/')}/{DATA_FILE}")
    numbered = with_line_numbers(text.select(F.lit(folder).alias("path"), F.col("value").alias("line")))
    return numbered.select("line_no", "line")
