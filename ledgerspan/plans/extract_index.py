"""Which months each extract holds, so that a report opens only the files that feed it.

The index has one row for each file: its path, the months its rows are dated in and
whether it has undated rows. It is kept as a table beside the landing folder and
grows by the files that are not in it yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspan.columns import GROUP_KEYS, MONTH_INDEX, PERIOD, UNKNOWN
from ledgerspan.functions.dates import month_label
from ledgerspan.operators.periods import with_month_index
from ledgerspan.operators.reports import range_entries, report_entries
from ledgerspan.operators.totals import SUM_TYPE, amount_aggregates
from ledgerspan.sources.files import read_ledger_csv
from ledgerspan.sources.landing import list_files, ready_files

INDEX_SCHEMA = "path string, months array<int>, undated boolean"


def source_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Each monthly report's extracts, with the rows and balance that they bring to it.

    ``sole_groups`` counts the report rows that would vanish without the file.
    ``rows`` are ledger rows with their ``file_id``; ``files`` names the paths.
    """
    month = F.coalesce(month_label(F.col(MONTH_INDEX)), F.lit(UNKNOWN)).alias(PERIOD)
    groups = with_month_index(rows).groupBy(MONTH_INDEX, *GROUP_KEYS, "file_id").agg(*amount_aggregates())
    files_of_group = F.count(F.lit(1)).over(Window.partitionBy(MONTH_INDEX, *GROUP_KEYS))
    found = groups.withColumn("sole", (files_of_group == 1).cast("long")).groupBy(MONTH_INDEX, "file_id").agg(
        F.sum("row_count").alias("row_count"), F.sum("amount_sum").cast(SUM_TYPE).alias("amount_sum"), F.sum("sole").alias("sole_groups")
    )
    return found.join(files.select("file_id", "path"), "file_id").select(
        month, "file_id", "path", "row_count", "amount_sum", "sole_groups"
    )


def _read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(index_dir)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).parquet(index_dir)


def index_extracts(spark: SparkSession, root: str, index_dir: str) -> DataFrame:
    """Add the ready extracts under ``root`` that the index lacks, and return the index.

    Only their rows are read, once.
    """
    ready = ready_files(list_files(spark, root)).select("file_id", "path")
    new = ready.join(_read_index(spark, index_dir), "path", "left_anti")
    paths = [row["path"] for row in new.select("path").collect()]
    if paths:
        months = with_month_index(read_ledger_csv(spark, paths)).groupBy("file_id").agg(
            F.sort_array(F.collect_set(MONTH_INDEX)).alias("months"), F.bool_or(F.col(MONTH_INDEX).isNull()).alias("undated")
        )
        # Files without rows are listed too, so they are not read again.
        found = new.join(months, "file_id", "left").select(
            "path", F.coalesce("months", F.array().cast("array<int>")).alias("months"), F.coalesce("undated", F.lit(False)).alias("undated")
        )
        found.write.mode("append").parquet(index_dir)
    return _read_index(spark, index_dir)


def files_of_months(index: DataFrame, months: DataFrame) -> list[str]:
    """Paths of the indexed files that hold any of the months (column ``month``, month indexes)."""
    wanted = months.agg(F.collect_set("month")).scalar()
    return [row["path"] for row in index.where(F.arrays_overlap("months", wanted)).select("path").distinct().collect()]


def indexed_range_report(spark: SparkSession, root: str, index_dir: str, expr: str) -> DataFrame:
    """The reports of a range expression over the ready extracts, opening only the files that hold its months."""
    entries = range_entries(spark, expr)
    months = entries.select(F.explode(F.sequence("first_month", "last_month")).alias("month"))
    paths = files_of_months(index_extracts(spark, root, index_dir), months)
    return report_entries(read_ledger_csv(spark, paths), entries).drop("freq")
