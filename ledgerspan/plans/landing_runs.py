"""The scheduled job over a landing folder: load what became ready, then rewrite the reports it touches.

State lies below one folder: the ledger table with its register of loaded files, the
quarantined lines, and a register of the files whose rows are in the reports. A
run that stops at any point is made good by the next one: files are loaded
once, and loaded files that no report has counted yet are reported then.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspan.columns import MONTH
from ledgerspan.operators.reports import report_all
from ledgerspan.plans.landing import load_ledger_table, loaded_file_ids, read_ledger_table, register_files
from ledgerspan.plans.refresh import rows_of_periods
from ledgerspan.plans.runs import write_mode_reports
from ledgerspan.sources.files import read_lines
from ledgerspan.sources.landing import list_files, ready_files


def run_landing_folder(
    spark: SparkSession, root: str, state_dir: str, out_dir: str, series_ts: dt.datetime, prefix: str | None = None
) -> DataFrame:
    """Bring the monthly reports under ``out_dir`` up to date with the ready extracts under ``root``.

    Returns the rows of the reports that were rewritten. ``series_ts`` and ``prefix``
    name the report folders, so runs that pass the same ones keep one set of reports.
    """
    table_dir, reported_dir = f"{state_dir}/ledger", f"{state_dir}/reported"
    listing = list_files(spark, root)
    new = ready_files(listing).join(loaded_file_ids(spark, table_dir), "file_id", "left_anti")
    paths = [row["path"] for row in new.select("path").collect()]
    if paths:
        load_ledger_table(listing, read_lines(spark, paths).drop("path"), table_dir, f"{state_dir}/quarantine")
    waiting = loaded_file_ids(spark, table_dir).join(loaded_file_ids(spark, reported_dir), "file_id", "left_anti")
    files = spark.createDataFrame([(row["file_id"],) for row in waiting.collect()], "file_id bigint")
    ledger = read_ledger_table(spark, table_dir)
    touched = ledger.join(F.broadcast(files), "file_id", "left_semi")
    rows = report_all(rows_of_periods(ledger, touched), MONTH).withColumn("freq", F.lit(MONTH))
    rewritten = write_mode_reports(rows, out_dir, f"{state_dir}/report-rows-{uuid.uuid4().hex}", "all", series_ts, prefix)
    register_files(files, reported_dir)
    return rewritten.drop("freq")
