"""Ready-to-run jobs over a folder of ledger tables.

Every function takes a SparkSession and a folder holding the Parquet tables
``bal_ledger``, ``report_requests``, ``ledger_files`` (the landing listing)
and ``ledger_file_lines`` (the text lines of the landing extracts), plus
keyword parameters with the defaults documented below, and returns a
DataFrame. Jobs that write report folders put them under ``out_dir``, which
defaults to a fresh folder below the session's ``spark.checkpoint.dir``.

Default parameters describe one example run: a run date of 2019-04-15 and the
range expression ``2017Q1, 2017M01-2018M03, 2018M04..2018M06``.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspan.columns import DIST, GROUP_KEYS, MONTH, PERIOD, QUARTER, TOTAL
from ledgerspan.functions.money import total_text
from ledgerspan.operators import calendar, extracts, filters, periods, reports, requests, totals
from ledgerspan.plans import extract_index, landing
from ledgerspan.plans.runs import run_requests, write_mode_reports
from ledgerspan.sinks.report_files import read_report_file, read_report_folders, read_report_rows, write_reports
from ledgerspan.sources import csv_lines, extract_types
from ledgerspan.sources import landing as landing_src

_log = logging.getLogger(__name__)

DEFAULT_AS_OF = _dt.date(2019, 4, 15)
DEFAULT_RUN_TS = _dt.datetime(2019, 4, 15, 6, 0)
DEFAULT_RANGE = "2017Q1, 2017M01-2018M03, 2018M04..2018M06"
DEFAULT_LOAD_CUTOFF = _dt.datetime(2018, 12, 31, 23, 59, 59)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _ledger(spark, tables_dir):
    return table(spark, tables_dir, "bal_ledger")


def _requests(spark, tables_dir):
    return table(spark, tables_dir, "report_requests")


def _listing(spark, tables_dir):
    return table(spark, tables_dir, "ledger_files")


def _lines(spark, tables_dir):
    return table(spark, tables_dir, "ledger_file_lines")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the session's checkpoint directory (shared by all executors)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{base.rstrip('/')}/ledgerspan/{name}-{uuid.uuid4().hex}"


# -- landing listing and extracts ------------------------------------------------


def ready_file_list(spark, tables_dir):
    return landing_src.ready_files(_listing(spark, tables_dir))


def not_ready_files(spark, tables_dir):
    return landing_src.not_ready_files(_listing(spark, tables_dir))


def ledger_csv_rows(spark, tables_dir):
    return csv_lines.write_parsed(_lines(spark, tables_dir), work_dir(spark, "csv_rows"))


def csv_quarantine_lines(spark, tables_dir):
    return csv_lines.quarantine_lines(_lines(spark, tables_dir))


def ready_ledger_rows(spark, tables_dir, types=None):
    """Typed rows of the ready extracts; ``types`` declares column types other than the ledger's."""
    ready = csv_lines.lines_of_files(_lines(spark, tables_dir), landing_src.ready_files(_listing(spark, tables_dir)))
    return csv_lines.write_parsed(ready, work_dir(spark, "ready_rows"), types)


def extract_intake_summary(spark, tables_dir):
    return extracts.intake_summary(_listing(spark, tables_dir), _lines(spark, tables_dir))


def repeated_deliveries(spark, tables_dir):
    return extracts.repeated_deliveries(_listing(spark, tables_dir), _lines(spark, tables_dir))


def inferred_extract_schema(spark, tables_dir):
    """The type of every column over all ready extracts."""
    ready = csv_lines.lines_of_files(_lines(spark, tables_dir), landing_src.ready_files(_listing(spark, tables_dir)))
    return extract_types.inferred_types(ready)


def report_source_files(spark, tables_dir):
    """The ready extracts that feed each monthly report."""
    return extract_index.source_files(ready_ledger_rows(spark, tables_dir), _listing(spark, tables_dir))


def ledger_extract_reconciliation(spark, tables_dir):
    """Monthly balances on which the ledger and the ready extracts disagree."""
    return reports.ledger_differences(_ledger(spark, tables_dir), ready_ledger_rows(spark, tables_dir))


def csv_header_check(spark, tables_dir):
    return csv_lines.header_check(_listing(spark, tables_dir), _lines(spark, tables_dir))


def ready_file_reports(
    spark, tables_dir, mode: str = "all", freq: str = MONTH, as_of=DEFAULT_AS_OF, out_dir=None, run_ts=DEFAULT_RUN_TS
):
    ready = ready_ledger_rows(spark, tables_dir)
    rows = landing.report_of(ready, mode, freq, as_of, totals.ledger_tasks(ready))
    return _written_reports(spark, rows, freq, mode, out_dir, run_ts).drop("freq")


# -- periods and filters ---------------------------------------------------------


def strip_time_of_day(spark, tables_dir):
    return periods.strip_time_of_day(_ledger(spark, tables_dir))


def month_label(spark, tables_dir):
    return periods.month_labels(_ledger(spark, tables_dir))


def quarter_label(spark, tables_dir):
    return periods.quarter_labels(_ledger(spark, tables_dir))


def ledger_with_periods(spark, tables_dir):
    return periods.ledger_with_periods(_ledger(spark, tables_dir))


def undated_ledger_rows(spark, tables_dir):
    return periods.undated_rows(_ledger(spark, tables_dir))


def distinct_periods(spark, tables_dir):
    return periods.distinct_periods(_ledger(spark, tables_dir))


def total_text_format(spark, tables_dir):
    return _ledger(spark, tables_dir).select("TRX_ID", "BAL_AMT", total_text(F.col("BAL_AMT")).alias("amount_text"))


def single_period_filter(spark, tables_dir, period: str = "2018M04"):
    return filters.single_period(_ledger(spark, tables_dir), period)


def upto_period_filter(spark, tables_dir, period: str = "2018Q1"):
    return filters.upto_period(_ledger(spark, tables_dir), period)


def period_span_filter(spark, tables_dir, first: str = "2017Q3", last: str = "2018Q2"):
    return filters.period_span(_ledger(spark, tables_dir), first, last)


# -- requests and calendar -----------------------------------------------------------


def last_closed_periods(spark, tables_dir):
    return requests.last_closed_periods(_requests(spark, tables_dir))


def range_terms(spark, tables_dir):
    return calendar.range_terms(_requests(spark, tables_dir))


def rejected_range_terms(spark, tables_dir):
    return calendar.rejected_range_terms(_requests(spark, tables_dir))


def report_calendar(spark, tables_dir):
    return calendar.report_calendar(_requests(spark, tables_dir))


def request_validation(spark, tables_dir):
    return calendar.request_validation(_requests(spark, tables_dir))


def request_report_names(spark, tables_dir):
    return requests.request_report_names(_requests(spark, tables_dir), _ledger(spark, tables_dir))


def empty_range_entries(spark, tables_dir, out_dir=None):
    """Range entries without ledger rows; each gets a header-only report file."""
    work = work_dir(spark, "empty_range_entries")
    asked = _requests(spark, tables_dir)
    requests.empty_range_entries(asked, _ledger(spark, tables_dir)).write.parquet(f"{work}/entries")
    empty = spark.read.parquet(f"{work}/entries")
    names = requests.request_entry_names(asked).join(empty, ["request_id", PERIOD], "left_semi").select("report_name")
    no_rows = spark.createDataFrame([], "report_name string, TRX_ISO_CNTRY_CD string, DIST_ID bigint, BAL_TYPE_ID int, TOTAL string")
    write_reports(no_rows, out_dir or f"{work}/reports", names=names)
    return empty


# -- reports ---------------------------------------------------------------------


def _written_reports(spark, rows, freq, mode, out_dir, run_ts, entries=None):
    """Write the reports under ``out_dir`` and return their rows, which are computed once."""
    work = work_dir(spark, f"{mode}_reports")
    rows = rows if freq is None else rows.withColumn("freq", F.lit(freq))
    return write_mode_reports(rows, out_dir or f"{work}/reports", f"{work}/rows", mode, run_ts, entries=entries)


def _closed_report(spark, tables_dir, mode, freq, as_of, out_dir, run_ts):
    ledger = _ledger(spark, tables_dir)
    rows = landing.report_of(ledger, mode, freq, as_of, totals.ledger_tasks(ledger))
    entry = spark.createDataFrame([(freq, reports.last_closed(freq, as_of)[0])], "freq string, period string")
    return _written_reports(spark, rows, freq, mode, out_dir, run_ts, entry).drop("freq")


def last_closed_month_report(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir=None, run_ts=DEFAULT_RUN_TS):
    return _closed_report(spark, tables_dir, "last", MONTH, as_of, out_dir, run_ts)


def last_closed_quarter_report(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir=None, run_ts=DEFAULT_RUN_TS):
    return _closed_report(spark, tables_dir, "last", QUARTER, as_of, out_dir, run_ts)


def upto_month_report(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir=None, run_ts=DEFAULT_RUN_TS):
    return _closed_report(spark, tables_dir, "upto", MONTH, as_of, out_dir, run_ts)


def upto_quarter_report(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir=None, run_ts=DEFAULT_RUN_TS):
    return _closed_report(spark, tables_dir, "upto", QUARTER, as_of, out_dir, run_ts)


def all_months_report(spark, tables_dir, out_dir=None, run_ts=DEFAULT_RUN_TS):
    ledger = _ledger(spark, tables_dir)
    rows = reports.report_all(ledger, MONTH, tasks=totals.ledger_tasks(ledger))
    return _written_reports(spark, rows, MONTH, "all", out_dir, run_ts).drop("freq")


def all_quarters_report(spark, tables_dir, out_dir=None, run_ts=DEFAULT_RUN_TS):
    ledger = _ledger(spark, tables_dir)
    rows = reports.report_all(ledger, QUARTER, tasks=totals.ledger_tasks(ledger))
    return _written_reports(spark, rows, QUARTER, "all", out_dir, run_ts).drop("freq")


def all_months_and_quarters_report(spark, tables_dir, out_dir=None, run_ts=DEFAULT_RUN_TS):
    ledger = _ledger(spark, tables_dir)
    rows = reports.report_all_months_and_quarters(ledger, tasks=totals.ledger_tasks(ledger))
    return _written_reports(spark, rows, None, "all", out_dir, run_ts).select(rows.columns)


def range_report(spark, tables_dir, expr: str = DEFAULT_RANGE, out_dir=None, run_ts=DEFAULT_RUN_TS):
    entries = reports.range_entries(spark, expr)
    ledger = _ledger(spark, tables_dir)
    rows = reports.report_entries(ledger, entries, tasks=totals.ledger_tasks(ledger))
    return _written_reports(spark, rows, None, "range", out_dir, run_ts, entries).drop("freq")


def _run(ledger, asked, out_dir, rows_dir=None):
    """Write every report of every valid request; invalid requests are logged."""
    result = run_requests(ledger, asked, out_dir, rows_dir=rows_dir)
    if result.invalid_requests:
        _log.warning("invalid report requests: %s", result.invalid_requests)
    return result


def extracts_to_report_files(spark, tables_dir, out_dir=None):
    """Serve every valid request from the ready extracts, and return what the written report files hold."""
    out_dir = out_dir or work_dir(spark, "extract_reports")
    result = _run(ready_ledger_rows(spark, tables_dir), _requests(spark, tables_dir), out_dir)
    return read_report_rows(spark, out_dir, result.published)


def text_id_extract_reports(spark, tables_dir, out_dir=None, run_ts=DEFAULT_RUN_TS):
    """All monthly reports of the ready extracts, with distributor ids kept as text."""
    ready = ready_ledger_rows(spark, tables_dir, {DIST: "string"})
    rows = landing.report_of(ready, "all", MONTH, None, totals.ledger_tasks(ready))
    return _written_reports(spark, rows, MONTH, "all", out_dir, run_ts).drop("freq")


def requested_reports(spark, tables_dir, out_dir=None):
    """Write every report of every valid request and return the rows."""
    work = work_dir(spark, "requested_reports")
    _run(_ledger(spark, tables_dir), _requests(spark, tables_dir), out_dir or f"{work}/reports", f"{work}/rows")
    return spark.read.parquet(f"{work}/rows").select("request_id", "path", PERIOD, *GROUP_KEYS, TOTAL)


def report_folder_listing(spark, tables_dir, out_dir=None):
    """Every report folder that a run over all requests leaves, with its file's row count and header.

    Folders that are missing or that nobody asked for are logged.
    """
    out_dir = out_dir or work_dir(spark, "report_folders")
    ledger, asked = _ledger(spark, tables_dir), _requests(spark, tables_dir)
    run_requests(ledger, asked, out_dir)
    found = read_report_folders(spark, out_dir)
    expected = requests.request_report_names(asked, ledger).select("report_name").distinct()
    both = expected.withColumn("asked", F.lit(True)).join(found.select("report_name", F.lit(True).alias("found")), "report_name", "full")
    for row in both.where("asked is null or found is null").toLocalIterator():
        _log.warning("report folder %s is %s", row["report_name"], "missing" if row["asked"] else "not asked for")
    return found


def balance_rollforward(spark, tables_dir):
    return reports.balance_rollforward(_ledger(spark, tables_dir))


def year_to_date_reports(spark, tables_dir):
    return reports.year_to_date(_ledger(spark, tables_dir))


def open_balance_origins(spark, tables_dir, as_of=_dt.date(2019, 7, 1)):
    return reports.open_balance_origins(_ledger(spark, tables_dir), as_of)


def double_loaded_postings(spark, tables_dir):
    return reports.double_loaded_postings(_ledger(spark, tables_dir))


def balance_totals(spark, tables_dir):
    return totals.balance_totals(_ledger(spark, tables_dir))


def report_sort_order(spark, tables_dir):
    return totals.with_positions(reports.report_all(_ledger(spark, tables_dir), MONTH))


def upto_month_backfill(spark, tables_dir, first: str = "2018M01", last: str = "2018M12"):
    return reports.upto_backfill(_ledger(spark, tables_dir), first, last)


def upto_quarter_backfill(spark, tables_dir, first: str = "2017Q1", last: str = "2018Q4"):
    return reports.upto_backfill(_ledger(spark, tables_dir), first, last)


def report_as_loaded_at(spark, tables_dir, load_cutoff=DEFAULT_LOAD_CUTOFF):
    return reports.report_as_loaded_at(_ledger(spark, tables_dir), load_cutoff)


def late_row_restatement(spark, tables_dir, grace_days: int = 5):
    return reports.late_row_restatement(_ledger(spark, tables_dir), grace_days)


def period_control_totals(spark, tables_dir):
    return reports.period_control_totals(_ledger(spark, tables_dir))


def quarter_month_reconciliation(spark, tables_dir):
    return reports.quarter_month_reconciliation(_ledger(spark, tables_dir))


def report_size_estimate(spark, tables_dir):
    return reports.report_size_estimate(_ledger(spark, tables_dir))


# -- report files ---------------------------------------------------------------


def report_csv_file(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir: str | None = None):
    """Write the last closed month's report as one CSV file and return its lines."""
    out_dir = out_dir or work_dir(spark, "report_csv_file")
    report = reports.report_last(_ledger(spark, tables_dir), MONTH, as_of)
    label = reports.last_closed(MONTH, as_of)[0]
    name = f"REPORT_last_MONTH-{label}"
    names = spark.createDataFrame([(name,)], "report_name string")
    write_reports(report.withColumn("report_name", F.lit(name)), out_dir, "report_name", names)
    return read_report_file(spark, f"{out_dir}/{name}")
