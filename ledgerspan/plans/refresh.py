"""Bringing the monthly reports of an earlier run up to date, without redoing all of them.

Rows that loaded since then name the periods to redo. Only those periods' rows are
read again and summed; where the ledger is stored by month, only their partitions.
Their report files are replaced one by one, and all other files stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspan.columns import LOAD_TS, MONTH, MONTH_INDEX, TRX_DT
from ledgerspan.operators.periods import with_month_index
from ledgerspan.operators.reports import report_all
from ledgerspan.plans.runs import write_mode_reports

# Stands for undated rows, which form a period too.
_UNDATED = -1


def _moment(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _month(rows: DataFrame, date_col: str) -> DataFrame:
    return with_month_index(rows, date_col).withColumn(MONTH_INDEX, F.coalesce(MONTH_INDEX, F.lit(_UNDATED)))


def rows_of_periods(ledger: DataFrame, touched: DataFrame, date_col: str = TRX_DT) -> DataFrame:
    """The ledger's rows in the periods of the ``touched`` rows; undated rows are one period.

    The periods reach the scan as one value, so it can choose partitions by them while the query runs.
    """
    periods = _month(touched, date_col).agg(F.collect_set(MONTH_INDEX)).scalar()
    return _month(ledger, date_col).where(F.array_contains(periods, F.col(MONTH_INDEX))).drop(MONTH_INDEX)


def refreshed_reports(ledger: DataFrame, since: dt.datetime, until: dt.datetime, date_col: str = TRX_DT) -> DataFrame:
    """Monthly report rows, as of ``until``, of every period that got a row after ``since``."""
    loaded = ledger.where(F.col(LOAD_TS) <= _moment(until))
    return report_all(rows_of_periods(loaded, loaded.where(F.col(LOAD_TS) > _moment(since)), date_col), MONTH, date_col)


def refresh_report_files(
    ledger: DataFrame,
    out_dir: str,
    rows_dir: str,
    since: dt.datetime,
    until: dt.datetime,
    run_ts: dt.datetime,
    prefix: str | None = None,
    date_col: str = TRX_DT,
) -> DataFrame:
    """Replace the monthly report files under ``out_dir`` that rows loaded after ``since`` have changed.

    ``run_ts`` and ``prefix`` are those of the run that wrote the files, as they
    name the folders. Returns the rows of the replaced reports from the table
    kept in ``rows_dir``.
    """
    rows = refreshed_reports(ledger, since, until, date_col).withColumn("freq", F.lit(MONTH))
    return write_mode_reports(rows, out_dir, rows_dir, "all", run_ts, prefix).drop("freq")
