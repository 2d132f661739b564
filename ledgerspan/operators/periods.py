"""Operators that attach calendar periods to ledger rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspan.columns import MONTH, MONTH_INDEX, PERIOD, QUARTER, TRX_DT, TRX_ID, UNKNOWN
from ledgerspan.functions.dates import (
    label_month_index,
    month_label,
    quarter_label,
    quarter_of_month,
    strip_time,
    text_month_index,
    typed_month_index,
)


def with_month_index(df: DataFrame, date_col: str = TRX_DT, name: str = MONTH_INDEX) -> DataFrame:
    """Add the month index of each row's transaction date (null when undated).

    Text dates are parsed as ``M/d/yyyy``; date and timestamp columns are used
    directly. A column named ``period`` holds month labels, as in the month
    store, so filters on the index choose its partitions.
    """
    if date_col == PERIOD:
        return df.withColumn(name, label_month_index(F.col(date_col)))
    if _is_date(df, date_col):
        return df.withColumn(name, typed_month_index(F.col(date_col)))
    return df.withColumn(name, text_month_index(F.col(date_col)))


def _is_date(df: DataFrame, date_col: str) -> bool:
    return isinstance(df.schema[date_col].dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))


def rows_in_months(df: DataFrame, first: int | None, last: int, date_col: str = TRX_DT) -> DataFrame:
    """Rows dated from month index ``first`` (no lower bound if null) through ``last``.

    A date or timestamp column is compared with the first days of months, so a
    file scan can skip what lies outside.
    """
    if _is_date(df, date_col):
        day = lambda month: F.lit(dt.date(month // 12, month % 12 + 1, 1)).cast(df.schema[date_col].dataType)
        within = F.col(date_col) < day(last + 1)
        return df.where(within if first is None else within & (F.col(date_col) >= day(first)))
    index = F.col("__month_index")
    within = index <= last if first is None else index.between(first, last)
    return with_month_index(df, date_col, "__month_index").where(within).drop("__month_index")


def strip_time_of_day(ledger: DataFrame) -> DataFrame:
    """TRX_ID, TRX_DT and the date part of TRX_DT (``day_text``) for every row."""
    return ledger.select(TRX_ID, TRX_DT, strip_time(F.col(TRX_DT)).alias("day_text"))


def month_labels(ledger: DataFrame, date_col: str = TRX_DT) -> DataFrame:
    """TRX_ID, the date column and the month label of every row, null when undated."""
    idx = F.col("__month_index")
    return with_month_index(ledger, date_col, "__month_index").select(
        TRX_ID, date_col, month_label(idx).alias(MONTH)
    )


def quarter_labels(ledger: DataFrame, date_col: str = TRX_DT) -> DataFrame:
    """TRX_ID, the date column and the quarter label of every row, null when undated."""
    idx = F.col("__month_index")
    return with_month_index(ledger, date_col, "__month_index").select(
        TRX_ID, date_col, quarter_label(quarter_of_month(idx)).alias(QUARTER)
    )


def ledger_with_periods(ledger: DataFrame, date_col: str = TRX_DT) -> DataFrame:
    """All ledger columns plus ``month`` and ``quarter`` labels, UNKNOWN when undated."""
    tmp = "__month_index"
    df = with_month_index(ledger, date_col, tmp)
    idx = F.col(tmp)
    return df.withColumns(
        {
            MONTH: F.coalesce(month_label(idx), F.lit(UNKNOWN)),
            QUARTER: F.coalesce(quarter_label(quarter_of_month(idx)), F.lit(UNKNOWN)),
        }
    ).drop(tmp)


def undated_rows(ledger: DataFrame, date_col: str = TRX_DT) -> DataFrame:
    """Ledger rows whose date cannot be placed in any period, columns unchanged."""
    tmp = "__month_index"
    return with_month_index(ledger, date_col, tmp).where(F.col(tmp).isNull()).drop(tmp)


def distinct_periods(ledger: DataFrame, date_col: str = TRX_DT) -> DataFrame:
    """Distinct (freq, period) present in the ledger, UNKNOWN included.

    The distinct months are found first; each task collapses its rows to at
    most one row per month before the shuffle, so the quarters are derived from
    a table with one row per month.
    """
    months = with_month_index(ledger, date_col).select(MONTH_INDEX).distinct()
    idx = F.col(MONTH_INDEX)
    month_rows = months.select(
        F.lit(MONTH).alias("freq"), F.coalesce(month_label(idx), F.lit(UNKNOWN)).alias("period")
    )
    quarter_rows = months.select(
        F.lit(QUARTER).alias("freq"),
        F.coalesce(quarter_label(quarter_of_month(idx)), F.lit(UNKNOWN)).alias("period"),
    ).distinct()
    return month_rows.unionByName(quarter_rows)
