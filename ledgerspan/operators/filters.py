"""Period filters over ledger rows.

Date texts are compared as month indexes, so a filter is a range predicate on one
integer computed from the text; date columns are compared with dates. Undated
rows never pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspan.columns import TRX_DT
from ledgerspan.functions.dates import label_month_span
from ledgerspan.operators.periods import rows_in_months


def single_period(ledger: DataFrame, period: str, date_col: str = TRX_DT) -> DataFrame:
    """Rows dated within one month or quarter, e.g. ``2018M04`` or ``2018Q1``."""
    _, first, last = label_month_span(period)
    return rows_in_months(ledger, first, last, date_col)


def upto_period(ledger: DataFrame, period: str, date_col: str = TRX_DT) -> DataFrame:
    """Rows dated on or before the last day of a month or quarter, no lower bound."""
    _, _, last = label_month_span(period)
    return rows_in_months(ledger, None, last, date_col)


def period_span(ledger: DataFrame, first: str, last: str, date_col: str = TRX_DT) -> DataFrame:
    """Rows dated from the first day of ``first`` through the last day of ``last``."""
    unit_a, lo, _ = label_month_span(first)
    unit_b, _, hi = label_month_span(last)
    if unit_a != unit_b:
        raise ValueError(f"span ends have different units: {first!r}, {last!r}")
    if lo > hi:
        raise ValueError(f"span is reversed: {first!r} after {last!r}")
    return rows_in_months(ledger, lo, hi, date_col)
