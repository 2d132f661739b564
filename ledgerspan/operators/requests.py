"""Operators over report requests: run dates, report entries and folder names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspan.columns import MONTH, MONTH_INDEX, PERIOD, TRX_DT
from ledgerspan.functions.dates import (
    last_closed_month,
    last_closed_quarter,
    month_label,
    period_label,
    quarter_label,
)
from ledgerspan.operators.calendar import report_calendar, validation_columns
from ledgerspan.operators.periods import distinct_periods, with_month_index

DEFAULT_PREFIX = "REPORT"


def run_time_text(time):
    """``MM.dd.yyyy-HHmmss.SSS`` from the timestamp's own fields, whatever the session's time zone."""
    text = time.cast("string")
    year, month, day = (F.substring(text, at, n) for at, n in ((1, 4), (6, 2), (9, 2)))
    clock = F.concat(*[F.substring(text, at, 2) for at in (12, 15, 18)])
    return F.concat(month, F.lit("."), day, F.lit("."), year, F.lit("-"), clock, F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0"))


def report_name(prefix, path, unit, period, submitted_ts):
    """``<prefix>_<mode>_<UNIT>-<period>_<MM.dd.yyyy-HHmmss.SSS>``; mode is ``Range`` for range entries."""
    return name_at(prefix, path, unit, period, run_time_text(submitted_ts))


def name_at(prefix, path, unit, period, run_time):
    """As ``report_name``, from the text of the run time."""
    mode = F.when(path == "range", F.lit("Range")).otherwise(path)
    return F.concat(
        F.coalesce(prefix, F.lit(DEFAULT_PREFIX)),
        F.lit("_"),
        mode,
        F.lit("_"),
        F.upper(unit),
        F.lit("-"),
        period,
        F.lit("_"),
        run_time,
    )


def last_closed_periods(requests: DataFrame) -> DataFrame:
    """The last closed month and quarter implied by each request's run date."""
    as_of = F.col("as_of")
    return requests.select(
        "request_id",
        "as_of",
        month_label(last_closed_month(as_of)).alias("last_month"),
        quarter_label(last_closed_quarter(as_of)).alias("last_quarter"),
    )


def validated_requests(requests: DataFrame) -> DataFrame:
    """Requests with their ``path`` and normalised ``freq`` from ``request_validation``."""
    return requests.withColumns(validation_columns())


def fixed_entries(requests: DataFrame) -> DataFrame:
    """Report entries of ``last``, ``upto`` and ``range`` requests.

    Columns: request_id, path, freq, period, first_month (null for no lower
    bound) and last_month. ``all`` requests are excluded: their reports depend
    on the periods present in the ledger.
    """
    v = validated_requests(requests)
    as_of = F.col("as_of")
    freq = F.col("freq")
    closed = F.when(freq == MONTH, last_closed_month(as_of)).otherwise(last_closed_quarter(as_of))
    first_m = F.when(freq == MONTH, closed).otherwise(closed * 3)
    last_m = F.when(freq == MONTH, closed).otherwise(closed * 3 + 2)
    closing = v.where(F.col("path").isin("last", "upto")).select(
        "request_id",
        "path",
        "freq",
        period_label(freq, closed).alias(PERIOD),
        F.when(F.col("path") == "last", first_m).cast("int").alias("first_month"),
        last_m.cast("int").alias("last_month"),
    )
    ranges = report_calendar(requests).select(
        "request_id", F.lit("range").alias("path"), "freq", PERIOD, "first_month", "last_month"
    )
    return closing.unionByName(ranges)


def request_entry_names(requests: DataFrame) -> DataFrame:
    """(request_id, period, report_name) of the reports fixed by the requests alone:
    the closing period of ``last`` and ``upto`` requests and every range entry."""
    v = validated_requests(requests).select("request_id", "path", "prefix", "submitted_ts")
    fixed = fixed_entries(requests).select("request_id", PERIOD, F.col("freq").alias("unit"))
    named = fixed.join(v, "request_id")
    name = report_name(F.col("prefix"), F.col("path"), F.col("unit"), F.col(PERIOD), F.col("submitted_ts"))
    return named.select("request_id", PERIOD, name.alias("report_name"))


def request_report_names(requests: DataFrame, ledger: DataFrame, date_col: str = TRX_DT) -> DataFrame:
    """Output folder name of every report each valid request produces.

    ``<prefix>_<mode>_<UNIT>-<period>_<submitted MM.dd.yyyy-HHmmss.SSS>``, with
    mode ``Range`` for range entries and REPORT when the prefix is null. An
    ``all`` request names one report per period present in the ledger.
    """
    v = validated_requests(requests).select("request_id", "path", "prefix", "submitted_ts", "freq")
    periods = distinct_periods(ledger, date_col).withColumnRenamed("freq", "unit")
    all_requests = v.where(F.col("path") == "all")
    named_all = all_requests.join(periods, all_requests["freq"] == periods["unit"])
    name = report_name(F.col("prefix"), F.col("path"), F.col("unit"), F.col(PERIOD), F.col("submitted_ts"))
    return request_entry_names(requests).unionByName(
        named_all.select("request_id", PERIOD, name.alias("report_name"))
    )


def empty_range_entries(requests: DataFrame, ledger: DataFrame, date_col: str = TRX_DT) -> DataFrame:
    """Range entries with no dated ledger row inside their month span.

    The ledger is reduced to the set of months present (at most one row per
    month per task before the shuffle), which is then matched against the
    months each entry covers.
    """
    entries = report_calendar(requests)
    present = (
        with_month_index(ledger, date_col)
        .where(F.col(MONTH_INDEX).isNotNull())
        .select(F.col(MONTH_INDEX).alias("__month"))
        .distinct()
    )
    covered = entries.select(
        "request_id", PERIOD, F.explode(F.sequence("first_month", "last_month")).alias("__month")
    )
    filled = covered.join(present, "__month", "left_semi").select("request_id", PERIOD).distinct()
    return entries.select("request_id", PERIOD).join(filled, ["request_id", PERIOD], "left_anti")

