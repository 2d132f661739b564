"""A report run: every report of a batch of requests, written to folders.

One Spark plan computes all reports (``requested_reports``); one write job
renders and stores them, header-only files included for range entries
without rows; folders are published one by one. Running the same requests
again (for example after a stop midway) replaces exactly that run's folders,
because folder names are fixed by each request's prefix and submission time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspan.columns import GROUP_KEYS, PERIOD, TOTAL, TRX_DT
from ledgerspan.operators.calendar import request_validation
from ledgerspan.operators.requests import name_at, report_name, request_entry_names, run_time_text
from ledgerspan.operators.totals import ledger_tasks
from ledgerspan.plans.requested import requested_reports
from ledgerspan.sinks.report_files import write_reports


#: A row of the ledger counts in many of the requested reports, so a task takes fewer of them.
REQUESTED_ROWS = 100_000


@dataclass
class RunResult:
    published: list[str]
    invalid_requests: list[int]


def run_requests(
    ledger: DataFrame,
    requests: DataFrame,
    out_dir: str,
    on_published: Callable[[str], None] | None = None,
    date_col: str = TRX_DT,
    rows_dir: str | None = None,
) -> RunResult:
    """Write every report of every valid request; list the invalid requests.

    The report rows, tagged with ``request_id`` and ``path``, are kept as a
    table in ``rows_dir`` if it is given.
    """
    meta = requests.select("request_id", "prefix", run_time_text(F.col("submitted_ts")).alias("run_time"))
    reports = requested_reports(ledger, requests, date_col, ledger_tasks(ledger, REQUESTED_ROWS)).join(F.broadcast(meta), "request_id")
    named = reports.withColumn(
        "report_name", name_at(F.col("prefix"), F.col("path"), F.col("freq"), F.col(PERIOD), F.col("run_time"))
    )
    # Folders fixed by the requests alone; those of "all" requests come from the rows.
    names = request_entry_names(requests).select("report_name")
    published = write_reports(named, out_dir, "report_name", names, on_published, rows_dir)
    invalid = [
        r["request_id"]
        for r in request_validation(requests).where(F.col("path") == "invalid").select("request_id").collect()
    ]
    return RunResult(published=published, invalid_requests=sorted(invalid))


def write_mode_reports(
    rows: DataFrame,
    out_dir: str,
    rows_dir: str,
    mode: str,
    run_ts: _dt.datetime,
    prefix: str | None = None,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Write the reports of one mode, and return their rows from the table kept in ``rows_dir``.

    ``rows`` are report rows with their ``freq``. ``entries`` (``freq`` and
    period) lists reports that get a file even without rows.
    """
    run_time = F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")
    name = report_name(F.lit(prefix).cast("string"), F.lit(mode), F.col("freq"), F.col(PERIOD), run_time).alias("report_name")
    names = None if entries is None else entries.select(name)
    write_reports(rows.select("*", name), out_dir, "report_name", names, rows_dir=rows_dir)
    return rows.sparkSession.read.parquet(rows_dir).select(PERIOD, *GROUP_KEYS, TOTAL, "freq")


def run_report(
    ledger: DataFrame,
    out_dir: str,
    mode: str | None = None,
    freq: str | None = None,
    range_expr: str | None = None,
    as_of: _dt.date | None = None,
    prefix: str | None = None,
    run_ts: _dt.datetime | None = None,
) -> RunResult:
    """One report run: a mode and frequency, or a range expression, written to ``out_dir``.

    ``as_of`` (default today) fixes the last closed period and ``run_ts``
    (default now) names the folders; pass both to make a run repeatable. A
    range expression takes precedence over mode and frequency. Raises
    ValueError when neither a range nor a valid mode and frequency is given.
    """
    as_of = as_of or _dt.date.today()
    run_ts = run_ts or _dt.datetime.now()
    spark = ledger.sparkSession
    request = spark.createDataFrame(
        [(0, run_ts, mode, freq, range_expr, as_of, prefix)],
        "request_id bigint, submitted_ts timestamp_ntz, mode string, freq string, "
        "range_expr string, as_of date, prefix string",
    )
    result = run_requests(ledger, request, out_dir)
    if result.invalid_requests:
        raise ValueError(f"mode must be last, upto or all and freq month or quarter, not {mode!r}/{freq!r}")
    return result
