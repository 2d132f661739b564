"""The ledger stored by month, and the refresh of report files that new rows change."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import rows
from ledgerspan.operators import filters, reports
from ledgerspan.plans import month_store, refresh
from ledgerspan.plans.runs import write_mode_reports

SINCE, UNTIL = dt.datetime(2019, 6, 1), dt.datetime(2019, 7, 1)


@pytest.fixture(scope="module")
def ledger(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/bal_ledger.parquet")


@pytest.fixture(scope="module")
def store(spark, ledger, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store") / "ledger")
    month_store.load_batches(ledger, folder)
    return folder


def _partitions_read(df):
    """Partitions that the scans of an executed query opened."""
    df.collect()
    found, plans = [], [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif kind == "FileSourceScanExec":
            found.append(plan.metrics().apply("numPartitions").value())
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return found


def test_store_holds_every_row_once_however_often_a_batch_loads(spark, ledger, store):
    again = ledger.where((F.year("LOAD_TS") == 2018) & (F.month("LOAD_TS") == 3))
    assert again.count()
    month_store.load_batches(again, store)
    assert rows(month_store.read_store(spark, store), *ledger.columns) == rows(ledger)


def test_reports_read_only_their_months(spark, ledger, store):
    stored = month_store.read_store(spark, store)
    of = lambda *periods: stored.where(F.col("period").isin(*periods)).select("period", "load_month").distinct().count()
    report = month_store.store_range_report(spark, store, "2018M04..2018M06, 2016M01")
    assert _partitions_read(report) == [of("2018M04", "2018M05", "2018M06", "2016M01")]
    assert rows(report) == rows(reports.report_range(ledger, "2018M04..2018M06, 2016M01"))
    last = reports.report_last(stored, "month", dt.date(2019, 4, 15), "period")
    assert _partitions_read(last) == [of("2019M03")]
    assert rows(last) == rows(reports.report_last(ledger, "month", dt.date(2019, 4, 15)))
    assert rows(filters.upto_period(stored, "2015Q2", "period"), "TRX_ID") == rows(filters.upto_period(ledger, "2015Q2"), "TRX_ID")


def test_refresh_reads_only_changed_months(ledger, store, spark):
    stored = month_store.read_store(spark, store)
    refreshed = refresh.refreshed_reports(stored, SINCE, UNTIL, "period")
    assert rows(refreshed) == rows(refresh.refreshed_reports(ledger, SINCE, UNTIL))
    assert min(_partitions_read(refreshed)) < stored.select("period", "load_month").distinct().count()


def _files(folder):
    found = {p.parent.name: (p.read_bytes(), p.stat().st_mtime_ns, p.stat().st_ino) for p in Path(folder).glob("*/part-00000.csv")}
    return {name.split("-")[1].split("_")[0]: state for name, state in found.items()}


def test_refresh_replaces_only_changed_report_files(ledger, scratch):
    out, run = os.path.join(scratch, "reports"), dt.datetime(2019, 6, 1, 6)
    month_rows = lambda moment: reports.report_as_loaded_at(ledger, moment)
    write_mode_reports(month_rows(SINCE).withColumn("freq", F.lit("month")), out, f"{scratch}/rows", "all", run)
    before = _files(out)
    done = refresh.refresh_report_files(ledger, out, f"{scratch}/new", SINCE, UNTIL, run)
    after, changed = _files(out), {r["period"] for r in done.select("period").distinct().collect()}
    assert changed and changed < set(after)
    assert {p for p in after if after[p] != before.get(p)} == changed
    kept = month_rows(SINCE).where(~F.col("period").isin(*changed))
    assert rows(done.unionByName(kept)) == rows(month_rows(UNTIL))
    # The files equal those of a whole run.
    write_mode_reports(month_rows(UNTIL).withColumn("freq", F.lit("month")), f"{scratch}/whole", f"{scratch}/whole-rows", "all", run)
    assert {p: s[0] for p, s in _files(f"{scratch}/whole").items()} == {p: s[0] for p, s in after.items()}


def test_refresh_without_new_rows(ledger, scratch):
    later = dt.datetime(2030, 1, 1)
    assert refresh.refresh_report_files(ledger, f"{scratch}/reports", f"{scratch}/rows", later, later, later).count() == 0


def test_date_bounds_reach_the_scan(spark, scratch):
    days = spark.range(900).select(F.date_add(F.lit("2017-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    for name, kind in (("date", "date"), ("ntz", "timestamp_ntz"), ("ts", "timestamp")):
        days.select(F.col("day").cast(kind).alias("day")).write.parquet(f"{scratch}/{name}")
        found = filters.period_span(spark.read.parquet(f"{scratch}/{name}"), "2018M01", "2018M02", "day")
        plan = found._jdf.queryExecution().executedPlan().toString()
        pushed = plan[plan.index("PushedFilters") :]
        assert "LessThan(day,2018-03-01" in pushed and "GreaterThanOrEqual(day,2018-01-01" in pushed
        assert found.count() == 59
