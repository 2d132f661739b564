"""Plan shape: one ledger scan per run, no nested-loop joins, no Python evaluation,
pushed-down filters and pruned columns."""

import datetime as dt
from decimal import Decimal

from ledgerspan.operators import reports

from helpers import LEDGER_SCHEMA, rows


def _final_plan(df):
    """The final physical plan after adaptive re-planning (run the query first)."""
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def test_single_report_prunes_columns(spark, data_dir):
    ledger = spark.read.parquet(f"{data_dir}/sf0.01/bal_ledger.parquet")
    df = reports.report_last(ledger, "month", dt.date(2019, 4, 15))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "LOAD_TS" not in plan and "TRX_ID" not in plan
    assert "PythonUDF" not in plan


def test_load_cutoff_is_pushed_down(spark, data_dir):
    ledger = spark.read.parquet(f"{data_dir}/sf0.01/bal_ledger.parquet")
    df = reports.report_as_loaded_at(ledger, dt.datetime(2018, 12, 31, 23, 59, 59))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(LOAD_TS), LessThanOrEqual(LOAD_TS" in plan


def test_year_to_date_adds_up_before_it_spreads_sums_over_reports(spark):
    data = [("US", 1, 1, Decimal("1.00"), "1/5/2018"), ("US", 1, 1, Decimal("2.00"), "3/5/2018"), ("US", 1, 1, None, "3/5/2019"), ("DE", 1, 1, None, "3/6/2018")]
    found = reports.year_to_date(spark.createDataFrame(data, LEDGER_SCHEMA))
    assert rows(found) == [
        ("2018M01", "US", 1, 1, "1.00", "1.00", None),
        ("2018M03", "DE", 1, 1, None, None, None),
        ("2018M03", "US", 1, 1, "2.00", "3.00", None),
        ("2019M03", "DE", 1, 1, None, None, None),
        ("2019M03", "US", 1, 1, None, None, "3.00"),
    ]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("BroadcastHashJoin")]
