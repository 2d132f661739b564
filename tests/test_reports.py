"""Golden reports on a 13-row ledger, range expressions and report invariants."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerspan.operators import reports, totals
from ledgerspan.operators.requests import empty_range_entries

from helpers import ledger_from_csv, rows

GROUP = ("TRX_ISO_CNTRY_CD", "DIST_ID", "BAL_TYPE_ID")

LEDGER = """
TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT,TRX_DT,NOTE
US,10,1,1000.50,11/30/2017 11:59:59 PM,last second of a month
US,10,1,234.25,12/1/2017,no time part
US,10,1,-34.75,1/5/2018 9:00:00 AM,negative amount
US,10,1,0.25,1/20/2018,second row of a group
US,9,1,1234567.80,01/31/2018 00:00:00,padded date; 9 sorts before 10
US,9,2,5.00,1/15/2018,balance type sorts before id
CA,7,1,20.00,2/28/2018,nets to zero over the quarter
CA,7,1,-20.00,3/1/2018,nets to zero over the quarter
CA,8,1,,3/31/2018,only amount is null
,7,1,3.00,3/2/2018,null country
NA,5,2,0.125,4/1/2018,NA is a country; half-even tie
US,10,1,99.00,5/10/2018,open month
US,10,1,1.00,10/1/2018,future month
"""

AS_OF = dt.date(2018, 5, 15)

# (case, period, country, dist, type, total) in report file order within each case.
GOLDEN = [
    ("last month", "2018M04", "NA", 5, 2, "0.12"),
    ("last quarter", "2018Q1", None, 7, 1, "3.00"),
    ("last quarter", "2018Q1", "CA", 7, 1, "0.00"),
    ("last quarter", "2018Q1", "CA", 8, 1, None),
    ("last quarter", "2018Q1", "US", 9, 1, "1234567.80"),
    ("last quarter", "2018Q1", "US", 10, 1, "-34.50"),
    ("last quarter", "2018Q1", "US", 9, 2, "5.00"),
    ("upto month", "2018M04", None, 7, 1, "3.00"),
    ("upto month", "2018M04", "CA", 7, 1, "0.00"),
    ("upto month", "2018M04", "CA", 8, 1, None),
    ("upto month", "2018M04", "NA", 5, 2, "0.12"),
    ("upto month", "2018M04", "US", 9, 1, "1234567.80"),
    ("upto month", "2018M04", "US", 10, 1, "1200.25"),
    ("upto month", "2018M04", "US", 9, 2, "5.00"),
    ("all quarter", "2017Q4", "US", 10, 1, "1234.75"),
    ("all quarter", "2018Q1", None, 7, 1, "3.00"),
    ("all quarter", "2018Q1", "CA", 7, 1, "0.00"),
    ("all quarter", "2018Q1", "CA", 8, 1, None),
    ("all quarter", "2018Q1", "US", 9, 1, "1234567.80"),
    ("all quarter", "2018Q1", "US", 10, 1, "-34.50"),
    ("all quarter", "2018Q1", "US", 9, 2, "5.00"),
    ("all quarter", "2018Q2", "NA", 5, 2, "0.12"),
    ("all quarter", "2018Q2", "US", 10, 1, "99.00"),
    ("all quarter", "2018Q4", "US", 10, 1, "1.00"),
    ("range", "2017M11", "US", 10, 1, "1000.50"),
    ("range", "2017M12", "US", 10, 1, "234.25"),
    ("range", "2017M11..2018M01", "US", 9, 1, "1234567.80"),
    ("range", "2017M11..2018M01", "US", 10, 1, "1200.25"),
    ("range", "2017M11..2018M01", "US", 9, 2, "5.00"),
]


@pytest.fixture(scope="module")
def ledger(spark):
    return ledger_from_csv(spark, LEDGER)


def _ordered(df):
    ordered = df.orderBy("period", *totals.report_order_columns())
    return [(r["period"], r["TRX_ISO_CNTRY_CD"], r["DIST_ID"], r["BAL_TYPE_ID"], r["TOTAL"]) for r in ordered.collect()]


def _golden(case):
    return [g[1:] for g in GOLDEN if g[0] == case]


def test_golden_last_month(ledger):
    assert _ordered(reports.report_last(ledger, "month", AS_OF)) == _golden("last month")


def test_golden_last_quarter(ledger):
    assert _ordered(reports.report_last(ledger, "quarter", AS_OF)) == _golden("last quarter")


def test_golden_upto_month(ledger):
    assert _ordered(reports.report_upto(ledger, "month", AS_OF)) == _golden("upto month")


def test_golden_all_quarters(ledger):
    assert _ordered(reports.report_all(ledger, "quarter")) == _golden("all quarter")


def test_golden_range(ledger):
    got = _ordered(reports.report_range(ledger, "2017M11-2017M12, 2017M11..2018M01, 2018Q3"))
    by_period = {}
    for row in _golden("range"):
        by_period.setdefault(row[0], []).append(row)
    assert got == [row for period in sorted(by_period) for row in by_period[period]]


def test_report_positions_follow_file_order(ledger):
    out = totals.with_positions(reports.report_all(ledger, "quarter"))
    got = [(r["period"], r["position"], r["TRX_ISO_CNTRY_CD"], r["DIST_ID"]) for r in out.orderBy("period", "position").collect()]
    q1 = [g for g in got if g[0] == "2018Q1"]
    assert [g[1] for g in q1] == [1, 2, 3, 4, 5, 6]
    assert [(g[2], g[3]) for g in q1] == [(None, 7), ("CA", 7), ("CA", 8), ("US", 9), ("US", 10), ("US", 9)]


# Range expression -> expected report labels.
RANGES = [
    ("2017Q1", ["2017Q1"]),
    ("2018M01-2018M03", ["2018M01", "2018M02", "2018M03"]),
    ("2018M04..2018M06", ["2018M04..2018M06"]),
    ("2017Q3..2018Q2", ["2017Q3..2018Q2"]),
    ("2017M11-2018M02", ["2017M11", "2017M12", "2018M01", "2018M02"]),
    ("2018M1-2018M2", ["2018M01", "2018M02"]),
    ("2018M01..2018M01", ["2018M01"]),
    ("2018Q1, 2018M02", ["2018Q1", "2018M02"]),
    ("2018Q1, junk", ["2018Q1"]),
    ("2018M03-2018M01", []),
    ("2018M01-2018Q2", []),
    ("2018M13", []),
    ("2018Q5", []),
    ("2018Q0", []),
    ("2018m01", []),
    ("2017M12-2018M01", ["2017M12", "2018M01"]),
    ("2017Q4-2018Q1", ["2017Q4", "2018Q1"]),
    ("2018M1", ["2018M01"]),
    ("2018Q01", ["2018Q1"]),
    ("2018M1..2018M3", ["2018M01..2018M03"]),
    ("2018M01to2018M03", []),
    ("2018Q1,2018Q1", ["2018Q1"]),
    ("  2018M01 ,  2018M02,2018Q1 ", ["2018M01", "2018M02", "2018Q1"]),
    ("", []),
    (" ", []),
    ("2017Q1, 2017M01-2018M03, 2018M04..2018M06", None),
]


def test_empty_range_entries(spark, ledger):
    requests = spark.createDataFrame([(1, "2018Q3, 2018Q1, 2010M01-2010M02")], "request_id bigint, range_expr string")
    got = rows(empty_range_entries(requests, ledger))
    assert got == [(1, "2010M01"), (1, "2010M02"), (1, "2018Q3")]


def test_undated_rows_form_unknown_report(spark):
    ledger = ledger_from_csv(
        spark,
        """
TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT,TRX_DT
US,1,1,1.00,1/5/2018
US,1,1,2.00,n/a
US,1,1,3.00,
""",
    )
    got = rows(reports.report_all(ledger, "month"))
    assert got == [("2018M01", "US", 1, 1, "1.00"), ("UNKNOWN", "US", 1, 1, "5.00")]


def test_invariants(spark, data_dir):
    """Unrounded sums: all periods add up to the ledger, a quarter equals its months,
    ``a..b`` equals the sum of ``a-b``, and a backfill row equals an upto report."""
    ledger = spark.read.parquet(f"{data_dir}/sf0.001/bal_ledger.parquet")
    grand = ledger.agg(F.sum("BAL_AMT")).first()[0]
    controls = reports.period_control_totals(ledger)
    for freq in ("month", "quarter"):
        s = controls.where(F.col("freq") == freq).agg(F.sum("amount_sum"), F.sum("row_count")).first()
        assert s[0] == grand
        assert s[1] == ledger.count()
    recon = reports.quarter_month_reconciliation(ledger)
    assert recon.where(~F.col("matches")).count() == 0

    partials = totals.monthly_partials(ledger)
    entries = spark.createDataFrame(
        [("span", 2018 * 12, 2018 * 12 + 5)] + [(f"m{k}", 2018 * 12 + k, 2018 * 12 + k) for k in range(6)],
        "period string, first_month int, last_month int",
    )
    spans = reports.span_totals(partials, entries, ["period"])
    span = spans.where("period = 'span'").agg(F.sum("amount_sum")).first()[0]
    singles = spans.where("period != 'span'").agg(F.sum("amount_sum")).first()[0]
    assert span == singles

    backfill = reports.upto_backfill(ledger, "2018M01", "2018M06").where("period = '2018M03'").drop("period")
    upto = reports.report_upto(ledger, "month", dt.date(2018, 4, 1)).drop("period")
    assert rows(backfill) == rows(upto)


def test_size_estimate_within_five_percent(data_dir, spark):
    ledger = spark.read.parquet(f"{data_dir}/sf0.01/bal_ledger.parquet")
    est = {r["period"]: r["est_rows"] for r in reports.report_size_estimate(ledger).collect()}
    exact = {r["period"]: r["n"] for r in reports.report_all(ledger, "month").groupBy("period").agg(F.count("*").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for period, n in exact.items():
        assert abs(est[period] - n) <= 0.05 * n, period


def test_late_rows_and_load_cutoff(spark):
    ledger = spark.createDataFrame(
        [
            ("US", 1, 1, Decimal(1), "1/10/2018", dt.datetime(2018, 1, 11)),
            ("US", 1, 1, Decimal(2), "1/20/2018", dt.datetime(2018, 2, 5, 23, 59)),
            ("US", 1, 1, Decimal(4), "1/25/2018", dt.datetime(2018, 2, 6)),
            ("CA", 1, 1, Decimal(8), "1/25/2018", dt.datetime(2018, 3, 1)),
            ("MX", 1, 1, Decimal(16), "2/25/2018", dt.datetime(2018, 3, 1)),
        ],
        "TRX_ISO_CNTRY_CD string, DIST_ID bigint, BAL_TYPE_ID int, BAL_AMT decimal(28,6), TRX_DT string, LOAD_TS timestamp_ntz",
    )
    late = rows(reports.late_row_restatement(ledger, grace_days=5))
    assert late == [("2018M01", "CA", 1, 1, None, "8.00"), ("2018M01", "US", 1, 1, "3.00", "7.00")]
    as_loaded = rows(reports.report_as_loaded_at(ledger, dt.datetime(2018, 2, 6)))
    assert as_loaded == [("2018M01", "US", 1, 1, "7.00")]


def test_positions_across_many_partitions(spark, data_dir):
    ledger = spark.read.parquet(f"{data_dir}/sf0.01/bal_ledger.parquet")
    report = reports.report_all(ledger, "month")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        got = totals.with_positions(report)
        got = {(r["period"], r["TRX_ISO_CNTRY_CD"], r["DIST_ID"], r["BAL_TYPE_ID"]): r["position"] for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    w = Window.partitionBy("period").orderBy(*totals.report_order_columns())
    want = report.withColumn("position", F.row_number().over(w))
    want = {(r["period"], r["TRX_ISO_CNTRY_CD"], r["DIST_ID"], r["BAL_TYPE_ID"]): r["position"] for r in want.collect()}
    assert got == want


def test_load_cutoff_ignores_session_time_zone(spark):
    ledger = spark.createDataFrame(
        [("US", 1, 1, Decimal(1), "1/10/2018", dt.datetime(2018, 2, 6, 0, 0, 0))],
        "TRX_ISO_CNTRY_CD string, DIST_ID bigint, BAL_TYPE_ID int, BAL_AMT decimal(28,6), TRX_DT string, LOAD_TS timestamp_ntz",
    )
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        on = reports.report_as_loaded_at(ledger, dt.datetime(2018, 2, 6)).count()
        before = reports.report_as_loaded_at(ledger, dt.datetime(2018, 2, 5, 23, 59, 59)).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (on, before) == (1, 0)


def test_span_totals_edge_cases(spark, ledger):
    partials = totals.monthly_partials(ledger)
    schema = "period string, first_month int, last_month int"
    # Only an open-ended entry: everything dated through 2018M01, undated rows never count.
    open_only = spark.createDataFrame([("upto", None, 2018 * 12)], schema)
    got = reports.span_totals(partials, open_only, ["period"]).select("period", *GROUP, "amount_sum")
    want = reports.report_upto(ledger, "month", dt.date(2018, 2, 1))
    assert rows(totals.report_rows(got, "period").drop("period")) == rows(want.drop("period"))
    # No entries at all: no rows, no error.
    empty = spark.createDataFrame([], schema)
    assert reports.span_totals(partials, empty, ["period"]).count() == 0
    # Positions of an empty report.
    no_rows = reports.report_all(ledger.where("false"), "month")
    assert totals.with_positions(no_rows).count() == 0


def test_invalid_or_empty_range_gives_no_rows(ledger):
    for expr in ["junk", "", "   ", "2018M13, 2018m01", "2018M03-2018M01"]:
        assert reports.report_range(ledger, expr).count() == 0, expr
