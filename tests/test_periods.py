"""Dates, labels, money text and last closed periods on hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspan.functions.dates import (
    label_month_span,
    month_label,
    parse_label,
    quarter_label,
    quarter_of_month,
    strip_time,
    text_month_index,
)
from ledgerspan.functions.money import total_text
from ledgerspan.operators.periods import (
    distinct_periods,
    ledger_with_periods,
    month_labels,
    quarter_labels,
    undated_rows,
)
from ledgerspan.operators.reports import last_closed, report_all
from ledgerspan.operators.requests import last_closed_periods

from helpers import ledger_from_csv

# (date text, month label, quarter label); None means undated.
DATE_CASES = [
    ("1/5/2018 9:00:00 AM", "2018M01", "2018Q1"),
    ("09/30/2018", "2018M09", "2018Q3"),
    ("2/29/2016", "2016M02", "2016Q1"),
    (" 1/5/2018", "2018M01", "2018Q1"),
    ("\t12/31/2019\t23:59", "2019M12", "2019Q4"),
    ("11/30/2017 11:59:59 PM", "2017M11", "2017Q4"),
    ("5/29/2016  ", "2016M05", "2016Q2"),
    ("2/15/2017 1:10:14 AM   note; más texto", "2017M02", "2017Q1"),
    ("2/30/2018", None, None),
    ("2/29/2018", None, None),
    ("13/1/2018", None, None),
    ("0/1/2018", None, None),
    ("1/0/2018", None, None),
    ("1/5/18", None, None),
    ("2018-01-05", None, None),
    ("15.12.2019", None, None),
    ("1/5/20180", None, None),
    ("1/5/2018x", None, None),
    ("n/a", None, None),
    ("N/A", None, None),
    ("?", None, None),
    ("", None, None),
    ("   ", None, None),
    (None, None, None),
]


def test_month_and_quarter_labels(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DATE_CASES], "t string")
    idx = text_month_index(F.col("t"))
    got = df.select("t", month_label(idx).alias("m"), quarter_label(quarter_of_month(idx)).alias("q")).collect()
    expected = {t: (m, q) for t, m, q in DATE_CASES}
    for row in got:
        assert (row["m"], row["q"]) == expected[row["t"]], row["t"]


def test_strip_time(spark):
    cases = [
        ("1/5/2018 9:00:00 AM", "1/5/2018"),
        (" 1/5/2018", "1/5/2018"),
        ("1/15/2018\t16:17", "1/15/2018"),
        ("  ", ""),
        ("", ""),
        ("junk text here", "junk"),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "t string, want string")
    for r in df.select("want", strip_time(F.col("t")).alias("got")).collect():
        assert r["got"] == r["want"]


def test_ledger_with_periods_marks_undated(spark):
    ledger = ledger_from_csv(
        spark,
        """
TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT,TRX_DT
US,1,1,1.00,1/5/2018
US,1,1,1.00,2/30/2018
US,1,1,1.00,
""",
    )
    out = {(r["TRX_DT"], r["month"], r["quarter"]) for r in ledger_with_periods(ledger).collect()}
    assert out == {("1/5/2018", "2018M01", "2018Q1"), ("2/30/2018", "UNKNOWN", "UNKNOWN"), (None, "UNKNOWN", "UNKNOWN")}
    assert undated_rows(ledger).count() == 2
    periods = {(r["freq"], r["period"]) for r in distinct_periods(ledger).collect()}
    assert periods == {("month", "2018M01"), ("quarter", "2018Q1"), ("month", "UNKNOWN"), ("quarter", "UNKNOWN")}


@pytest.mark.parametrize(
    "amount, text",
    [
        ("0.125", "0.12"),
        ("0.135", "0.14"),
        ("-2.675", "-2.68"),
        ("-0.004", "0.00"),
        ("-0.005", "0.00"),
        ("0.015", "0.02"),
        ("5", "5.00"),
        ("9747899988.000000", "9747899988.00"),
        ("1234567890123456789012.5", "1234567890123456789012.50"),
        (None, None),
    ],
)
def test_total_text(spark, amount, text):
    df = spark.createDataFrame([(Decimal(amount) if amount else None,)], "a decimal(28,6)")
    assert df.select(total_text(F.col("a"))).first()[0] == text


LAST_CLOSED = [
    (dt.date(2018, 1, 1), "2017M12", "2017Q4"),
    (dt.date(2018, 3, 31), "2018M02", "2017Q4"),
    (dt.date(2018, 4, 1), "2018M03", "2018Q1"),
    (dt.date(2018, 5, 31), "2018M04", "2018Q1"),
    (dt.date(2018, 12, 31), "2018M11", "2018Q3"),
]


def test_last_closed_periods(spark):
    requests = spark.createDataFrame([(i, d) for i, (d, _, _) in enumerate(LAST_CLOSED)], "request_id bigint, as_of date")
    got = {r["request_id"]: (r["last_month"], r["last_quarter"]) for r in last_closed_periods(requests).collect()}
    for i, (d, m, q) in enumerate(LAST_CLOSED):
        assert got[i] == (m, q)
        assert last_closed("month", d)[0] == m
        assert last_closed("quarter", d)[0] == q


def test_parse_label():
    assert parse_label("2018M4") == ("month", 2018 * 12 + 3)
    assert label_month_span("2018Q2") == ("quarter", 2018 * 12 + 3, 2018 * 12 + 5)
    for bad in ["2018M13", "2018Q5", "2018m01", "18M01", "junk"]:
        with pytest.raises(ValueError):
            parse_label(bad)


def test_typed_date_columns(spark):
    ledger = spark.createDataFrame(
        [(1, "US", 1, 1, Decimal("1.00"), dt.date(2018, 2, 28)), (2, "US", 1, 1, Decimal("2.00"), None)],
        "TRX_ID bigint, TRX_ISO_CNTRY_CD string, DIST_ID bigint, BAL_TYPE_ID int, BAL_AMT decimal(28,6), TRX_DT date",
    )
    assert {r["TRX_ID"]: r["month"] for r in month_labels(ledger).collect()} == {1: "2018M02", 2: None}
    assert {r["TRX_ID"]: r["quarter"] for r in quarter_labels(ledger).collect()} == {1: "2018Q1", 2: None}
    got = {r["period"]: r["TOTAL"] for r in report_all(ledger, "quarter").collect()}
    assert got == {"2018Q1": "1.00", "UNKNOWN": "2.00"}
