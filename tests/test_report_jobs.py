"""Jobs over a small ledger whose results are worked out by hand, and the files they leave."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerspan import jobs
from ledgerspan.operators import filters
from ledgerspan.plans.landing import landing_dir_report
from ledgerspan.plans.runs import write_mode_reports

from helpers import rows

HEADER = "TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,TOTAL\n"
SCHEMA = (
    "TRX_ID bigint, TRX_ISO_CNTRY_CD string, DIST_ID bigint, BAL_TYPE_ID int, BAL_AMT decimal(28,6), TRX_DT string, "
    "LOAD_TS timestamp_ntz"
)
RUN = dt.datetime(2018, 5, 2, 7, 8, 9)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: row 2 was loaded twice, row 6 has no date, row 7 has no country."""
    day = dt.datetime(2018, 1, 9)
    ledger = [
        (1, "US", 1, 1, Decimal("1.00"), "12/31/2017", day),
        (2, "US", 1, 1, Decimal("2.50"), "1/5/2018", day),
        (2, "US", 1, 1, Decimal("2.50"), "1/5/2018", day + dt.timedelta(days=40)),
        (3, "US", 1, 1, Decimal("4.00"), "3/31/2018", day),
        (4, "CA", 2, 1, None, "3/1/2018", day),
        (5, "US", 1, 1, Decimal("-8.00"), "4/1/2018", day),
        (6, "US", 1, 1, Decimal("16.00"), "junk", day),
        (7, None, 1, 1, Decimal("32.00"), "1/31/2018", day),
    ]
    base = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(ledger, SCHEMA).write.parquet(f"{base}/bal_ledger.parquet")
    return base


def _ids(df):
    return sorted(r["TRX_ID"] for r in df.collect())


def _files(out):
    found = {}
    for name in os.listdir(out):
        data = [f for f in os.listdir(f"{out}/{name}") if not f.startswith(".")]
        assert data == ["part-00000.csv"]
        with open(f"{out}/{name}/{data[0]}", newline="") as fh:
            found[name] = fh.read()
    return found


def test_period_filters(spark, folder):
    ledger = jobs.table(spark, folder, "bal_ledger")
    assert _ids(filters.single_period(ledger, "2018M01")) == [2, 2, 7]
    assert _ids(filters.single_period(ledger, "2018Q1")) == [2, 2, 3, 4, 7]
    assert _ids(filters.upto_period(ledger, "2018M01")) == [1, 2, 2, 7]
    assert _ids(filters.period_span(ledger, "2017M12", "2018M01")) == [1, 2, 2, 7]


def test_balance_totals(spark, folder):
    got = [tuple(map(str, r)) for r in jobs.balance_totals(spark, folder).collect()]
    assert sorted(r[:3] for r in got) == [("CA", "2", "1"), ("None", "1", "1"), ("US", "1", "1")]
    assert {r[0]: r[3] for r in got} == {"CA": "None", "None": "32.000000", "US": "18.000000"}


def test_control_totals_count_groups(spark, folder):
    got = {r["period"]: r["group_count"] for r in jobs.period_control_totals(spark, folder).collect()}
    assert got == {"2017M12": 1, "2018M01": 2, "2018M03": 2, "2018M04": 1, "2017Q4": 1, "2018Q1": 3, "2018Q2": 1, "UNKNOWN": 1}


def test_reconciliation_sums(spark, folder):
    got = {(r["period"], r["TRX_ISO_CNTRY_CD"]): (r["quarter_sum"], r["months_sum"], r["matches"])
           for r in jobs.quarter_month_reconciliation(spark, folder).collect()}
    assert got[("2018Q1", "US")] == (9, 9, True)
    assert got[("2018Q1", "CA")] == (None, None, True)
    assert got[("2018Q2", "US")] == (-8, -8, True)
    assert len(got) == 5


def test_reconciliation_reads_the_ledger_once(spark, folder):
    plan = jobs.quarter_month_reconciliation(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_balance_rollforward(spark, folder):
    got = [r for r in jobs.balance_rollforward(spark, folder).orderBy("period").collect() if r["TRX_ISO_CNTRY_CD"] == "US"]
    assert [(r["period"], float(r["opening"]), float(r["movement"]), float(r["closing"])) for r in got] == [
        ("2017M12", 0, 1, 1), ("2018M01", 1, 5, 6), ("2018M03", 6, 4, 10), ("2018M04", 10, -8, 2)]


def test_double_loaded_postings(spark, folder):
    assert rows(jobs.double_loaded_postings(spark, folder)) == [("2018M01", "US", 1, 1, 1, "5.00", "2.50")]


def test_closed_month_report_leaves_its_file(spark, folder, scratch):
    got = jobs.last_closed_month_report(spark, folder, dt.date(2018, 5, 2), f"{scratch}/out", RUN)
    assert rows(got) == [("2018M04", "US", 1, 1, "-8.00")]
    assert _files(f"{scratch}/out") == {"REPORT_last_MONTH-2018M04_05.02.2018-070809.000": HEADER + "US,1,1,-8.00\n"}


def test_closed_quarter_without_rows_leaves_a_header(spark, folder, scratch):
    assert rows(jobs.last_closed_quarter_report(spark, folder, dt.date(2019, 5, 2), f"{scratch}/out", RUN)) == []
    assert _files(f"{scratch}/out") == {"REPORT_last_QUARTER-2019Q1_05.02.2018-070809.000": HEADER}


def test_months_and_quarters_leave_a_file_each(spark, folder, scratch):
    got = jobs.all_months_and_quarters_report(spark, folder, f"{scratch}/out", RUN)
    assert ("quarter", "2018Q1", "US", 1, 1, "9.00") in rows(got)
    assert ("month", "2018M01", None, 1, 1, "32.00") in rows(got)
    files = _files(f"{scratch}/out")
    assert len(files) == 9
    assert files["REPORT_all_QUARTER-2018Q1_05.02.2018-070809.000"] == HEADER + ",1,1,32.00\nCA,2,1,\nUS,1,1,9.00\n"


def test_range_report_leaves_a_header_for_an_entry_without_rows(spark, folder, scratch):
    got = jobs.range_report(spark, folder, "2018M01..2018M02, 2018M02", f"{scratch}/out", RUN)
    assert {r["TOTAL"] for r in got.collect()} == {"5.00", "32.00"}
    files = _files(f"{scratch}/out")
    assert len(files) == 2
    assert files["REPORT_Range_MONTH-2018M02_05.02.2018-070809.000"] == HEADER


def test_folder_times_ignore_the_session_time_zone(spark, folder, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        # 02:30 does not exist in Berlin on this day.
        jobs.last_closed_month_report(spark, folder, dt.date(2018, 5, 2), f"{scratch}/out", dt.datetime(2019, 3, 31, 2, 30))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert os.listdir(f"{scratch}/out") == ["REPORT_last_MONTH-2018M04_03.31.2019-023000.000"]


def test_from_extracts_to_report_files(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for name, line in (("a.csv", "US,1,1,1.25,1/5/2018"), ("b.csv", "US,1,1,2.00,1/6/2018"), ("late.csv", "US,1,1,4.00,1/7/2018")):
        with open(f"{scratch}/in/{name}", "w") as fh:
            fh.write(f"TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT,TRX_DT\n{line}\n")
        if name != "late.csv":
            open(f"{scratch}/in/{name}.done", "w").close()
    report = landing_dir_report(spark, f"{scratch}/in", "all", "month").selectExpr("*", "'month' as freq")
    write_mode_reports(report, f"{scratch}/out", f"{scratch}/rows", "all", RUN, "BAL")
    assert _files(f"{scratch}/out") == {"BAL_all_MONTH-2018M01_05.02.2018-070809.000": HEADER + "US,1,1,3.25\n"}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Made-up extracts: 2 repeats 1 with other line endings, 3 is not ready, 4 has odd ids and a lost amount."""
    header = "TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT,TRX_DT"
    files = {
        1: [header, "US,7,1,1.25,1/5/2018", "US,7,1", ""],
        2: [header + "\r", "US,7,1,1.25,1/5/2018\r", "US,7,1\r", "\r"],
        3: [header, "US,7,1,1.25,1/5/2018", "US,7,1", ""],
        4: [header, "US,007,1,2.00,1/6/2018", 'US,A17,1,"1,000.00",junk'],
    }
    time = dt.datetime(2018, 2, 1)
    listing = [(i, f"/in/{i}.csv", 9, time + dt.timedelta(hours=i)) for i in files]
    listing += [(i + 10, f"/in/{i}.csv.done", 0, time) for i in (1, 2, 4)]
    requests = [(1, RUN, "all", "month", None, dt.date(2018, 5, 2), "BAL"), (2, RUN, "weekly", None, None, dt.date(2018, 5, 2), None)]
    base = str(tmp_path_factory.mktemp("landing"))
    for name, data, schema in (
        ("ledger_files", listing, "file_id bigint, path string, bytes bigint, modified_ts timestamp_ntz"),
        ("ledger_file_lines", [(i, n, x) for i, f in files.items() for n, x in enumerate(f, 1)], "file_id bigint, line_no int, line string"),
        ("report_requests", requests, "request_id bigint, submitted_ts timestamp_ntz, mode string, freq string, range_expr string, as_of date, prefix string"),
    ):
        spark.createDataFrame(data, schema).write.parquet(f"{base}/{name}.parquet")
    return base


def test_text_ids_stay_apart(spark, landing):
    found = rows(jobs.text_id_extract_reports(spark, landing), "period", "DIST_ID", "TOTAL")
    assert found == [("2018M01", "007", "2.00"), ("2018M01", "7", "2.50"), ("UNKNOWN", "A17", None)]


def test_intake_summary_and_repeated_deliveries(spark, landing):
    found = rows(jobs.extract_intake_summary(spark, landing).drop("path"))
    day = dt.date(2018, 1, 5)
    same = (1, 1, 0, 0, day, day, Decimal("1.25"))
    assert found == [
        (1, True, *same), (2, True, *same), (3, False, *same),
        (4, True, 2, 0, 1, 1, dt.date(2018, 1, 6), dt.date(2018, 1, 6), Decimal(2)),
    ]
    assert rows(jobs.repeated_deliveries(spark, landing)) == [(2, "/in/2.csv", 1, 1, Decimal("1.25"))]


def test_run_over_extracts_returns_what_its_files_hold(spark, landing, scratch):
    found = rows(jobs.extracts_to_report_files(spark, landing, out_dir=scratch))
    name = "BAL_all_MONTH-{}_05.02.2018-070809.000"
    assert found == [(name.format("2018M01"), 1, "US", 7, 1, "4.50"), (name.format("UNKNOWN"), 1, "US", None, 1, None)]
    assert _files(scratch)[name.format("2018M01")] == HEADER + "US,7,1,4.50\n"
