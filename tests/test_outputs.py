"""Report folders, CSV text, reruns and streams."""

import datetime as dt
import glob
import os
import random
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspan.operators import reports
from ledgerspan.plans.runs import run_report, run_requests
from ledgerspan.sinks import report_files
from ledgerspan.sinks.report_files import read_report_file, read_report_folders, write_reports
from ledgerspan.streaming.reports_stream import (
    all_months_from_state,
    start_ledger_stream,
    start_quarantine_stream,
    start_ready_files_stream,
)

from helpers import LEDGER_SCHEMA, rows


def _report(spark):
    data = [
        ("US", 10, 1, "1.00"),
        ("US", 9, 1, "-2.00"),
        (None, 7, 1, None),
        ("US ", 1, 1, "3.00"),
        ("us", 1, 1, "4.00"),
        ("a,b", 1, 2, "5.00"),
        ('say "x"', 1, 1, "6.00"),
        (" lead", None, None, "0.00"),
        ("US", 9, 2, "7.00"),
    ]
    df = spark.createDataFrame(data, "TRX_ISO_CNTRY_CD string, DIST_ID bigint, BAL_TYPE_ID int, TOTAL string")
    return df.withColumn("report_name", F.lit("R1"))


EXPECTED_LINES = [
    "TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,TOTAL",
    ",7,1,",
    '" lead",,,0.00',
    "US,9,1,-2.00",
    "US,10,1,1.00",
    "US,9,2,7.00",
    '"US ",1,1,3.00',
    '"a,b",1,2,5.00',
    '"say ""x""",1,1,6.00',
    "us,1,1,4.00",
]


def test_one_ordered_file_per_report(spark, scratch):
    names = spark.createDataFrame([("R1",), ("EMPTY",)], "report_name string")
    published = write_reports(_report(spark), scratch, "report_name", names)
    assert sorted(published) == ["EMPTY", "R1"]
    for name in published:
        files = [f for f in os.listdir(f"{scratch}/{name}") if not f.startswith(".")]
        assert files == ["part-00000.csv"]
    with open(f"{scratch}/R1/part-00000.csv", newline="") as fh:
        assert fh.read().split("\n")[:-1] == EXPECTED_LINES
    with open(f"{scratch}/EMPTY/part-00000.csv") as fh:
        assert fh.read() == EXPECTED_LINES[0] + "\n"
    got = [(r["line_no"], r["line"]) for r in read_report_file(spark, f"{scratch}/R1").orderBy("line_no").collect()]
    assert got == list(enumerate(EXPECTED_LINES, start=1))


def test_overwrite_replaces_the_same_report_only(spark, scratch):
    os.makedirs(f"{scratch}/OTHER")
    with open(f"{scratch}/OTHER/keep.csv", "w") as fh:
        fh.write("x\n")
    os.makedirs(f"{scratch}/R1")
    with open(f"{scratch}/R1/part-00000.csv", "w") as fh:
        fh.write("an earlier run of the same report\n")
    write_reports(_report(spark), scratch, "report_name")
    assert os.listdir(f"{scratch}/OTHER") == ["keep.csv"]
    assert [f for f in os.listdir(f"{scratch}/R1") if not f.startswith(".")] == ["part-00000.csv"]
    with open(f"{scratch}/R1/part-00000.csv", newline="") as fh:
        assert fh.read().split("\n")[:-1] == EXPECTED_LINES


def test_rerun_after_stop_matches_single_run(spark, scratch, data_dir):
    ledger = spark.read.parquet(f"{data_dir}/sf0.001/bal_ledger.parquet")
    requests = spark.read.parquet(f"{data_dir}/sf0.001/report_requests.parquet")
    once, twice = f"{scratch}/once", f"{scratch}/twice"
    result = run_requests(ledger, requests, once)
    assert 600000059 in result.invalid_requests

    class Stop(Exception):
        pass

    seen = []

    def stop(name):
        seen.append(name)
        if len(seen) == 3:
            raise Stop()

    try:
        run_requests(ledger, requests, twice, on_published=stop)
    except Stop:
        pass
    run_requests(ledger, requests, twice)
    assert rows(read_report_folders(spark, once)) == rows(read_report_folders(spark, twice))
    names = {os.path.basename(os.path.dirname(p)) for p in glob.glob(f"{twice}/*/part-00000.csv")}
    assert "BAL_last_MONTH-2019M03_04.15.2019-182034.000" in names
    assert any(n.startswith("REPORT_upto_QUARTER-") for n in names)
    assert any(n.startswith("BAL_Range_QUARTER-2020Q3_") for n in names)


def test_ledger_stream_counts_late_rows_once(spark, scratch):
    schema = LEDGER_SCHEMA + ", LOAD_TS timestamp_ntz"
    inbox, ckpt = f"{scratch}/inbox", f"{scratch}/ckpt"
    batches = [
        [("US", 1, 1, Decimal("1.00"), "1/5/2018", dt.datetime(2018, 1, 6))],
        [("US", 1, 1, Decimal("2.00"), "2/5/2018", dt.datetime(2018, 2, 6))],
        # Made-up late row: dated January, loaded in May.
        [("US", 1, 1, Decimal("4.00"), "1/20/2018", dt.datetime(2018, 5, 1)), ("US", 1, 1, None, "junk", dt.datetime(2018, 5, 1))],
    ]
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(inbox)
        time.sleep(0.05)
        if i == 1:
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
            start_ledger_stream(stream, ckpt).awaitTermination()
            assert rows(all_months_from_state(spark, ckpt)) == [
                ("2018M01", "US", 1, 1, "1.00"), ("2018M02", "US", 1, 1, "2.00")]
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    start_ledger_stream(stream, ckpt).awaitTermination()
    final = rows(all_months_from_state(spark, ckpt))
    static = rows(reports.report_all(spark.read.parquet(inbox), "month"))
    assert final == static == [("2018M01", "US", 1, 1, "5.00"), ("2018M02", "US", 1, 1, "2.00"), ("UNKNOWN", "US", 1, 1, None)]


def test_ready_files_stream_reads_each_file_once(spark, scratch):
    # Made-up extract lines for the test; line 3 of file 2 is deliberately malformed.
    lines = spark.createDataFrame(
        [
            (1, 1, "TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT,TRX_DT"),
            (1, 2, "US,1,1,1.00,1/5/2018"),
            (2, 1, "DIST_ID,TRX_ISO_CNTRY_CD,BAL_TYPE_ID,TRX_DT,BAL_AMT"),
            (2, 2, "1,US,1,1/20/2018,2.00"),
            (2, 3, "1,US,1"),
            (3, 1, "TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT,TRX_DT"),
            (3, 2, "US,1,1,4.00,2/1/2018"),
        ],
        "file_id bigint, line_no int, line string",
    )
    schema = "file_id bigint, path string, marker_ts timestamp_ntz"
    inbox, bad, ckpt = (f"{scratch}/{n}" for n in ("inbox", "bad", "ckpt"))
    events = [[(1, "/a.csv", dt.datetime(2018, 2, 1))], [(2, "/b.csv", dt.datetime(2018, 2, 2)), (3, "/c.csv", dt.datetime(2018, 3, 1))]]
    for batch in events:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(inbox)
        time.sleep(0.05)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        start_ready_files_stream(stream, lines, ckpt).awaitTermination()
        start_quarantine_stream(stream, lines, bad, f"{ckpt}-quarantine").awaitTermination()
    got = rows(all_months_from_state(spark, ckpt))
    assert got == [("2018M01", "US", 1, 1, "3.00"), ("2018M02", "US", 1, 1, "4.00")]
    assert [tuple(r) for r in spark.read.parquet(bad).select("file_id", "line_no", "line").collect()] == [(2, 3, "1,US,1")]


def test_run_report_single_mode_and_range(spark, scratch):
    ledger = spark.createDataFrame(
        [("US", 1, 1, Decimal("1.25"), "3/5/2018"), ("US", 1, 1, Decimal("2.00"), "4/5/2018")], LEDGER_SCHEMA
    )
    run_ts = dt.datetime(2018, 5, 15, 9, 30, 5, 120000)
    result = run_report(ledger, scratch, mode="LAST", freq="Month", as_of=dt.date(2018, 5, 15), prefix="BAL", run_ts=run_ts)
    assert result.published == ["BAL_last_MONTH-2018M04_05.15.2018-093005.120"]
    with open(f"{scratch}/{result.published[0]}/part-00000.csv") as fh:
        assert fh.read() == "TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,TOTAL\nUS,1,1,2.00\n"
    ranged = run_report(ledger, scratch, range_expr="2018M03-2018M04, 2018Q3", run_ts=run_ts)
    assert sorted(ranged.published) == [
        "REPORT_Range_MONTH-2018M03_05.15.2018-093005.120",
        "REPORT_Range_MONTH-2018M04_05.15.2018-093005.120",
        "REPORT_Range_QUARTER-2018Q3_05.15.2018-093005.120",
    ]
    with open(f"{scratch}/REPORT_Range_QUARTER-2018Q3_05.15.2018-093005.120/part-00000.csv") as fh:
        assert fh.read() == "TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,TOTAL\n"
    with pytest.raises(ValueError):
        run_report(ledger, scratch, mode="weekly", freq="month", run_ts=run_ts)


def test_large_report_is_sorted_in_pieces(spark, scratch, monkeypatch):
    monkeypatch.setattr(report_files, "LARGE_REPORT", 500)
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    keys = [(c, d, b) for c in (None, "", "a\rb", "US", "é, x") for d in (None, *range(150)) for b in (None, 1, 2)]
    table = [("L", *k, "1.00") for k in keys] + [("S", "US", 1, 1, "2.00")]
    shuffled = random.Random(3).sample(table + table[:99], len(table) + 99)
    reports = spark.createDataFrame(shuffled, "report_name string, TRX_ISO_CNTRY_CD string, DIST_ID bigint, BAL_TYPE_ID int, TOTAL string")
    plans = []
    join = report_files._join_pieces
    monkeypatch.setattr(report_files, "_join_pieces", lambda *a: (plans.append(len(glob.glob(f"{a[1]}/report=L/part-*"))), join(*a)))
    try:
        assert sorted(write_reports(reports, f"{scratch}/cut")) == ["L", "S"]
    finally:
        spark.conf.unset(merge)
    assert plans[0] > 1
    monkeypatch.setattr(report_files, "LARGE_REPORT", 10**9)
    write_reports(reports, f"{scratch}/whole")
    for name in "LS":
        assert [f for f in os.listdir(f"{scratch}/cut/{name}") if f[0] != "."] == ["part-00000.csv"]
        cut, whole = (open(f"{scratch}/{run}/{name}/part-00000.csv", "rb").read() for run in ("cut", "whole"))
        assert cut == whole
    assert whole.count(b"\n") == 2


def test_no_task_sorts_many_reports_at_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(report_files, "LARGE_REPORT", 400)
    reports = spark.range(12_000).selectExpr(
        "concat('R', id % 40) AS report_name", "'US' AS TRX_ISO_CNTRY_CD", "id AS DIST_ID", "1 AS BAL_TYPE_ID", "'1.00' AS TOTAL"
    )
    tasks = {}

    def count(session, pieces_dir, files_dir, join=report_files._join_pieces):
        for piece in glob.glob(f"{pieces_dir}/report=*/part-*"):
            task = os.path.basename(piece).split("-")[1]
            tasks[task] = tasks.get(task, 0) + sum(1 for _ in open(piece))
        join(session, pieces_dir, files_dir)

    monkeypatch.setattr(report_files, "_join_pieces", count)
    assert len(write_reports(reports, scratch)) == 40
    assert sum(tasks.values()) == 12_040 and max(tasks.values()) <= 1_000


def test_read_back_rows_are_numbered_across_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(report_files, "BLOCK_LINES", 4)
    # Made-up country text with a line break, which takes two lines of the file.
    table = [("R", "A\nB" if i % 3 == 0 else "C", i, 1, "1.00") for i in range(30)] + [("S", "US", 1, 1, "2.00")]
    reports = spark.createDataFrame(table, "report_name string, TRX_ISO_CNTRY_CD string, DIST_ID bigint, BAL_TYPE_ID int, TOTAL string")
    names = write_reports(reports, scratch)
    found = report_files.read_report_rows(spark, scratch, names)
    in_order = sorted(table, key=lambda r: (r[0], r[1], r[2]))
    numbers = [*range(1, 31), 1]
    assert sorted(map(tuple, found.collect())) == sorted((r[0], n, *r[1:]) for n, r in zip(numbers, in_order))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(report_name" in plan and "block" in plan
    header = "TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,TOTAL"
    assert rows(read_report_folders(spark, scratch)) == [("R", 30, header), ("S", 1, header)]
