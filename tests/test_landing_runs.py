"""Scheduled runs over a landing folder whose extracts become ready one after the other."""

import datetime as dt
import os
from pathlib import Path

import pytest

from helpers import rows
from ledgerspan.sinks import report_files
from ledgerspan.operators.reports import report_all

HEADER = "TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT,TRX_DT"
SERIES = dt.datetime(2020, 1, 1)


def _deliver(landing, name, *lines):
    Path(landing, name).write_text("\n".join([HEADER, *lines]) + "\n")
    Path(landing, name + ".done").touch()


def _files(out):
    return {p.parent.name.split("-")[1].split("_")[0]: p.stat().st_mtime_ns for p in Path(out).glob("*/part-00000.csv")}


def test_report_files_with_line_breaks_in_country_names(spark, scratch):
    data = [("R", "two\nlines", 1, 1, "1.00"), ("R", 'q"\n"q', 2, 1, "2.00"), ("R", "cr\rcr", 3, 1, "3.00"), ("S", None, 4, None, None)]
    reports = spark.createDataFrame(data, "report_name string, TRX_ISO_CNTRY_CD string, DIST_ID bigint, BAL_TYPE_ID int, TOTAL string")
    report_files.write_reports(reports, scratch)
    header = HEADER.replace("BAL_AMT,TRX_DT", "TOTAL")
    assert rows(report_files.read_report_folders(spark, scratch)) == [("R", 3, header), ("S", 1, header)]
    back = report_files.read_report_rows(spark, scratch, ["R", "S"])
    assert rows(back.drop("file_row")) == rows(reports)
