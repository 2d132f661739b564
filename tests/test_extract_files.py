"""Extracts read from files: records with line breaks, inferred types, and the index of their months."""

import csv
import os
import random

import pytest

from helpers import rows
from ledgerspan.sources import extract_types

HEADER = "TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT,TRX_DT"


@pytest.fixture(params=[48, 10_000_000], ids=["many splits", "one split"])
def split_bytes(request, spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum")
    old = {n: spark.conf.get(n, None) for n in names}
    spark.conf.set(names[0], request.param)
    spark.conf.set(names[1], 0)
    yield request.param
    for name, value in old.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _lines(spark, *texts):
    lines = [(i, n + 1, line) for i, text in enumerate(texts) for n, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(lines, "file_id long, line_no int, line string")


def test_inferred_types_over_files_with_other_column_orders(spark):
    lines = _lines(
        spark,
        'id,Country,big,amount,none,mixed\n007,NA,1,1.5,,3\n"12","DE",99999999999,2,,4',
        'MIXED,amount ,ID,country\n5.,"1,2",-3,\nx y,7,8,FR\nshort,line',
        "id,empty",
    )
    found = {r["column_name"]: tuple(r)[1:] for r in extract_types.inferred_types(lines).collect()}
    assert found == {
        "ID": ("int", 3, 4, 0, None),
        "COUNTRY": ("string", 2, 3, 3, "DE"),
        "BIG": ("bigint", 1, 2, 0, None),
        "AMOUNT": ("string", 2, 4, 1, "1,2"),
        "NONE": ("string", 1, 0, 0, None),
        "MIXED": ("string", 2, 4, 1, "x y"),
        "EMPTY": ("string", 1, 0, 0, None),
    }
    types = extract_types.column_types(lines)
    read = extract_types.typed_rows(lines, types)
    assert dict(read.dtypes)["ID"] == "int" and dict(read.dtypes)["BIG"] == "bigint"
    assert rows(read, "ID", "COUNTRY", "BIG") == [(-3, None, None), (12, "DE", 99999999999), (7, "NA", 1), (8, "FR", None)]


def test_number_text_with_a_carriage_return_is_no_number(spark):
    lines = _lines(spark, HEADER + '\nDE,"12\r",1,"5\r",1/1/2019')
    from ledgerspan.sources.csv_lines import ledger_csv_rows

    assert rows(ledger_csv_rows(lines), "DIST_ID", "BAL_TYPE_ID", "BAL_AMT") == [(None, 1, None)]
