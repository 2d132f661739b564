"""CSV lines and folder times in unusual but possible conditions."""

from pyspark.sql import functions as F

from ledgerspan.functions.csvtext import split_fields, strip_cr
from ledgerspan.operators.requests import run_time_text


def test_quoted_fields_of_any_length(spark):
    long_field = '"' + '""' * 50_000 + ',"'
    lines = [('a,"b,c",,d',), (f"1,{long_field},2",), (",",), ("",)]
    got = [r[0] for r in spark.createDataFrame(lines, "line string").select(split_fields(F.col("line"))).collect()]
    assert got == [["a", '"b,c"', "", "d"], ["1", long_field, "2"], ["", ""], [""]]


def test_one_carriage_return_is_removed(spark):
    got = spark.createDataFrame([("x\r\r",), ("x\r",), ("x",)], "line string").select(strip_cr(F.col("line"))).collect()
    assert [r[0] for r in got] == ["x\r", "x", "x"]


def test_run_time_keeps_a_time_that_daylight_saving_skips(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        times = spark.sql("select timestamp_ntz'2019-03-31 02:30:00' t union all select timestamp_ntz'2019-12-01 23:59:58.07'")
        assert sorted(r[0] for r in times.select(run_time_text(F.col("t"))).collect()) == [
            "03.31.2019-023000.000",
            "12.01.2019-235958.070",
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
