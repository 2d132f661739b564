"""CSV extracts: parsing against a plain-Python reading, quarantine, headers, ready markers."""

import datetime as dt
import glob
import gzip
import os
import re
import time
from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F

from ledgerspan.plans import landing as landing_plan
from ledgerspan.plans.landing import load_ledger_table, read_ledger_table, read_quarantine, ready_ledger
from ledgerspan.sources import csv_lines
from ledgerspan.sources.landing import list_files, not_ready_files, ready_files

WANTED = ["TRX_ISO_CNTRY_CD", "DIST_ID", "BAL_TYPE_ID", "BAL_AMT", "TRX_DT"]


def _split(line):
    """Split on commas outside double quotes, scanning character by character."""
    fields, cur, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields, inside


def _unquote(f):
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        f = f[1:-1].replace('""', '"')
    return f or None


def _int(v, bits):
    if v is None or not re.fullmatch(r"-?\d+", v):
        return None
    n = int(v)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def _amount(v):
    if v is None or not re.fullmatch(r"-?\d+(\.\d{0,6})?", v):
        return None
    try:
        d = Decimal(v.rstrip("."))
    except InvalidOperation:
        return None
    return d if len(str(abs(d)).split(".")[0]) <= 22 else None


def brute_force(lines):
    """(rows, quarantine) of a list of (file_id, line_no, line), parsed in plain Python."""
    files = {}
    for fid, no, line in lines:
        files.setdefault(fid, {})[no] = line
    rows, bad = [], []
    for fid, by_no in files.items():
        header = by_no.get(1)
        if header is None:
            continue
        names, _ = _split(header.rstrip("\r") if header.endswith("\r") else header)
        names = [(_unquote(n) or "").strip().upper() for n in names]
        pos = {w: names.index(w) if w in names else None for w in WANTED}
        for no, line in by_no.items():
            if no == 1:
                continue
            clean = line[:-1] if line.endswith("\r") else line
            if clean == "":
                continue
            fields, unclosed = _split(clean)
            if unclosed or len(fields) != len(names):
                bad.append((fid, no, line))
                continue
            vals = {w: (_unquote(fields[p]) if p is not None else None) for w, p in pos.items()}
            rows.append(
                (
                    fid,
                    no,
                    vals["TRX_ISO_CNTRY_CD"],
                    _int(vals["DIST_ID"], 64),
                    _int(vals["BAL_TYPE_ID"], 32),
                    _amount(vals["BAL_AMT"]),
                    vals["TRX_DT"],
                )
            )
    return rows, bad


# Made-up extract lines for the test, including malformed ones.
ODD_LINES = [
    (1, 1, "TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT,TRX_DT"),
    (1, 2, "US,10,1,1000.50,11/30/2017 11:59:59 PM"),
    (1, 3, '"NA",007,2,"1,234.50",1/5/2018'),
    (1, 4, "CA,8,1,N/A,3/31/2018\r"),
    (1, 5, ""),
    (1, 6, "US,10,1"),
    (1, 7, 'US,10,"1,5.00,1/1/2018'),
    (1, 8, ",,,,"),
    (1, 9, "US ,-5,99999999999,12.1234567,  1/5/2018"),
    (1, 10, '"say ""hi""",1,1,1.,x'),
    (1, 11, "\r"),
    (1, 12, "  "),
    (2, 1, "dist_id, trx_iso_cntry_cd ,BAL_TYPE_ID,TRX_DT,BAL_AMT,SRC_SYS,NOTE\r"),
    (2, 2, '7000000004,TH,3,2/10/2015,-16.66,ERP7,"adj, manual"\r'),
    (2, 3, "7000000004,TH,3,2/10/2015,-16.66,ERP7\r"),
    (3, 1, "TRX_ISO_CNTRY_CD,DIST_ID,BAL_AMT"),
    (3, 2, "JP,1,5"),
    (4, 1, "TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT,TRX_DT"),
]


def _lines_df(spark, lines):
    return spark.createDataFrame(lines, "file_id bigint, line_no int, line string")


def _as_tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: (t[0], t[1]))


def test_parse_odd_lines_against_brute_force(spark):
    rows, bad = csv_lines.parse_ledger_lines(_lines_df(spark, ODD_LINES))
    want_rows, want_bad = brute_force(ODD_LINES)
    assert _as_tuples(rows) == sorted(want_rows, key=lambda t: (t[0], t[1]))
    assert _as_tuples(bad) == sorted(want_bad, key=lambda t: (t[0], t[1]))
    by_key = {(r[0], r[1]): r for r in want_rows}
    assert by_key[(1, 3)][2:] == ("NA", 7, 2, None, "1/5/2018")
    assert by_key[(2, 2)][2:] == ("TH", 7000000004, 3, Decimal("-16.66"), "2/10/2015")
    assert by_key[(3, 2)][2:] == ("JP", 1, None, Decimal(5), None)


def test_parse_table_lines_against_brute_force(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/odd/ledger_file_lines.parquet")
    local = [tuple(r) for r in lines.collect()]
    want_rows, want_bad = brute_force(local)
    rows, bad = csv_lines.parse_ledger_lines(lines)
    assert _as_tuples(rows) == sorted(want_rows, key=lambda t: (t[0], t[1]))
    assert _as_tuples(bad) == sorted(want_bad, key=lambda t: (t[0], t[1]))


def test_header_check(spark):
    listing = spark.createDataFrame(
        [(1, "/a.csv"), (2, "/b.csv"), (3, "/c.csv"), (4, "/d.csv")], "file_id bigint, path string"
    )
    got = {r["file_id"]: (r["path"], r["header_columns"], r["has_required"], r["standard_order"])
           for r in csv_lines.header_check(listing, _lines_df(spark, ODD_LINES)).collect()}
    assert got[1] == ("/a.csv", WANTED, True, True)
    assert got[2][2:] == (True, False)
    assert got[2][1][:2] == ["DIST_ID", "TRX_ISO_CNTRY_CD"]
    assert got[3][2:] == (False, False)


def test_ready_files_from_listing(spark):
    ts = dt.datetime(2019, 1, 1)
    listing = spark.createDataFrame(
        [
            (1, "/in/a.csv", 10, ts),
            (2, "/in/a.csv.done", 0, ts),
            (3, "/in/sub/c.csv", 10, ts),
            (4, "/in/sub/c.csv.done", 5, dt.datetime(2019, 1, 2)),
            (5, "/in/sp ace/d.csv", 10, ts),
            (6, "/in/sp ace/d.csv.done", 0, ts),
            (7, "/in/b.csv", 10, ts),
            (8, "/in/orphan.csv.done", 0, ts),
            (9, "/in/e.csv.tmp", 10, ts),
            (10, "/in/e.csv.tmp.done", 0, ts),
            (11, "/in/F.CSV", 10, ts),
            (12, "/in/F.CSV.done", 0, ts),
        ],
        "file_id bigint, path string, bytes bigint, modified_ts timestamp_ntz",
    )
    ready = {r["file_id"]: r["marker_ts"] for r in ready_files(listing).collect()}
    assert ready == {1: ts, 3: dt.datetime(2019, 1, 2), 5: ts}
    assert [r["file_id"] for r in not_ready_files(listing).collect()] == [7]


def test_ready_ledger_skips_unmarked_files(spark):
    ts = dt.datetime(2019, 1, 1)
    listing = spark.createDataFrame(
        [(1, "/a.csv", 1, ts), (2, "/a.csv.done", 0, ts), (3, "/b.csv", 1, ts)],
        "file_id bigint, path string, bytes bigint, modified_ts timestamp_ntz",
    )
    lines = _lines_df(spark, [(1, 1, "TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT,TRX_DT"), (1, 2, "US,1,1,1.00,1/1/2018"),
                              (3, 1, "TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT,TRX_DT"), (3, 2, "US,1,1,2.00,1/1/2018")])
    rows, _ = ready_ledger(listing, lines)
    assert [r["file_id"] for r in rows.collect()] == [1]


def _write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, newline="") as fh:
        fh.write(text)


def test_listing_needs_little_time_for_each_file(spark, scratch):
    names = {f"{scratch}/{i % 7}/x{i}.csv.done" for i in range(4000)}
    for folder in range(7):
        os.mkdir(f"{scratch}/{folder}")
    for name in names:
        open(name, "w").close()
    began = time.monotonic()
    listing = list_files(spark, scratch)
    assert time.monotonic() - began < 8
    assert {row["path"] for row in listing.collect()} == names


def test_incremental_table_load(spark, scratch, data_dir):
    listing = spark.read.parquet(f"{data_dir}/sf0.001/ledger_files.parquet")
    lines = spark.read.parquet(f"{data_dir}/sf0.001/ledger_file_lines.parquet")
    table_dir, bad_dir = f"{scratch}/ledger", f"{scratch}/quarantine"

    class Stop(Exception):
        pass

    def stop(batch):
        raise Stop()

    cut = listing.select(F.percentile_approx("modified_ts", 0.5)).first()[0]
    early = listing.where(F.col("modified_ts") <= F.lit(cut))
    try:
        load_ledger_table(early, lines, table_dir, bad_dir, max_files_per_batch=2, on_batch=stop)
    except Stop:
        pass
    first = read_ledger_table(spark, table_dir).count()
    assert first > 0
    load_ledger_table(early, lines, table_dir, bad_dir, max_files_per_batch=2)
    load_ledger_table(listing, lines, table_dir, bad_dir, max_files_per_batch=2)
    again = load_ledger_table(listing, lines, table_dir, bad_dir, max_files_per_batch=2)
    want, want_bad = ready_ledger(listing, lines)
    got = read_ledger_table(spark, table_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    bad = read_quarantine(spark, bad_dir)
    assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, want_bad.collect()))
    assert again == 0


def test_quarantined_lines_of_many_files_are_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(landing_plan, "FILES_PER_TASK", 3)
    # Made-up extracts for the test, each with one good and one deliberately malformed line.
    header = "TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT,TRX_DT"
    text = [(f, n, line) for f in range(24) for n, line in enumerate((header, "US,1,1,1.00,1/5/2018", "US,1"), 1)]
    files = [(2 * f + i, f"/in/{f}.csv{end}", 1, dt.datetime(2018, 1, 6)) for f in range(24) for i, end in ((0, ""), (1, ".done"))]
    listing = spark.createDataFrame(files, "file_id bigint, path string, bytes bigint, modified_ts timestamp_ntz")
    lines = spark.createDataFrame([(2 * f, n, line) for f, n, line in text], "file_id bigint, line_no int, line string")
    assert landing_plan.load_ledger_table(listing, lines, f"{scratch}/table", f"{scratch}/bad") == 24
    found = landing_plan.read_quarantine(spark, f"{scratch}/bad").collect()
    assert sorted(map(tuple, found)) == [(2 * f, 3, "US,1") for f in range(24)]
    tasks = {os.path.basename(part).split("-")[1] for part in glob.glob(f"{scratch}/bad/file_id=*/part-*")}
    assert len(tasks) > 1


def test_mounted_folder_is_listed_without_a_hadoop_call_for_each_file(spark, scratch, monkeypatch):
    for i in range(600):
        _write(f"{scratch}/{i % 3}/x {i}.csv{'.done' if i % 2 else ''}", "x" * i)
    _write(f"{scratch}/0/.x 0.csv.crc", "x")
    client, sent = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *args, **more: sent.append(1) or send(*args, **more))
    listing = list_files(spark, scratch)
    assert len(sent) < 600
    stats = {path: os.stat(path) for path in glob.glob(f"{scratch}/*/*")}
    found = {r["path"]: (r["bytes"], r["modified_ts"]) for r in listing.collect()}
    assert found.keys() == stats.keys()
    for path, (size, modified) in found.items():
        assert size == stats[path].st_size
        assert abs(modified.replace(tzinfo=dt.UTC).timestamp() - stats[path].st_mtime) < 0.002
