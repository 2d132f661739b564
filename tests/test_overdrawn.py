"""Alerts for overdrawn balances, against balances followed row by row."""

import datetime as dt
import itertools
import random
import time
from decimal import Decimal

from ledgerspan.streaming.overdrawn import LOTS, overdrawn_alerts, start_overdrawn_stream

from helpers import LEDGER_SCHEMA

SCHEMA = LEDGER_SCHEMA + ", LOAD_TS timestamp_ntz"


def brute_force(rows):
    alerts, balances = set(), {}
    for moment, loaded in itertools.groupby(sorted(rows, key=lambda r: r[5]), key=lambda r: r[5]):
        before = dict(balances)
        for row in loaded:
            balances[row[:3]] = balances.get(row[:3], 0) + (row[3] or 0)
        alerts |= {(*k, moment, b) for k, b in balances.items() if b < 0 <= before.get(k, 0)}
    return alerts


def alerts_of(spark, folder, batches):
    for batch in batches:
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        time.sleep(0.05)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    start_overdrawn_stream(stream, f"{folder}/alerts", f"{folder}/checkpoint").awaitTermination()
    found = [tuple(r) for r in overdrawn_alerts(spark, f"{folder}/alerts").collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_alerts_do_not_depend_on_how_the_stream_is_cut(spark, scratch):
    pick = random.Random(5)
    keys = [("US", 2**60 + 1, 1), ("US", 2**60 + 2, 1), (None, None, None), ("us ", 1, None)]
    rows, level = [], dict.fromkeys(keys, Decimal(0))
    for i in range(180):
        key, new = pick.choice(keys), Decimal(pick.randint(-300, 300)) / 100
        # Few load times, so that many rows share one and batches end in the middle of it.
        rows.append((*key, new - level[key] if i % 7 else None, "x", dt.datetime(2018, 1, 1, 0, 0, i // 9, 500)))
        level[key] = new if i % 7 else level[key]
    want = brute_force(rows)
    assert len(want) > 12
    for size in (180, 50, 31):
        assert alerts_of(spark, f"{scratch}/{size}", [rows[i : i + size] for i in range(0, 180, size)]) == want


def test_alert_is_taken_back_when_its_load_time_goes_on(spark, scratch):
    at, later = dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2)
    huge = Decimal("9999999999999999999999.000001")
    row = lambda amount, moment: [("US", 1, 1, Decimal(amount), "x", moment)]
    assert alerts_of(spark, f"{scratch}/back", [row(-5, at), row(5, at)]) == set()
    assert alerts_of(spark, f"{scratch}/again", [row(5, at), row(-9, at), row(4, later), row(-huge, later)]) == {
        ("US", 1, 1, at, Decimal("-4.000000")),
    }


def test_many_groups_share_entries_of_the_state_store(spark, scratch):
    at = dt.datetime(2018, 1, 1)
    rows = [("US", i, 1, Decimal(i % 3 - 1), "x", at) for i in range(2 * LOTS)]
    assert alerts_of(spark, f"{scratch}/many", [rows]) == {(*r[:3], at, Decimal(-1)) for r in rows if r[3] < 0}
    assert spark.read.format("statestore").load(f"{scratch}/many/checkpoint").count() <= LOTS
