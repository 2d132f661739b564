"""Alerts for balances that fall below zero while ledger rows arrive.

A group's balance changes at the load times of its rows; rows of one load time
count together. An alert is a load time at which the balance is below zero after
being zero or more just before. Balances live in Spark's state store, alerts in
a table that the stream appends to, each batch exactly once.

A batch may end in the middle of a load time. The next batch then takes that
load time up again and writes it anew with a higher ``revision``, so the alerts do
not depend on how the stream is cut. ``overdrawn_alerts`` reads the last revisions.

Rows are expected in the order of their load times, from one batch to the next; inside
a batch any order will do. A row that comes after a later load time of its group
counts at that later one. Null amounts change nothing.

Groups are followed in lots of many groups, since a call of Python and an entry in the state
store cost far more than the few rows that most groups have in a batch. A task holds
the load times and amounts of one lot in one batch, so ``maxFilesPerTrigger`` bounds its memory.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal, localcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerspan.columns import AMOUNT, BAL_TYPE, COUNTRY, DIST, GROUP_KEYS, LEDGER_TYPES, LOAD_TS
from ledgerspan.operators.totals import SUM_TYPE
from ledgerspan.streaming.reports_stream import start

_MOMENTS = f"{COUNTRY} string, {DIST} string, {BAL_TYPE} string, moment string, balance string, overdrawn boolean, revision int"
# For each group of a lot, as JSON: its keys, the balance before its latest load time, that load time, the balance since,
# and how often it was taken up.
_STATE = "groups string"
#: Number of lots. It is part of a checkpoint: a stream that restarts must find its groups where they were.
LOTS = 2048
_ALERTS = f"{COUNTRY} string, {DIST} bigint, {BAL_TYPE} int, alert_ts timestamp_ntz, balance {SUM_TYPE}, overdrawn boolean, revision int"


def _follow_balances(lot: tuple, batches: Iterator, state: GroupState) -> Iterator:
    """The load times at which groups of one lot become overdrawn, or that an earlier batch has judged too early."""
    import pandas as pd

    changes: dict[tuple, dict[str, Decimal]] = {}
    told = []
    with localcontext(prec=60):
        for batch in batches:
            for *keys, moment, amount in zip(*[batch[c] for c in (*GROUP_KEYS, "moment", "amount")]):
                of_group = changes.setdefault(tuple(keys), {})
                of_group[moment] = of_group.get(moment, 0) + Decimal(amount)
        groups = {tuple(keys): rest for keys, *rest in json.loads(state.get[0])} if state.exists else {}
        for keys, of_group in changes.items():
            before, latest, balance, revision = groups.get(keys, ("0", "", "0", 0))
            before, balance = Decimal(before), Decimal(balance)
            judged = {}
            for moment in sorted(of_group):
                if moment > latest:
                    before, latest, revision = balance, moment, 0
                elif latest not in judged:
                    revision += 1
                balance += of_group[moment]
                judged[latest] = (str(balance), before >= 0 > balance, revision)
            groups[keys] = (str(before), latest, str(balance), revision)
            told += [(*keys, moment, *rest) for moment, rest in judged.items() if rest[1] or rest[2]]
    state.update((json.dumps([(keys, *rest) for keys, rest in groups.items()]),))
    yield pd.DataFrame(told, columns=[*GROUP_KEYS, "moment", "balance", "overdrawn", "revision"])


def start_overdrawn_stream(
    ledger_stream: DataFrame, alerts_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start adding alerts to the table in ``alerts_dir`` from a stream of ledger rows with load times."""
    # Text keeps large ids, exact amounts and far dates as they are on the way through pandas.
    changes = ledger_stream.select(
        *[F.col(c).cast("string") for c in GROUP_KEYS],
        F.date_format(LOAD_TS, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("moment"),
        F.coalesce(F.col(AMOUNT), F.lit(0)).cast("string").alias("amount"),
    )
    lots = changes.withColumn("lot", F.pmod(F.xxhash64(*GROUP_KEYS), F.lit(LOTS)))
    moments = lots.groupBy("lot").applyInPandasWithState(
        _follow_balances, _MOMENTS, _STATE, "append", GroupStateTimeout.NoTimeout
    )
    alerts = moments.select(
        *[F.col(c).cast(LEDGER_TYPES[c]) for c in GROUP_KEYS],
        F.col("moment").cast("timestamp_ntz").alias("alert_ts"),
        F.col("balance").cast(SUM_TYPE),
        "overdrawn",
        "revision",
    )
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", alerts_dir)
    return start(writer, checkpoint_dir, available_now)


def overdrawn_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """Every alert so far: the group's keys, ``alert_ts`` and the ``balance`` then."""
    told = spark.read.schema(_ALERTS).parquet(alerts_dir)
    last = told.groupBy(*GROUP_KEYS, "alert_ts").agg(F.max_by(F.struct("balance", "overdrawn"), "revision").alias("last"))
    return last.where("last.overdrawn").select(*GROUP_KEYS, "alert_ts", "last.balance")
