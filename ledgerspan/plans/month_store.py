"""The ledger as a table stored by transaction month, so that reports read only their own months.

Rows arrive in batches, one for each calendar month of their load time. A row
goes to the partition of its own month (``UNKNOWN`` if it is undated) and of its
batch: late rows join the month they are dated in, and a batch that is loaded
again, after a stop for example, replaces its own rows.

The reports and filters of this library take the store as their ledger with
``date_col="period"``; the months they ask for then choose the partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspan.columns import LOAD_TS, MONTH_INDEX, PERIOD, TRX_DT, UNKNOWN
from ledgerspan.functions.dates import month_label, typed_month_index
from ledgerspan.operators.periods import with_month_index
from ledgerspan.operators.reports import range_entries, report_entries
from ledgerspan.operators.totals import amount_aggregates

LOAD_MONTH = "load_month"


def load_batches(rows: DataFrame, store_dir: str, date_col: str = TRX_DT) -> None:
    """Add whole batches to the store, or replace them: all rows of one or more load months, columns unchanged.

    Rows meet by partition before they are written, so that small ones become one
    file; adaptive execution splits a large one.
    """
    placed = with_month_index(rows, date_col).withColumns(
        {PERIOD: F.coalesce(month_label(F.col(MONTH_INDEX)), F.lit(UNKNOWN)), LOAD_MONTH: month_label(typed_month_index(F.col(LOAD_TS)))}
    )
    (
        placed.drop(MONTH_INDEX)
        .hint("rebalance", PERIOD, LOAD_MONTH)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PERIOD, LOAD_MONTH)
        .parquet(store_dir)
    )


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """All stored rows, with their ``period`` and ``load_month``."""
    return spark.read.parquet(store_dir)


def store_range_report(spark: SparkSession, store_dir: str, expr: str) -> DataFrame:
    """The reports of a range expression, from the stored months that it covers."""
    entries = range_entries(spark, expr)
    covered = entries.select(F.explode(F.sequence("first_month", "last_month")).alias("month"))
    months = covered.agg(F.collect_set(month_label(F.col("month")))).scalar()
    rows = read_store(spark, store_dir).where(F.array_contains(months, F.col(PERIOD)))
    return report_entries(rows, entries, PERIOD).drop("freq")


def arrivals(store: DataFrame) -> DataFrame:
    """Rows and exact balance of each stored month by the month in which they loaded."""
    return store.groupBy(PERIOD, LOAD_MONTH).agg(*amount_aggregates()).select(PERIOD, LOAD_MONTH, "row_count", "amount_sum")
