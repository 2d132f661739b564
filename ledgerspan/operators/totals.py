"""Grouped balance totals.

The unit of work shared by every report is the *monthly partial*: one row per
(month index, country, distributor, balance type) with the exact sum of the
amounts, the number of non-null amounts and the number of rows. Spark builds it
with a partial (map-side) aggregate, so each task ships at most one row per
month and group however many ledger rows it read, and a distributor that
holds a large share of the ledger costs no more than any other group in the
shuffle. Quarters, cumulative totals and span reports are re-aggregations of
this much smaller table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspan.columns import AMOUNT, GROUP_KEYS, MONTH_INDEX, PERIOD, REPORT_ORDER, TOTAL, TRX_DT
from ledgerspan.functions.money import total_text
from ledgerspan.operators.periods import with_month_index

AMOUNT_SUM = "amount_sum"
AMOUNT_COUNT = "amount_count"
ROW_COUNT = "row_count"
SUM_TYPE = "decimal(38,6)"
#: A task sums, sorts or writes about this many rows, however many there are in all.
TASK_ROWS = 500_000
#: Fewer rows than this are not worth a task of their own.
SMALL_TASK = 20_000


def task_count(spark: SparkSession, rows: int, most: int = TASK_ROWS) -> int:
    """Number of tasks for so many rows, of which none is to take more than about ``most``."""
    return max(rows // most, min(rows // SMALL_TASK, int(spark.conf.get("spark.sql.shuffle.partitions")))) + 1


def ledger_tasks(ledger: DataFrame, most: int = TASK_ROWS) -> int:
    """Number of tasks for the sums of a ledger. Counting a Parquet table reads only the ends of its files."""
    return task_count(ledger.sparkSession, ledger.count(), most)


def dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Rows dealt out to ``tasks`` tasks by their keys, or as they are if no number is given.

    Sums by these keys, and by these and others, then take no further shuffle, and no
    task's groups become more as the table grows.
    """
    return rows if tasks is None else rows.repartition(tasks, *keys)


def amount_aggregates(amount: Column | None = None) -> list[Column]:
    """Exact sum, count of non-null amounts and row count (of BAL_AMT by default)."""
    amount = F.col(AMOUNT) if amount is None else amount
    return [
        F.sum(amount).cast(SUM_TYPE).alias(AMOUNT_SUM),
        F.count(amount).alias(AMOUNT_COUNT),
        F.count(F.lit(1)).alias(ROW_COUNT),
    ]


def merge_aggregates() -> list[Column]:
    """Re-aggregate partial rows produced by ``amount_aggregates``."""
    return [
        F.sum(AMOUNT_SUM).cast(SUM_TYPE).alias(AMOUNT_SUM),
        F.sum(AMOUNT_COUNT).alias(AMOUNT_COUNT),
        F.sum(ROW_COUNT).alias(ROW_COUNT),
    ]


def monthly_partials(ledger: DataFrame, date_col: str = TRX_DT, tasks: int | None = None) -> DataFrame:
    """One row per (month index, group) with exact partial sums; undated rows
    form the groups with a null month index. With a number of ``tasks``, all rows
    of a group lie in the same one."""
    rows = with_month_index(ledger, date_col).select(MONTH_INDEX, *GROUP_KEYS, AMOUNT)
    return dealt(rows, tasks, *GROUP_KEYS).groupBy(MONTH_INDEX, *GROUP_KEYS).agg(*amount_aggregates())


def balance_totals(ledger: DataFrame) -> DataFrame:
    """Exact unrounded balance and row count per group over the whole ledger."""
    return ledger.groupBy(*GROUP_KEYS).agg(
        F.sum(AMOUNT).cast(SUM_TYPE).alias("total"), F.count(F.lit(1)).alias(ROW_COUNT)
    )


def report_rows(totals: DataFrame, *leading: str) -> DataFrame:
    """Project aggregated rows to report columns: leading columns, keys, TOTAL."""
    return totals.select(*leading, *GROUP_KEYS, total_text(F.col(AMOUNT_SUM)).alias(TOTAL))


def report_order_columns() -> list[Column]:
    """Report file order: country, balance type, distributor, ascending, nulls first."""
    return [F.col(c).asc_nulls_first() for c in REPORT_ORDER]


def ensure_checkpoint_dir(spark) -> str:
    """The shared checkpoint folder, taken from ``spark.checkpoint.dir`` when the
    context has none yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def with_positions(reports: DataFrame, period_col: str = PERIOD, name: str = "position") -> DataFrame:
    """Number the rows of each report in file order, from 1, without putting a
    whole report in one task.

    Rows are range-partitioned and sorted by (period, file order); each row is
    tagged with its partition and its place in it, and that tagged table is
    checkpointed so every later use sees the same partitioning. A small table
    of row counts per (partition, period) gives each partition's offset within
    each period; the position is that offset plus the row's place among the
    period's rows in its partition.
    """
    ensure_checkpoint_dir(reports.sparkSession)
    order = [F.col(period_col).asc_nulls_first(), *report_order_columns()]
    tagged = (
        reports.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"__pid": F.spark_partition_id(), "__rid": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("__pid", period_col).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__rid").alias("__first")
    )
    earlier = Window.partitionBy(period_col).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    # One row per (partition, period) present: at most partitions + periods rows.
    numbered = tagged.join(F.broadcast(offsets.drop("__n")), ["__pid", period_col])
    position = (F.col("__offset") + F.col("__rid") - F.col("__first") + 1).cast("int")
    return numbered.withColumn(name, position).drop("__pid", "__rid", "__first", "__offset")
