"""Keeping all-months reports current as ledger rows or landing files arrive.

Each stream is one aggregation of Structured Streaming: the exact sum of every
month and group, held in Spark's state store under the query's checkpoint. The
checkpoint also records which input has been counted, so a stopped query
goes on where it was, without losing or repeating rows. There is no watermark:
a late row adds to its old month. ``all_months_from_state`` reads the report
from the checkpoint with Spark's ``statestore`` source, also while the query runs.

The state has one row per month and group. For many millions of them, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which
keeps state on disk. The number of state partitions is the
``spark.sql.shuffle.partitions`` of a query's first start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerspan.columns import AMOUNT, GROUP_KEYS, MONTH, MONTH_INDEX, PERIOD, UNKNOWN
from ledgerspan.functions.dates import period_label
from ledgerspan.operators.periods import with_month_index
from ledgerspan.operators.totals import AMOUNT_SUM, report_rows
from ledgerspan.sources.csv_lines import classify_lines_with_headers, headers, split_classified

#: The lines of one file are joined to its event in so many parts, so a huge file is not one task's work.
_PARTS_PER_FILE = 16


def start(writer: DataStreamWriter, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Start a query that either takes what has arrived and ends, or looks for input every minute."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_ledger_stream(ledger_stream: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping monthly totals of a stream of ledger rows."""
    totals = with_month_index(ledger_stream).groupBy(MONTH_INDEX, *GROUP_KEYS).agg(F.sum(AMOUNT).alias(AMOUNT_SUM))
    return start(totals.writeStream.outputMode("update").format("noop"), checkpoint_dir, available_now)


def _parsed_files(ready_events: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, malformed lines) of the files that the events name, as streams."""
    files = ready_events.select("file_id").join(headers(lines), "file_id", "left")
    files = files.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS_PER_FILE - 1))))
    placed = lines.withColumn("__part", F.pmod(F.col("line_no").cast("int"), F.lit(_PARTS_PER_FILE)))
    return split_classified(classify_lines_with_headers(files.join(placed, ["file_id", "__part"])))


def start_ready_files_stream(
    ready_events: DataFrame, lines: DataFrame, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start keeping monthly totals of landing files, each counted as its marker appears.

    ``ready_events`` streams one row with a ``file_id`` per file; ``lines`` is the
    lines table of the landing files. Malformed lines are left out; see ``start_quarantine_stream``.
    """
    rows, _ = _parsed_files(ready_events, lines)
    return start_ledger_stream(rows, checkpoint_dir, available_now)


def start_quarantine_stream(
    ready_events: DataFrame, lines: DataFrame, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start adding the malformed lines of ready files to the table in ``quarantine_dir``, each once."""
    _, bad = _parsed_files(ready_events, lines)
    writer = bad.writeStream.format("parquet").option("path", quarantine_dir)
    return start(writer, checkpoint_dir, available_now)


def all_months_from_state(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """All-months report (period, keys, TOTAL) of everything that a stream has counted so far.

    ``checkpoint_dir`` is that of ``start_ledger_stream`` or ``start_ready_files_stream``,
    after its first batch.
    """
    state = spark.read.format("statestore").load(checkpoint_dir)
    # A sum's state holds the sum so far and whether it has seen no amount yet.
    amount = F.when(~F.col("value.isEmpty"), F.col("value.sum")).alias(AMOUNT_SUM)
    totals = state.select("key.*", amount)
    totals = totals.withColumn(PERIOD, F.coalesce(period_label(MONTH, F.col(MONTH_INDEX)), F.lit(UNKNOWN)))
    return report_rows(totals, PERIOD)
