"""Balance reports: grouped totals per country, distributor and balance type.

Every report has the columns ``period, TRX_ISO_CNTRY_CD, DIST_ID, BAL_TYPE_ID,
TOTAL``. Rows are placed in periods by their transaction date; undated rows
only appear in the ``UNKNOWN`` report of the all-periods modes. TOTAL is the
exact decimal sum rounded half-even to two decimals, as text.

Plans are shaped for a very large ledger:

* a single report filters on the integer month index and aggregates once
  (one shuffle, with map-side combine);
* many reports over overlapping periods first reduce the ledger to monthly
  partials and then fan those out to the reports, so the ledger is read and
  shuffled once however many reports a run asks for;
* cumulative reports are running sums over the monthly partials, per group,
  instead of re-reading history for every cutoff.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspan.columns import (
    AMOUNT,
    GROUP_KEYS,
    LOAD_TS,
    MONTH,
    MONTH_INDEX,
    PERIOD,
    QUARTER,
    TOTAL,
    TRX_DT,
    TRX_ID,
    UNKNOWN,
)
from ledgerspan.functions.dates import (
    month_label,
    parse_label,
    period_label,
    quarter_label,
    quarter_of_month,
)
from ledgerspan.functions.money import total_text
from ledgerspan.operators.calendar import report_calendar
from ledgerspan.operators.periods import rows_in_months, with_month_index
from ledgerspan.operators.totals import (
    AMOUNT_COUNT,
    AMOUNT_SUM,
    ROW_COUNT,
    SUM_TYPE,
    amount_aggregates,
    dealt,
    merge_aggregates,
    monthly_partials,
    report_rows,
)

_PIDX = "__period_index"
# Join key of undated partials in span reports: below every month index.
_NO_MONTH = -(2**31)


def _check_freq(freq: str) -> str:
    value = (freq or "").strip().lower()
    if value not in (MONTH, QUARTER):
        raise ValueError(f"freq must be month or quarter, not {freq!r}")
    return value


def last_closed(freq: str, as_of: _dt.date) -> tuple[str, int, int]:
    """Label and inclusive month span of the last closed month or quarter before ``as_of``.

    The last closed month is the month before as_of's month; the last closed
    quarter is the quarter that contains the day three months before as_of.
    """
    freq = _check_freq(freq)
    month_index = as_of.year * 12 + as_of.month - 1
    if freq == MONTH:
        idx = month_index - 1
        label = f"{idx // 12:04d}M{idx % 12 + 1:02d}"
        return label, idx, idx
    q = (month_index - 3) // 3
    label = f"{q // 4:04d}Q{q % 4 + 1}"
    return label, q * 3, q * 3 + 2


def _period_index(freq: str):
    idx = F.col(MONTH_INDEX)
    return idx if freq == MONTH else quarter_of_month(idx)


def _single_report(
    ledger: DataFrame, label: str, first: int | None, last: int, date_col: str, tasks: int | None
) -> DataFrame:
    totals = (
        dealt(rows_in_months(ledger, first, last, date_col).select(*GROUP_KEYS, AMOUNT), tasks, *GROUP_KEYS)
        .groupBy(*GROUP_KEYS)
        .agg(*amount_aggregates())
        .withColumn(PERIOD, F.lit(label))
    )
    return report_rows(totals, PERIOD)


def report_last(ledger: DataFrame, freq: str, as_of: _dt.date, date_col: str = TRX_DT, tasks: int | None = None) -> DataFrame:
    """Totals over rows dated in the last closed month or quarter before ``as_of``."""
    label, first, last = last_closed(freq, as_of)
    return _single_report(ledger, label, first, last, date_col, tasks)


def report_upto(ledger: DataFrame, freq: str, as_of: _dt.date, date_col: str = TRX_DT, tasks: int | None = None) -> DataFrame:
    """Cumulative totals from the start of the data through the last closed period."""
    label, _, last = last_closed(freq, as_of)
    return _single_report(ledger, label, None, last, date_col, tasks)


def report_all(ledger: DataFrame, freq: str, date_col: str = TRX_DT, tasks: int | None = None) -> DataFrame:
    """One report per month or quarter present, plus UNKNOWN for undated rows.

    ``tasks`` (see ``ledger_tasks``) sums a large ledger in as many tasks as it needs.
    """
    freq = _check_freq(freq)
    periods = with_month_index(ledger, date_col).withColumn(_PIDX, _period_index(freq))
    totals = (
        dealt(periods.select(_PIDX, *GROUP_KEYS, AMOUNT), tasks, _PIDX, *GROUP_KEYS)
        .groupBy(_PIDX, *GROUP_KEYS)
        .agg(*amount_aggregates())
        .withColumn(PERIOD, F.coalesce(period_label(freq, F.col(_PIDX)), F.lit(UNKNOWN)))
    )
    return report_rows(totals, PERIOD)


def all_periods_from_partials(partials: DataFrame, freq: str) -> DataFrame:
    """All-periods totals (with amount columns) from monthly partials."""
    if freq == MONTH:
        totals = partials.withColumnRenamed(MONTH_INDEX, _PIDX)
    else:
        totals = (
            partials.withColumn(_PIDX, quarter_of_month(F.col(MONTH_INDEX)))
            .groupBy(_PIDX, *GROUP_KEYS)
            .agg(*merge_aggregates())
        )
    return totals.withColumn(PERIOD, F.coalesce(period_label(freq, F.col(_PIDX)), F.lit(UNKNOWN))).drop(_PIDX)


def report_all_months_and_quarters(ledger: DataFrame, date_col: str = TRX_DT, tasks: int | None = None) -> DataFrame:
    """All monthly and all quarterly reports from one read of the ledger, with ``freq``."""
    partials = monthly_partials(ledger, date_col, tasks)
    months = all_periods_from_partials(partials, MONTH).withColumn("freq", F.lit(MONTH))
    quarters = all_periods_from_partials(partials, QUARTER).withColumn("freq", F.lit(QUARTER))
    return report_rows(months.unionByName(quarters), "freq", PERIOD)


def span_totals(partials: DataFrame, entries: DataFrame, entry_cols: list[str]) -> DataFrame:
    """Totals per report entry from monthly partials.

    ``entries`` has ``entry_cols`` plus ``first_month`` and ``last_month``
    (inclusive month indexes); a null ``first_month`` means no lower bound.
    Entries may overlap: a month counts in every entry that covers it.

    Entries over the same months share one sum. Each span is expanded to the
    months it covers and joined to the partials on the month index; the calendar
    is broadcast, as it has no more than a row for each month of each span. Months before the earliest
    start of any entry are folded into one sentinel month that only the
    open-ended entries cover, so an open-ended entry expands to a bounded
    number of months whatever the data's history. The earliest start is a
    scalar subquery over the calendar, so building the plan runs no job.
    """
    first, last = F.col("first_month"), F.col("last_month")
    floor = entries.agg(F.min(F.coalesce(first, last))).scalar()
    sentinel = F.coalesce(floor, F.lit(0)) - 1
    span = ["__first", "__last"]
    spans = entries.select(*entry_cols, F.coalesce(first, sentinel).cast("int").alias("__first"), last.cast("int").alias("__last"))
    months = spans.select(*span).distinct().select(*span, F.explode(F.sequence(*span)).alias("__month"))
    # Undated partials get a key no entry covers (entries start at year 0 or
    # later, so the sentinel is at least -1). A null key would let the optimizer
    # push a not-null filter below the partial aggregate, and the branches of a
    # run that share these partials could then no longer reuse one ledger scan.
    idx = F.col(MONTH_INDEX)
    keyed = partials.withColumn(
        "__month", F.when(idx.isNotNull(), F.greatest(idx, sentinel)).otherwise(F.lit(_NO_MONTH))
    )
    sums = keyed.join(F.broadcast(months), "__month").groupBy(*span, *GROUP_KEYS).agg(*merge_aggregates())
    return sums.join(F.broadcast(spans), span).select(*entry_cols, *GROUP_KEYS, AMOUNT_SUM, AMOUNT_COUNT, ROW_COUNT)


def range_entries(spark: SparkSession, expr: str) -> DataFrame:
    """The reports that a range expression asks for (see ``report_calendar``)."""
    request = spark.createDataFrame([(0, expr)], "request_id bigint, range_expr string")
    return report_calendar(request).select("freq", PERIOD, "first_month", "last_month")


def report_entries(ledger: DataFrame, entries: DataFrame, date_col: str = TRX_DT, tasks: int | None = None) -> DataFrame:
    """One report for each of the entries, with its ``freq``."""
    # A filter on a grouping key, so it reaches the ledger rows before they are summed.
    bounds = [entries.agg(pick).scalar() for pick in (F.min("first_month"), F.max("last_month"))]
    partials = monthly_partials(ledger, date_col, tasks).where(F.col(MONTH_INDEX).between(*bounds))
    return report_rows(span_totals(partials, entries, ["freq", PERIOD]), "freq", PERIOD)


def report_range(ledger: DataFrame, expr: str, date_col: str = TRX_DT) -> DataFrame:
    """Reports for each entry of a range expression."""
    return report_entries(ledger, range_entries(ledger.sparkSession, expr), date_col).drop("freq")


def upto_backfill(ledger: DataFrame, first: str, last: str, date_col: str = TRX_DT) -> DataFrame:
    """The cumulative report of every period from ``first`` through ``last``.

    Rows before ``first`` are folded into ``first``; per group, a running sum
    over the periods in order gives each cutoff's total, and each partial row
    is repeated for the periods until the group's next partial. A group, once
    present, appears in every later period. The window holds one group's
    periods, never its ledger rows.
    """
    freq_a, lo = parse_label(first)
    freq_b, hi = parse_label(last)
    if freq_a != freq_b:
        raise ValueError(f"backfill ends have different units: {first!r}, {last!r}")
    if lo > hi:
        raise ValueError(f"backfill span is reversed: {first!r} after {last!r}")
    pidx = _period_index(freq_a)
    partial = (
        with_month_index(ledger, date_col)
        .withColumn(_PIDX, pidx)
        .where(F.col(_PIDX) <= hi)
        .withColumn(_PIDX, F.greatest(F.col(_PIDX), F.lit(lo)))
        .groupBy(_PIDX, *GROUP_KEYS)
        .agg(F.sum(AMOUNT).cast(SUM_TYPE).alias(AMOUNT_SUM))
    )
    w = Window.partitionBy(*GROUP_KEYS).orderBy(_PIDX)
    running = partial.select(
        *GROUP_KEYS,
        _PIDX,
        F.sum(AMOUNT_SUM).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(AMOUNT_SUM),
        F.coalesce(F.lead(_PIDX).over(w) - 1, F.lit(hi)).alias("__until"),
    )
    spread = running.withColumn(_PIDX, F.explode(F.sequence(F.col(_PIDX), F.col("__until"))))
    return spread.select(
        period_label(freq_a, F.col(_PIDX)).alias(PERIOD),
        *GROUP_KEYS,
        total_text(F.col(AMOUNT_SUM)).alias(TOTAL),
    )


def report_as_loaded_at(ledger: DataFrame, load_cutoff: _dt.datetime, date_col: str = TRX_DT) -> DataFrame:
    """All-months reports over the rows loaded on or before ``load_cutoff``.

    The cutoff is a plain predicate on LOAD_TS, which Parquet scans push down.
    It is built from text as a timestamp without time zone, like LOAD_TS, so
    the session time zone cannot shift it.
    """
    cutoff = F.lit(load_cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    return report_all(ledger.where(F.col(LOAD_TS) <= cutoff), MONTH, date_col)


def late_row_restatement(ledger: DataFrame, grace_days: int = 5, date_col: str = TRX_DT) -> DataFrame:
    """Monthly report rows whose total changed after the month closed.

    A month closes at midnight on the first day of the next month plus
    ``grace_days``. Both totals come from one aggregation: the first total sums
    only rows loaded before the close, the final total sums all rows.
    """
    idx = F.col(MONTH_INDEX)
    next_month = idx + 1
    close = F.date_add(
        F.make_date(F.floor(next_month / 12).cast("int"), (next_month % 12 + 1).cast("int"), F.lit(1)),
        grace_days,
    ).cast("timestamp_ntz")
    on_time = F.col(LOAD_TS) < close
    totals = (
        with_month_index(ledger, date_col)
        .where(idx.isNotNull())
        .groupBy(MONTH_INDEX, *GROUP_KEYS)
        .agg(
            F.sum(F.when(on_time, F.col(AMOUNT))).cast(SUM_TYPE).alias("first_sum"),
            F.max(on_time).alias("any_on_time"),
            F.sum(AMOUNT).cast(SUM_TYPE).alias("final_sum"),
        )
    )
    first_total = F.when(F.col("any_on_time"), total_text(F.col("first_sum")))
    out = totals.select(
        month_label(idx).alias(PERIOD),
        *GROUP_KEYS,
        first_total.alias("first_total"),
        total_text(F.col("final_sum")).alias("final_total"),
    )
    return out.where(~F.col("first_total").eqNullSafe(F.col("final_total")))


def period_control_totals(ledger: DataFrame, date_col: str = TRX_DT) -> DataFrame:
    """Row count, amount count, exact sum and group count per month and quarter.

    Undated rows report under UNKNOWN for both frequencies. Group counts are
    exact: the monthly partials have one row per (month, group), so counting
    them per month counts distinct groups without a distinct aggregate.
    """
    partials = monthly_partials(ledger, date_col)
    by_quarter = (
        partials.withColumn(_PIDX, quarter_of_month(F.col(MONTH_INDEX)))
        .groupBy(_PIDX, *GROUP_KEYS)
        .agg(*merge_aggregates())
    )
    months = partials.withColumnRenamed(MONTH_INDEX, _PIDX).withColumn("freq", F.lit(MONTH))
    quarters = by_quarter.withColumn("freq", F.lit(QUARTER))
    both = months.unionByName(quarters)
    controls = both.groupBy("freq", _PIDX).agg(
        F.sum(ROW_COUNT).alias(ROW_COUNT),
        F.sum(AMOUNT_COUNT).alias(AMOUNT_COUNT),
        F.sum(AMOUNT_SUM).cast(SUM_TYPE).alias(AMOUNT_SUM),
        F.count(F.lit(1)).alias("group_count"),
    )
    return controls.select(
        "freq",
        F.coalesce(period_label(F.col("freq"), F.col(_PIDX)), F.lit(UNKNOWN)).alias(PERIOD),
        F.col(ROW_COUNT).cast("bigint"),
        F.col(AMOUNT_COUNT).cast("bigint"),
        AMOUNT_SUM,
        F.col("group_count").cast("bigint"),
    )


def quarter_month_reconciliation(ledger: DataFrame, date_col: str = TRX_DT) -> DataFrame:
    """Quarter totals beside the sum of their monthly totals, per group.

    One aggregate holds the quarter's sum and those of its three months, so the
    ledger is read and shuffled once.
    """
    idx = F.col(MONTH_INDEX)
    months = [F.sum(F.when(idx % 3 == i, F.col(AMOUNT))).cast(SUM_TYPE).alias(f"month_{i}") for i in range(3)]
    sums = (
        with_month_index(ledger, date_col)
        .where(idx.isNotNull())
        .withColumn(_PIDX, quarter_of_month(idx))
        .groupBy(_PIDX, *GROUP_KEYS)
        .agg(F.sum(AMOUNT).cast(SUM_TYPE).alias("quarter_sum"), *months)
    )
    parts = F.array_compact(F.array(*[f"month_{i}" for i in range(3)]))
    total = F.aggregate(parts, F.lit(0).cast(SUM_TYPE), lambda a, b: (a + b).cast(SUM_TYPE))
    out = sums.withColumn("months_sum", F.when(F.size(parts) > 0, total))
    return out.select(
        quarter_label(F.col(_PIDX)).alias(PERIOD),
        *GROUP_KEYS,
        "quarter_sum",
        "months_sum",
        F.col("quarter_sum").eqNullSafe(F.col("months_sum")).alias("matches"),
    )


def balance_rollforward(ledger: DataFrame, date_col: str = TRX_DT) -> DataFrame:
    """Opening balance, movement and closing balance of each month in which a group has rows.

    The running sum goes over a group's monthly sums, never over its ledger rows.
    """
    monthly = (
        with_month_index(ledger, date_col)
        .where(F.col(MONTH_INDEX).isNotNull())
        .groupBy(MONTH_INDEX, *GROUP_KEYS)
        .agg(F.coalesce(F.sum(AMOUNT), F.lit(0)).cast(SUM_TYPE).alias("movement"))
    )
    so_far = Window.partitionBy(*GROUP_KEYS).orderBy(MONTH_INDEX).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = monthly.withColumn("closing", F.sum("movement").over(so_far).cast(SUM_TYPE))
    opening = (F.col("closing") - F.col("movement")).cast(SUM_TYPE).alias("opening")
    return closing.select(month_label(F.col(MONTH_INDEX)).alias(PERIOD), *GROUP_KEYS, opening, "movement", "closing")


def year_to_date(ledger: DataFrame, date_col: str = TRX_DT) -> DataFrame:
    """For every month with dated rows, each balance's movement of the month, the year to date and the same months a year before.

    A month's sum counts for its own month, for the rest of its year and for the same months of
    the next. A group's sums that count in one year, at most 24, are brought together
    first, and its reports of that year are made from them in place. So no task
    gathers the many report rows that each sum takes part in.
    """
    idx, report = F.col(MONTH_INDEX), F.col("report")
    sums = monthly_partials(ledger, date_col).where(idx.isNotNull()).select(MONTH_INDEX, *GROUP_KEYS, AMOUNT_SUM)
    # At most one row for each month of the calendar.
    present = sums.select(idx.alias("report")).distinct()
    year = F.floor(idx / 12).cast("int")
    # "at" is the month of that year in which a sum begins to count.
    counted = sums.select(*GROUP_KEYS, AMOUNT_SUM, F.inline(F.array(*[
        F.struct((year + later).alias("year"), (idx + 12 * later).alias("at"), F.lit(later == 0).alias("current")) for later in (0, 1)
    ])))
    by_year = counted.groupBy(*GROUP_KEYS, "year").agg(F.collect_list(F.struct("at", "current", AMOUNT_SUM)).alias("sums"))
    first = F.array_min("sums.at")
    reports = by_year.select("*", F.explode(F.sequence(first, F.col("year") * 12 + 11)).alias("report")).join(F.broadcast(present), "report")

    def total(kept):
        amounts = F.filter("sums", lambda s: kept(s) & s[AMOUNT_SUM].isNotNull())
        added = F.aggregate(amounts, F.lit(0).cast(SUM_TYPE), lambda so_far, s: (so_far + s[AMOUNT_SUM]).cast(SUM_TYPE))
        return total_text(F.when(F.size(amounts) > 0, added))

    return reports.select(
        month_label(report).alias(PERIOD),
        *GROUP_KEYS,
        total(lambda s: s["current"] & (s["at"] == report)).alias("month_total"),
        total(lambda s: s["current"] & (s["at"] <= report)).alias("year_total"),
        total(lambda s: ~s["current"] & (s["at"] <= report)).alias("prior_year_total"),
    )


def open_balance_origins(ledger: DataFrame, as_of: _dt.date, date_col: str = TRX_DT) -> DataFrame:
    """The months from which each open balance stems, the oldest amounts being settled first.

    ``balance`` is the cumulative total through the last closed month before
    ``as_of``. It consists of the newest amounts of its own sign; the month that
    reaches it gives only what is missing. The window holds one group's monthly sums.
    """
    _, _, last = last_closed(MONTH, as_of)
    idx, amount, balance = F.col(MONTH_INDEX), F.col(AMOUNT), F.col("balance")
    group = Window.partitionBy(*GROUP_KEYS)
    monthly = (
        with_month_index(ledger, date_col)
        .where(idx <= last)
        .groupBy(MONTH_INDEX, *GROUP_KEYS)
        .agg(*[F.coalesce(F.sum(F.when(side, amount)), F.lit(0)).cast(SUM_TYPE).alias(n) for n, side in (("up", amount > 0), ("down", amount < 0))])
        .withColumn("balance", F.sum(F.col("up") + F.col("down")).over(group).cast(SUM_TYPE))
        .withColumn("part", F.when(balance > 0, F.col("up")).otherwise(-F.col("down")))
    )
    newer = group.orderBy(idx.desc()).rowsBetween(Window.unboundedPreceding, -1)
    missing = F.abs(balance) - F.coalesce(F.sum("part").over(newer), F.lit(0))
    open_part = monthly.withColumn("open", F.greatest(F.least("part", missing), F.lit(0))).where((F.col("open") > 0) & (balance != 0))
    return open_part.select(
        *GROUP_KEYS, month_label(idx).alias(PERIOD), (F.col("open") * F.signum("balance").cast("int")).cast(SUM_TYPE).alias("open_amount"), "balance"
    )


def ledger_differences(ledger: DataFrame, extracts: DataFrame, date_col: str = TRX_DT) -> DataFrame:
    """Monthly balances on which the ledger and the extracts differ in rows or amount, those that one side lacks included.

    Both sides are summed on their own and then together, so a null key meets a null key without a join.
    """
    sides = []
    for side, rows in (("ledger", ledger), ("extract", extracts)):
        sums = monthly_partials(rows, date_col).select(MONTH_INDEX, *GROUP_KEYS, ROW_COUNT, AMOUNT_SUM)
        sides.append(sums.withColumn("side", F.lit(side)))
    of = lambda side, column: F.when(F.col("side") == side, F.col(column))
    both = sides[0].unionByName(sides[1]).groupBy(MONTH_INDEX, *GROUP_KEYS).agg(
        *[F.coalesce(F.sum(of(side, ROW_COUNT)), F.lit(0)).alias(f"{side}_rows") for side in ("ledger", "extract")],
        *[F.sum(of(side, AMOUNT_SUM)).cast(SUM_TYPE).alias(f"{side}_sum") for side in ("ledger", "extract")],
    )
    same = (F.col("ledger_rows") == F.col("extract_rows")) & F.col("ledger_sum").eqNullSafe(F.col("extract_sum"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return both.where(~same).select(
        F.coalesce(month_label(F.col(MONTH_INDEX)), F.lit(UNKNOWN)).alias(PERIOD),
        *GROUP_KEYS,
        "ledger_rows",
        "extract_rows",
        "ledger_sum",
        "extract_sum",
        (zero("ledger_sum") - zero("extract_sum")).cast(SUM_TYPE).alias("difference"),
    )


def double_loaded_postings(ledger: DataFrame, date_col: str = TRX_DT) -> DataFrame:
    """Monthly report rows that count a posting more than once, as reported and as corrected.

    Rows equal in everything but their load time are loads of one posting.
    """
    postings = ledger.groupBy(TRX_ID, *GROUP_KEYS, AMOUNT, date_col).agg(
        F.count(F.lit(1)).alias("loads"), F.sum(AMOUNT).cast(SUM_TYPE).alias("loaded_sum")
    )
    totals = (
        with_month_index(postings, date_col)
        .groupBy(MONTH_INDEX, *GROUP_KEYS)
        .agg(
            F.sum(F.col("loads") - 1).alias("extra_rows"),
            F.sum("loaded_sum").cast(SUM_TYPE).alias("reported"),
            F.sum(AMOUNT).cast(SUM_TYPE).alias("corrected"),
        )
        .where(F.col("extra_rows") > 0)
    )
    return totals.select(
        F.coalesce(month_label(F.col(MONTH_INDEX)), F.lit(UNKNOWN)).alias(PERIOD),
        *GROUP_KEYS,
        "extra_rows",
        total_text(F.col("reported")).alias("reported_total"),
        total_text(F.col("corrected")).alias("corrected_total"),
    )


def report_size_estimate(ledger: DataFrame, rsd: float = 0.01, date_col: str = TRX_DT) -> DataFrame:
    """Estimated number of rows of each monthly report (distinct groups per month).

    HyperLogLog++ sketches are built per task and merged, so the estimate costs
    one shuffle of sketches. Null-ness flags are hashed beside the keys so
    that a null in one key never collides with a value in another. With the
    default relative standard deviation of 1%, estimates stay well within 5%.
    """
    key = F.struct(*[c for k in GROUP_KEYS for c in (F.col(k), F.col(k).isNull())])
    est = (
        with_month_index(ledger, date_col)
        .groupBy(MONTH_INDEX)
        .agg(F.approx_count_distinct(key, rsd).alias("est_rows"))
    )
    return est.select(
        F.coalesce(month_label(F.col(MONTH_INDEX)), F.lit(UNKNOWN)).alias(PERIOD),
        F.col("est_rows").cast("double"),
    )

