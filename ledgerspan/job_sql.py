"""Reference SQL (DuckDB dialect) for the jobs in ``ledgerspan.jobs``.

Each statement restates what a job returns, over views named after the
tables (``bal_ledger``, ``report_requests``, ``ledger_files``,
``ledger_file_lines``), with the jobs' default parameters. The statements
place rows in periods by comparing period labels as text and parse CSV lines
by splitting on quote characters, independently of the month-index
arithmetic and regular expressions the Spark code uses, so the two can check
each other. Tests run both and compare the rows.
"""

from __future__ import annotations

# Ledger rows with their parsed transaction date and month and quarter labels.
_LABELLED = r"""
dated AS (
    SELECT l.*,
           CASE WHEN regexp_full_match(regexp_extract(TRX_DT, '^\s*(\S*)', 1), '\d{1,2}/\d{1,2}/\d{4}')
                THEN CAST(try_strptime(regexp_extract(TRX_DT, '^\s*(\S*)', 1), '%m/%d/%Y') AS DATE)
           END AS d
    FROM {ledger} l
),
labelled AS (
    SELECT *,
           strftime(d, '%Y') || 'M' || strftime(d, '%m') AS mlabel,
           strftime(d, '%Y') || 'Q' || CAST(quarter(d) AS VARCHAR) AS qlabel
    FROM dated
)"""

_TOTAL = "CAST(round_even(SUM(BAL_AMT), 2) AS VARCHAR)"
_KEYS = "TRX_ISO_CNTRY_CD, DIST_ID, BAL_TYPE_ID"

# Range expression terms of a relation src(request_id, range_expr).
_TERMS = r"""
pieces AS (
    SELECT request_id,
           CAST(unnest(generate_series(1, len(parts))) AS INTEGER) AS term_no,
           regexp_replace(unnest(parts), '^\s+|\s+$', '', 'g') AS term
    FROM (SELECT request_id, string_split(range_expr, ',') AS parts FROM src WHERE range_expr IS NOT NULL)
),
parsed AS (
    SELECT *,
           regexp_full_match(term, '\d{4}[MQ]\d{1,2}((-|\.\.)\d{4}[MQ]\d{1,2})?') AS shape,
           TRY_CAST(regexp_extract(term, '^(\d{4})([MQ])(\d{1,2})', 1) AS INTEGER) AS y1,
           regexp_extract(term, '^(\d{4})([MQ])(\d{1,2})', 2) AS u1,
           TRY_CAST(regexp_extract(term, '^(\d{4})([MQ])(\d{1,2})', 3) AS INTEGER) AS n1,
           regexp_extract(term, '^\d{4}[MQ]\d{1,2}(-|\.\.)', 1) AS sep,
           TRY_CAST(regexp_extract(term, '(\d{4})([MQ])(\d{1,2})$', 1) AS INTEGER) AS y2,
           regexp_extract(term, '(\d{4})([MQ])(\d{1,2})$', 2) AS u2,
           TRY_CAST(regexp_extract(term, '(\d{4})([MQ])(\d{1,2})$', 3) AS INTEGER) AS n2
    FROM pieces
),
checked AS (
    SELECT *,
           CASE WHEN u1 = 'M' THEN 12 ELSE 4 END AS per_year,
           COALESCE(shape AND (sep = '' OR u1 = u2)
                    AND n1 BETWEEN 1 AND CASE WHEN u1 = 'M' THEN 12 ELSE 4 END
                    AND n2 BETWEEN 1 AND CASE WHEN u1 = 'M' THEN 12 ELSE 4 END
                    AND y1 * 100 + n1 <= y2 * 100 + n2, FALSE) AS valid,
           lpad(CAST(y1 AS VARCHAR), 4, '0') || u1
               || CASE WHEN u1 = 'M' THEN lpad(CAST(n1 AS VARCHAR), 2, '0') ELSE CAST(n1 AS VARCHAR) END AS lab1,
           lpad(CAST(y2 AS VARCHAR), 4, '0') || u1
               || CASE WHEN u1 = 'M' THEN lpad(CAST(n2 AS VARCHAR), 2, '0') ELSE CAST(n2 AS VARCHAR) END AS lab2
    FROM parsed
),
listed AS (
    SELECT request_id, u1, per_year,
           unnest(generate_series(y1 * per_year + n1 - 1, y2 * per_year + n2 - 1)) AS k
    FROM checked WHERE valid AND sep = '-'
),
entries AS (
    SELECT request_id, u1,
           lpad(CAST(k // per_year AS VARCHAR), 4, '0') || u1
               || CASE WHEN u1 = 'M' THEN lpad(CAST(k % per_year + 1 AS VARCHAR), 2, '0')
                       ELSE CAST(k % per_year + 1 AS VARCHAR) END AS lo,
           lpad(CAST(k // per_year AS VARCHAR), 4, '0') || u1
               || CASE WHEN u1 = 'M' THEN lpad(CAST(k % per_year + 1 AS VARCHAR), 2, '0')
                       ELSE CAST(k % per_year + 1 AS VARCHAR) END AS hi
    FROM listed
    UNION ALL
    SELECT request_id, u1, lab1, lab2 FROM checked WHERE valid AND sep <> '-'
),
calendar AS (
    SELECT DISTINCT request_id,
           CASE WHEN lo = hi THEN lo ELSE lo || '..' || hi END AS period,
           CASE WHEN u1 = 'M' THEN 'month' ELSE 'quarter' END AS freq,
           lo, hi
    FROM entries
),
calendar_months AS (
    SELECT *,
           CAST(CASE WHEN freq = 'month'
                     THEN CAST(left(lo, 4) AS INTEGER) * 12 + CAST(substr(lo, 6) AS INTEGER) - 1
                     ELSE CAST(left(lo, 4) AS INTEGER) * 12 + 3 * CAST(substr(lo, 6) AS INTEGER) - 3 END
                AS INTEGER) AS first_month,
           CAST(CASE WHEN freq = 'month'
                     THEN CAST(left(hi, 4) AS INTEGER) * 12 + CAST(substr(hi, 6) AS INTEGER) - 1
                     ELSE CAST(left(hi, 4) AS INTEGER) * 12 + 3 * CAST(substr(hi, 6) AS INTEGER) - 1 END
                AS INTEGER) AS last_month
    FROM calendar
)"""

_VALIDATION = r"""
validation AS (
    SELECT r.*,
           CASE WHEN range_expr IS NOT NULL THEN 'range'
                WHEN lower(regexp_replace(mode, '^\s+|\s+$', '', 'g')) IN ('last', 'upto', 'all')
                 AND lower(regexp_replace(freq, '^\s+|\s+$', '', 'g')) IN ('month', 'quarter')
                THEN lower(regexp_replace(mode, '^\s+|\s+$', '', 'g'))
                ELSE 'invalid' END AS path,
           CASE WHEN range_expr IS NULL
                 AND lower(regexp_replace(mode, '^\s+|\s+$', '', 'g')) IN ('last', 'upto', 'all')
                 AND lower(regexp_replace(freq, '^\s+|\s+$', '', 'g')) IN ('month', 'quarter')
                THEN lower(regexp_replace(freq, '^\s+|\s+$', '', 'g')) END AS vfreq
    FROM report_requests r
)"""

# Last closed periods of a run date column.
_LAST_MONTH = "strftime({0} - INTERVAL 1 MONTH, '%Y') || 'M' || strftime({0} - INTERVAL 1 MONTH, '%m')"
_LAST_QUARTER = (
    "strftime({0} - INTERVAL 3 MONTH, '%Y') || 'Q' || CAST(quarter({0} - INTERVAL 3 MONTH) AS VARCHAR)"
)

_AS_OF = "DATE '2019-04-15'"
_RANGE = "2017Q1, 2017M01-2018M03, 2018M04..2018M06"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _labelled(ledger: str = "bal_ledger") -> str:
    return _LABELLED.replace("{ledger}", ledger)


def _report(where: str, period: str, ledger: str = "bal_ledger") -> str:
    return (
        _with(_labelled(ledger))
        + f"\nSELECT {period} AS period, {_KEYS}, {_TOTAL} AS TOTAL FROM labelled WHERE {where} GROUP BY {_KEYS}"
    )


def _all_report(label: str, ledger: str = "bal_ledger") -> str:
    return (
        _with(_labelled(ledger))
        + f"\nSELECT COALESCE({label}, 'UNKNOWN') AS period, {_KEYS}, {_TOTAL} AS TOTAL"
        + f"\nFROM labelled GROUP BY COALESCE({label}, 'UNKNOWN'), {_KEYS}"
    )


# -- CSV lines: fields split by cutting the line at quote characters; commas in
# the even-numbered (quoted) pieces are protected before the split on commas.
_CSV = r"""
clean AS (
    SELECT file_id, line_no, line, regexp_replace(line, '\r$', '') AS c FROM ledger_file_lines
),
split AS (
    SELECT *,
           list_transform(
               string_split(array_to_string(
                   list_transform(string_split(c, '"'),
                                  lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ',', chr(1)) ELSE x END),
                   '"'), ','),
               lambda f: replace(f, chr(1), ',')) AS fields,
           (length(c) - length(replace(c, '"', ''))) % 2 = 1 AS unclosed
    FROM clean
),
hdr AS (
    SELECT file_id, len(fields) AS n,
           list_transform(fields, lambda f: upper(regexp_replace(
               CASE WHEN regexp_full_match(f, '".*"') THEN replace(f[2:-2], '""', '"') ELSE f END,
               '^\s+|\s+$', '', 'g'))) AS names
    FROM split WHERE line_no = 1
),
data AS (
    SELECT s.*, h.n, h.names,
           h.n IS NULL OR s.unclosed OR len(s.fields) <> h.n AS bad
    FROM split s LEFT JOIN hdr h USING (file_id)
    WHERE s.line_no > 1 AND s.c <> ''
),
raw AS (
    SELECT file_id, line_no,
           list_transform(fields, lambda f: NULLIF(
               CASE WHEN regexp_full_match(f, '".*"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS v,
           list_position(names, 'TRX_ISO_CNTRY_CD') AS p_c, list_position(names, 'DIST_ID') AS p_d,
           list_position(names, 'BAL_TYPE_ID') AS p_t, list_position(names, 'BAL_AMT') AS p_a,
           list_position(names, 'TRX_DT') AS p_dt
    FROM data WHERE NOT bad
),
csv_rows AS (
    SELECT CAST(file_id AS BIGINT) AS file_id, CAST(line_no AS INTEGER) AS line_no,
           CASE WHEN p_c > 0 THEN v[p_c] END AS TRX_ISO_CNTRY_CD,
           CASE WHEN regexp_full_match(v[p_d], '-?\d+') THEN TRY_CAST(v[p_d] AS BIGINT) END AS DIST_ID,
           CASE WHEN regexp_full_match(v[p_t], '-?\d+') THEN TRY_CAST(v[p_t] AS INTEGER) END AS BAL_TYPE_ID,
           CASE WHEN regexp_full_match(v[p_a], '-?\d+(\.\d{0,6})?')
                THEN TRY_CAST(rtrim(v[p_a], '.') AS DECIMAL(28,6)) END AS BAL_AMT,
           CASE WHEN p_dt > 0 THEN v[p_dt] END AS TRX_DT
    FROM raw
),
ready AS (
    SELECT d.file_id, d.path, m.modified_ts AS marker_ts
    FROM ledger_files d JOIN ledger_files m ON m.path = d.path || '.done'
    WHERE d.path LIKE '%.csv'
),
ready_rows AS (
    SELECT * FROM csv_rows WHERE file_id IN (SELECT file_id FROM ready)
)"""

_REQUESTED = (
    _with(
        _labelled(),
        _VALIDATION,
        "src AS (SELECT request_id, range_expr FROM report_requests)",
        _TERMS,
        f"""
fixed AS (
    SELECT request_id, path, vfreq AS freq,
           CASE WHEN vfreq = 'month' THEN {_LAST_MONTH.format('as_of')} ELSE {_LAST_QUARTER.format('as_of')} END
               AS period
    FROM validation WHERE path IN ('last', 'upto')
),
fixed_rows AS (
    SELECT f.request_id, f.path, f.period, {_KEYS}, BAL_AMT
    FROM fixed f JOIN labelled l
      ON (f.freq = 'month' AND ((f.path = 'last' AND l.mlabel = f.period)
                                OR (f.path = 'upto' AND l.mlabel <= f.period)))
      OR (f.freq = 'quarter' AND ((f.path = 'last' AND l.qlabel = f.period)
                                  OR (f.path = 'upto' AND l.qlabel <= f.period)))
),
range_rows AS (
    SELECT c.request_id, 'range' AS path, c.period, {_KEYS}, BAL_AMT
    FROM calendar c JOIN labelled l
      ON CASE WHEN c.freq = 'month' THEN l.mlabel ELSE l.qlabel END BETWEEN c.lo AND c.hi
),
all_rows AS (
    SELECT v.request_id, v.path,
           COALESCE(CASE WHEN v.vfreq = 'month' THEN l.mlabel ELSE l.qlabel END, 'UNKNOWN') AS period,
           {_KEYS}, BAL_AMT
    FROM validation v JOIN labelled l ON TRUE
    WHERE v.path = 'all'
),
every_row AS (
    SELECT * FROM fixed_rows UNION ALL SELECT * FROM range_rows UNION ALL SELECT * FROM all_rows
)""",
    )
    + f"""
SELECT request_id, path, period, {_KEYS}, {_TOTAL} AS TOTAL
FROM every_row GROUP BY request_id, path, period, {_KEYS}"""
)

_NAMES = (
    _with(
        _labelled(),
        _VALIDATION,
        "src AS (SELECT request_id, range_expr FROM report_requests)",
        _TERMS,
        f"""
named AS (
    SELECT request_id, prefix, submitted_ts, path, vfreq AS unit,
           CASE WHEN vfreq = 'month' THEN {_LAST_MONTH.format('as_of')} ELSE {_LAST_QUARTER.format('as_of')} END
               AS period
    FROM validation WHERE path IN ('last', 'upto')
    UNION ALL
    SELECT v.request_id, v.prefix, v.submitted_ts, 'Range', c.freq, c.period
    FROM validation v JOIN calendar c USING (request_id)
    UNION ALL
    SELECT v.request_id, v.prefix, v.submitted_ts, 'all', v.vfreq, p.period
    FROM validation v
    JOIN (SELECT DISTINCT 'month' AS unit, COALESCE(mlabel, 'UNKNOWN') AS period FROM labelled
          UNION SELECT DISTINCT 'quarter', COALESCE(qlabel, 'UNKNOWN') FROM labelled) p
      ON p.unit = v.vfreq
    WHERE v.path = 'all'
)""",
    )
    + """
SELECT request_id, period,
       COALESCE(prefix, 'REPORT') || '_' || path || '_' || upper(unit) || '-' || period || '_'
           || strftime(submitted_ts, '%m.%d.%Y-%H%M%S.%g') AS report_name
FROM named"""
)


def _backfill(unit: str, first: str, last: str) -> str:
    label = "mlabel" if unit == "M" else "qlabel"
    per_year = 12 if unit == "M" else 4
    y1, n1 = int(first[:4]), int(first[5:])
    y2, n2 = int(last[:4]), int(last[5:])
    pad = 2 if unit == "M" else 1
    return (
        _with(
            _labelled(),
            f"""
cutoffs AS (
    SELECT lpad(CAST(k // {per_year} AS VARCHAR), 4, '0') || '{unit}'
           || lpad(CAST(k % {per_year} + 1 AS VARCHAR), {pad}, '0') AS period
    FROM generate_series({y1 * per_year + n1 - 1}, {y2 * per_year + n2 - 1}) t(k)
)""",
        )
        + f"""
SELECT c.period, {_KEYS}, {_TOTAL} AS TOTAL
FROM cutoffs c JOIN labelled l ON l.{label} <= c.period
GROUP BY c.period, {_KEYS}"""
    )


_CSV_LINE = r"""CASE WHEN {0} IS NULL THEN ''
     WHEN regexp_matches({0}, '[,"]|^\s|\s$') THEN '"' || replace({0}, '"', '""') || '"'
     ELSE {0} END"""


def _csv_line(*cols: str) -> str:
    return " || ',' || ".join(_CSV_LINE.replace("{0}", f"CAST({c} AS VARCHAR)") for c in cols)


STRIP_TIME_OF_DAY = r"SELECT TRX_ID, TRX_DT, regexp_extract(TRX_DT, '^\s*(\S*)', 1) AS day_text FROM bal_ledger"

MONTH_LABEL = _with(_labelled()) + "\nSELECT TRX_ID, TRX_DT, mlabel AS month FROM labelled"

QUARTER_LABEL = _with(_labelled()) + "\nSELECT TRX_ID, TRX_DT, qlabel AS quarter FROM labelled"

LEDGER_WITH_PERIODS = _with(_labelled()) + (
    f"\nSELECT TRX_ID, {_KEYS}, BAL_AMT, TRX_DT, LOAD_TS,"
    " COALESCE(mlabel, 'UNKNOWN') AS month, COALESCE(qlabel, 'UNKNOWN') AS quarter FROM labelled"
)

UNDATED_LEDGER_ROWS = _with(_labelled()) + f"\nSELECT TRX_ID, {_KEYS}, BAL_AMT, TRX_DT, LOAD_TS FROM labelled WHERE d IS NULL"

TOTAL_TEXT_FORMAT = "SELECT TRX_ID, BAL_AMT, CAST(round_even(BAL_AMT, 2) AS VARCHAR) AS amount_text FROM bal_ledger"

_LEDGER_COLUMNS = f"TRX_ID, {_KEYS}, BAL_AMT, TRX_DT, LOAD_TS"

SINGLE_PERIOD_FILTER = _with(_labelled()) + f"\nSELECT {_LEDGER_COLUMNS} FROM labelled WHERE mlabel = '2018M04'"

UPTO_PERIOD_FILTER = _with(_labelled()) + f"\nSELECT {_LEDGER_COLUMNS} FROM labelled WHERE qlabel <= '2018Q1'"

PERIOD_SPAN_FILTER = (
    _with(_labelled()) + f"\nSELECT {_LEDGER_COLUMNS} FROM labelled WHERE qlabel BETWEEN '2017Q3' AND '2018Q2'"
)

LAST_CLOSED_PERIODS = (
    "SELECT request_id, as_of, "
    + _LAST_MONTH.format("as_of")
    + " AS last_month, "
    + _LAST_QUARTER.format("as_of")
    + " AS last_quarter FROM report_requests"
)

DISTINCT_PERIODS = _with(_labelled()) + (
    "\nSELECT DISTINCT 'month' AS freq, COALESCE(mlabel, 'UNKNOWN') AS period FROM labelled"
    "\nUNION SELECT DISTINCT 'quarter', COALESCE(qlabel, 'UNKNOWN') FROM labelled"
)

_REQUEST_TERMS = _with("src AS (SELECT request_id, range_expr FROM report_requests)", _TERMS)

RANGE_TERMS = _REQUEST_TERMS + (
    "\nSELECT request_id, term_no, term,"
    " CASE sep WHEN '-' THEN 'list' WHEN '..' THEN 'span' ELSE 'single' END AS form,"
    " CASE WHEN u1 = 'M' THEN 'month' ELSE 'quarter' END AS freq, lab1 AS first_period, lab2 AS last_period"
    " FROM checked WHERE valid"
)

REJECTED_RANGE_TERMS = _REQUEST_TERMS + "\nSELECT request_id, term_no, term FROM checked WHERE NOT valid AND term <> ''"

REPORT_CALENDAR = _REQUEST_TERMS + "\nSELECT request_id, period, freq, first_month, last_month FROM calendar_months"

REQUEST_VALIDATION = _with(_VALIDATION) + "\nSELECT request_id, path, vfreq AS freq FROM validation"

EMPTY_RANGE_ENTRIES = _with(
    _labelled(), "src AS (SELECT request_id, range_expr FROM report_requests)", _TERMS
) + (
    "\nSELECT request_id, period FROM calendar c WHERE NOT EXISTS ("
    " SELECT 1 FROM labelled l WHERE CASE WHEN c.freq = 'month' THEN l.mlabel ELSE l.qlabel END"
    " BETWEEN c.lo AND c.hi)"
)

LAST_CLOSED_MONTH_REPORT = _report(
    f"mlabel = {_LAST_MONTH.format(_AS_OF)}", _LAST_MONTH.format(_AS_OF)
)
LAST_CLOSED_QUARTER_REPORT = _report(
    f"qlabel = {_LAST_QUARTER.format(_AS_OF)}", _LAST_QUARTER.format(_AS_OF)
)
UPTO_MONTH_REPORT = _report(f"mlabel <= {_LAST_MONTH.format(_AS_OF)}", _LAST_MONTH.format(_AS_OF))
UPTO_QUARTER_REPORT = _report(f"qlabel <= {_LAST_QUARTER.format(_AS_OF)}", _LAST_QUARTER.format(_AS_OF))

ALL_MONTHS_REPORT = _all_report("mlabel")
ALL_QUARTERS_REPORT = _all_report("qlabel")

ALL_MONTHS_AND_QUARTERS_REPORT = (
    "SELECT 'month' AS freq, * FROM (" + ALL_MONTHS_REPORT + ")"
    "\nUNION ALL SELECT 'quarter' AS freq, * FROM (" + ALL_QUARTERS_REPORT + ")"
)

RANGE_REPORT = _with(
    _labelled(), f"src AS (SELECT 0 AS request_id, '{_RANGE}' AS range_expr)", _TERMS
) + (
    f"\nSELECT c.period, {_KEYS}, {_TOTAL} AS TOTAL"
    "\nFROM calendar c JOIN labelled l ON CASE WHEN c.freq = 'month' THEN l.mlabel ELSE l.qlabel END"
    " BETWEEN c.lo AND c.hi"
    f"\nGROUP BY c.period, {_KEYS}"
)

REQUESTED_REPORTS = _REQUESTED

REQUEST_REPORT_NAMES = _NAMES

BALANCE_TOTALS = (
    f"SELECT {_KEYS}, CAST(SUM(BAL_AMT) AS DECIMAL(38,6)) AS total, COUNT(*) AS row_count"
    f" FROM bal_ledger GROUP BY {_KEYS}"
)

REPORT_SORT_ORDER = (
    "SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY TRX_ISO_CNTRY_CD NULLS FIRST,"
    " BAL_TYPE_ID NULLS FIRST, DIST_ID NULLS FIRST) AS INTEGER) AS position FROM (" + ALL_MONTHS_REPORT + ")"
)

UPTO_MONTH_BACKFILL = _backfill("M", "2018M01", "2018M12")
UPTO_QUARTER_BACKFILL = _backfill("Q", "2017Q1", "2018Q4")

REPORT_AS_LOADED_AT = _all_report(
    "mlabel", "(SELECT * FROM bal_ledger WHERE LOAD_TS <= TIMESTAMP '2018-12-31 23:59:59')"
)

LATE_ROW_RESTATEMENT = _with(_labelled()) + f"""
, closed AS (
    SELECT mlabel AS period, {_KEYS},
           BOOL_OR(LOAD_TS < date_trunc('month', d) + INTERVAL 1 MONTH + INTERVAL 5 DAY) AS any_on_time,
           CAST(round_even(SUM(CASE WHEN LOAD_TS < date_trunc('month', d) + INTERVAL 1 MONTH + INTERVAL 5 DAY
                                    THEN BAL_AMT END), 2) AS VARCHAR) AS first_sum_text,
           {_TOTAL} AS final_total
    FROM labelled WHERE d IS NOT NULL GROUP BY mlabel, {_KEYS}
)
SELECT period, {_KEYS}, CASE WHEN any_on_time THEN first_sum_text END AS first_total, final_total
FROM closed
WHERE (CASE WHEN any_on_time THEN first_sum_text END) IS DISTINCT FROM final_total"""

PERIOD_CONTROL_TOTALS = _with(_labelled()) + """
SELECT 'month' AS freq, COALESCE(mlabel, 'UNKNOWN') AS period, COUNT(*) AS row_count, COUNT(BAL_AMT) AS amount_count,
       CAST(SUM(BAL_AMT) AS DECIMAL(38,6)) AS amount_sum,
       COUNT(DISTINCT (TRX_ISO_CNTRY_CD, DIST_ID, BAL_TYPE_ID)) AS group_count
FROM labelled GROUP BY COALESCE(mlabel, 'UNKNOWN')
UNION ALL
SELECT 'quarter', COALESCE(qlabel, 'UNKNOWN'), COUNT(*), COUNT(BAL_AMT), CAST(SUM(BAL_AMT) AS DECIMAL(38,6)),
       COUNT(DISTINCT (TRX_ISO_CNTRY_CD, DIST_ID, BAL_TYPE_ID))
FROM labelled GROUP BY COALESCE(qlabel, 'UNKNOWN')"""

QUARTER_MONTH_RECONCILIATION = _with(_labelled()) + f"""
, q AS (SELECT qlabel, {_KEYS}, CAST(SUM(BAL_AMT) AS DECIMAL(38,6)) AS quarter_sum
        FROM labelled WHERE d IS NOT NULL GROUP BY qlabel, {_KEYS}),
m AS (SELECT qlabel, mlabel, {_KEYS}, SUM(BAL_AMT) AS month_sum
      FROM labelled WHERE d IS NOT NULL GROUP BY qlabel, mlabel, {_KEYS}),
ms AS (SELECT qlabel, {_KEYS}, CAST(SUM(month_sum) AS DECIMAL(38,6)) AS months_sum
       FROM m GROUP BY qlabel, {_KEYS})
SELECT q.qlabel AS period, q.TRX_ISO_CNTRY_CD, q.DIST_ID, q.BAL_TYPE_ID, quarter_sum, months_sum,
       quarter_sum IS NOT DISTINCT FROM months_sum AS matches
FROM q JOIN ms ON q.qlabel = ms.qlabel
  AND q.TRX_ISO_CNTRY_CD IS NOT DISTINCT FROM ms.TRX_ISO_CNTRY_CD
  AND q.DIST_ID IS NOT DISTINCT FROM ms.DIST_ID
  AND q.BAL_TYPE_ID IS NOT DISTINCT FROM ms.BAL_TYPE_ID"""

READY_FILE_LIST = (
    "SELECT d.file_id, d.path, m.modified_ts AS marker_ts"
    " FROM ledger_files d JOIN ledger_files m ON m.path = d.path || '.done' WHERE d.path LIKE '%.csv'"
)

NOT_READY_FILES = (
    "SELECT d.file_id, d.path, d.modified_ts FROM ledger_files d WHERE d.path LIKE '%.csv'"
    " AND NOT EXISTS (SELECT 1 FROM ledger_files m WHERE m.path = d.path || '.done')"
)

LEDGER_CSV_ROWS = _with(_CSV) + "\nSELECT * FROM csv_rows"

CSV_QUARANTINE_LINES = _with(_CSV) + (
    "\nSELECT CAST(file_id AS BIGINT) AS file_id, CAST(line_no AS INTEGER) AS line_no, line FROM data WHERE bad"
)

READY_LEDGER_ROWS = _with(_CSV) + "\nSELECT * FROM ready_rows"

CSV_HEADER_CHECK = r"""
WITH h AS (
    SELECT file_id,
           list_transform(string_split(regexp_replace(line, '\r$', ''), ','),
                          lambda x: upper(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS header_columns
    FROM ledger_file_lines WHERE line_no = 1
)
SELECT h.file_id, f.path, header_columns,
       list_has_all(header_columns, ['TRX_ISO_CNTRY_CD', 'DIST_ID', 'BAL_TYPE_ID', 'BAL_AMT', 'TRX_DT'])
           AS has_required,
       COALESCE(header_columns[1:5] = ['TRX_ISO_CNTRY_CD', 'DIST_ID', 'BAL_TYPE_ID', 'BAL_AMT', 'TRX_DT'], FALSE)
           AS standard_order
FROM h LEFT JOIN ledger_files f USING (file_id)"""

READY_FILE_REPORTS = _with(_CSV) + "," + _all_report("mlabel", "ready_rows")[len("WITH ") :]

# The same, with distributor ids as the text between the commas.
TEXT_ID_EXTRACT_REPORTS = READY_FILE_REPORTS.replace(
    r"CASE WHEN regexp_full_match(v[p_d], '-?\d+') THEN TRY_CAST(v[p_d] AS BIGINT) END AS DIST_ID",
    "CASE WHEN p_d > 0 THEN v[p_d] END AS DIST_ID",
)

EXTRACT_INTAKE_SUMMARY = _with(_CSV) + "," + _labelled("csv_rows") + """,
amounts AS (SELECT file_id, line_no, v[p_a] AS amount_text FROM raw),
sums AS (
    SELECT file_id, COUNT(*) AS row_count,
           COUNT(*) FILTER (amount_text IS NOT NULL AND BAL_AMT IS NULL) AS lost_amounts,
           COUNT(*) FILTER (d IS NULL) AS undated, MIN(d) AS first_date, MAX(d) AS last_date,
           SUM(BAL_AMT) AS amount_sum
    FROM labelled JOIN amounts USING (file_id, line_no) GROUP BY file_id
),
rejected AS (SELECT file_id, COUNT(*) AS quarantined FROM data WHERE bad GROUP BY file_id)
SELECT f.file_id, f.path, f.file_id IN (SELECT file_id FROM ready) AS ready, COALESCE(row_count, 0) AS row_count,
       COALESCE(quarantined, 0) AS quarantined, COALESCE(lost_amounts, 0) AS lost_amounts,
       COALESCE(undated, 0) AS undated, first_date, last_date, amount_sum
FROM ledger_files f LEFT JOIN sums USING (file_id) LEFT JOIN rejected USING (file_id)
WHERE f.path LIKE '%.csv'"""

REPEATED_DELIVERIES = _with(_CSV) + """,
texts AS (SELECT file_id, list(c ORDER BY line_no) AS content FROM clean GROUP BY file_id),
sums AS (SELECT file_id, COUNT(*) AS row_count, SUM(BAL_AMT) AS amount_sum FROM ready_rows GROUP BY file_id),
ranked AS (
    SELECT f.file_id, f.path, row_count, amount_sum,
           first_value(f.file_id) OVER (PARTITION BY content ORDER BY f.modified_ts, f.file_id) AS original_file_id
    FROM sums JOIN texts USING (file_id) JOIN ledger_files f USING (file_id)
)
SELECT file_id, path, original_file_id, row_count, amount_sum FROM ranked WHERE file_id <> original_file_id"""

EXTRACTS_TO_REPORT_FILES = (
    _with(_CSV) + ",\nnames AS (" + _NAMES.replace("bal_ledger", "ready_rows") + "),\n"
    "rows AS (" + _REQUESTED.replace("bal_ledger", "ready_rows") + "),\n"
    f"files AS (SELECT DISTINCT n.report_name, {_KEYS}, TOTAL FROM names n JOIN rows r USING (request_id, period))\n"
    "SELECT report_name, row_number() OVER (PARTITION BY report_name ORDER BY TRX_ISO_CNTRY_CD NULLS FIRST,"
    f" BAL_TYPE_ID NULLS FIRST, DIST_ID NULLS FIRST) AS file_row, {_KEYS}, TOTAL FROM files"
)

REPORT_CSV_FILE = (
    "WITH report AS (" + LAST_CLOSED_MONTH_REPORT + ")\n"
    "SELECT 1 AS line_no, 'TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,TOTAL' AS line\n"
    "UNION ALL\n"
    "SELECT CAST(1 + row_number() OVER (ORDER BY TRX_ISO_CNTRY_CD NULLS FIRST, BAL_TYPE_ID NULLS FIRST,"
    " DIST_ID NULLS FIRST) AS INTEGER), "
    + _csv_line("TRX_ISO_CNTRY_CD", "DIST_ID", "BAL_TYPE_ID", "TOTAL")
    + " FROM report"
)

REPORT_RERUN_AFTER_STOP = (
    "WITH names AS (" + _NAMES + "),\nrows AS (" + _REQUESTED + ")\n"
    "SELECT n.report_name, COUNT(r.request_id) AS row_count\n"
    "FROM names n LEFT JOIN rows r ON r.request_id = n.request_id AND r.period = n.period\n"
    "GROUP BY n.report_name"
)

_AS_OF_JULY = "(SELECT * FROM bal_ledger WHERE LOAD_TS <= TIMESTAMP '2019-07-01')"

CHANGED_PERIOD_REFRESH = (
    "SELECT * FROM (" + _all_report("mlabel", _AS_OF_JULY) + ") WHERE period IN (\n"
    + _with(_labelled(_AS_OF_JULY))
    + "\nSELECT COALESCE(mlabel, 'UNKNOWN') FROM labelled WHERE LOAD_TS > TIMESTAMP '2019-06-01')"
)

LEDGER_MONTH_STORE = _with(_labelled()) + """
SELECT COALESCE(mlabel, 'UNKNOWN') AS period, strftime(LOAD_TS, '%YM%m') AS load_month, COUNT(*) AS row_count,
       CAST(SUM(BAL_AMT) AS DECIMAL(38,6)) AS amount_sum
FROM labelled GROUP BY 1, 2"""

YEAR_TO_DATE_REPORTS = _with(_labelled()) + f"""
, months AS (SELECT DISTINCT mlabel AS period FROM labelled WHERE d IS NOT NULL),
counted AS (
    SELECT m.period, l.*, left(l.mlabel, 4) = left(m.period, 4) AS this_year
    FROM months m JOIN labelled l ON right(l.mlabel, 2) <= right(m.period, 2)
         AND CAST(left(m.period, 4) AS INTEGER) - CAST(left(l.mlabel, 4) AS INTEGER) IN (0, 1)
)
SELECT period, {_KEYS}, CAST(round_even(SUM(BAL_AMT) FILTER (mlabel = period), 2) AS VARCHAR) AS month_total,
       CAST(round_even(SUM(BAL_AMT) FILTER (this_year), 2) AS VARCHAR) AS year_total,
       CAST(round_even(SUM(BAL_AMT) FILTER (NOT this_year), 2) AS VARCHAR) AS prior_year_total
FROM counted GROUP BY period, {_KEYS}"""

OPEN_BALANCE_ORIGINS = _with(_labelled()) + f"""
, balances AS (
    SELECT {_KEYS}, SUM(BAL_AMT) AS balance FROM labelled WHERE mlabel <= '2019M06' GROUP BY {_KEYS} HAVING SUM(BAL_AMT) <> 0
),
parts AS (
    SELECT b.*, l.mlabel AS period, SUM(abs(l.BAL_AMT)) AS part
    FROM balances b JOIN labelled l ON l.mlabel <= '2019M06' AND sign(l.BAL_AMT) = sign(b.balance)
         AND l.TRX_ISO_CNTRY_CD IS NOT DISTINCT FROM b.TRX_ISO_CNTRY_CD
         AND l.DIST_ID IS NOT DISTINCT FROM b.DIST_ID AND l.BAL_TYPE_ID IS NOT DISTINCT FROM b.BAL_TYPE_ID
    GROUP BY ALL
),
stacked AS (SELECT *, SUM(part) OVER (PARTITION BY {_KEYS} ORDER BY period DESC) AS through FROM parts)
SELECT {_KEYS}, period,
       CAST(sign(balance) * (least(through, abs(balance)) - (through - part)) AS DECIMAL(38,6)) AS open_amount,
       CAST(balance AS DECIMAL(38,6)) AS balance
FROM stacked WHERE through - part < abs(balance)"""

LEDGER_EXTRACT_RECONCILIATION = _with(_CSV) + "," + _labelled() + "," + _labelled("ready_rows").replace("dated", "ready_dated").replace(
    "labelled AS", "ready_labelled AS"
) + f""",
sides AS (
    SELECT COALESCE(mlabel, 'UNKNOWN') AS period, {_KEYS}, BAL_AMT AS l, NULL AS e, TRUE AS ledger FROM labelled
    UNION ALL SELECT COALESCE(mlabel, 'UNKNOWN'), {_KEYS}, NULL, BAL_AMT, FALSE FROM ready_labelled
)
SELECT period, {_KEYS}, COUNT(*) FILTER (ledger) AS ledger_rows, COUNT(*) FILTER (NOT ledger) AS extract_rows,
       CAST(SUM(l) AS DECIMAL(38,6)) AS ledger_sum, CAST(SUM(e) AS DECIMAL(38,6)) AS extract_sum,
       CAST(COALESCE(SUM(l), 0) - COALESCE(SUM(e), 0) AS DECIMAL(38,6)) AS difference
FROM sides GROUP BY period, {_KEYS}
HAVING ledger_rows <> extract_rows OR ledger_sum IS DISTINCT FROM extract_sum"""

REPORT_SOURCE_FILES = _with(_CSV) + "," + _labelled("ready_rows") + f""",
groups AS (
    SELECT COALESCE(mlabel, 'UNKNOWN') AS period, {_KEYS}, COUNT(DISTINCT file_id) AS files, MIN(file_id) AS file_id
    FROM labelled GROUP BY ALL
),
sole AS (SELECT period, file_id, COUNT(*) AS sole_groups FROM groups WHERE files = 1 GROUP BY ALL),
sums AS (
    SELECT COALESCE(mlabel, 'UNKNOWN') AS period, file_id, COUNT(*) AS row_count, SUM(BAL_AMT) AS amount_sum
    FROM labelled GROUP BY ALL
)
SELECT period, file_id, path, row_count, CAST(amount_sum AS DECIMAL(38,6)) AS amount_sum, COALESCE(sole_groups, 0) AS sole_groups
FROM sums JOIN ledger_files USING (file_id) LEFT JOIN sole USING (period, file_id)"""

INFERRED_EXTRACT_SCHEMA = _with(_CSV) + r""",
cells AS (
    SELECT r.file_id, unnest(d.names) AS column_name, unnest(r.v) AS value
    FROM raw r JOIN data d USING (file_id, line_no) WHERE r.file_id IN (SELECT file_id FROM ready)
    UNION ALL SELECT file_id, unnest(names), NULL FROM hdr WHERE file_id IN (SELECT file_id FROM ready)
),
judged AS (SELECT *, regexp_full_match(value, '-?[0-9]+(\.[0-9]*)?') AS number FROM cells)
SELECT column_name,
       CASE WHEN COUNT(value) = 0 OR BOOL_OR(NOT number) THEN 'string'
            WHEN BOOL_OR(contains(value, '.') OR TRY_CAST(value AS BIGINT) IS NULL) FILTER (value IS NOT NULL) THEN 'decimal'
            WHEN BOOL_OR(TRY_CAST(value AS INTEGER) IS NULL) FILTER (value IS NOT NULL) THEN 'bigint' ELSE 'int' END AS type,
       COUNT(DISTINCT file_id) AS file_count, COUNT(value) AS value_count, COUNT(*) FILTER (NOT number) AS misfit_count,
       MIN(value) FILTER (NOT number) AS first_misfit
FROM judged GROUP BY column_name"""

# Name of each job -> its reference SQL.
REFERENCE_SQL = {
    "strip_time_of_day": STRIP_TIME_OF_DAY,
    "month_label": MONTH_LABEL,
    "quarter_label": QUARTER_LABEL,
    "ledger_with_periods": LEDGER_WITH_PERIODS,
    "undated_ledger_rows": UNDATED_LEDGER_ROWS,
    "total_text_format": TOTAL_TEXT_FORMAT,
    "single_period_filter": SINGLE_PERIOD_FILTER,
    "upto_period_filter": UPTO_PERIOD_FILTER,
    "period_span_filter": PERIOD_SPAN_FILTER,
    "last_closed_periods": LAST_CLOSED_PERIODS,
    "distinct_periods": DISTINCT_PERIODS,
    "range_terms": RANGE_TERMS,
    "rejected_range_terms": REJECTED_RANGE_TERMS,
    "report_calendar": REPORT_CALENDAR,
    "request_validation": REQUEST_VALIDATION,
    "request_report_names": REQUEST_REPORT_NAMES,
    "empty_range_entries": EMPTY_RANGE_ENTRIES,
    "last_closed_month_report": LAST_CLOSED_MONTH_REPORT,
    "last_closed_quarter_report": LAST_CLOSED_QUARTER_REPORT,
    "upto_month_report": UPTO_MONTH_REPORT,
    "upto_quarter_report": UPTO_QUARTER_REPORT,
    "all_months_report": ALL_MONTHS_REPORT,
    "all_quarters_report": ALL_QUARTERS_REPORT,
    "all_months_and_quarters_report": ALL_MONTHS_AND_QUARTERS_REPORT,
    "range_report": RANGE_REPORT,
    "requested_reports": REQUESTED_REPORTS,
    "balance_totals": BALANCE_TOTALS,
    "report_sort_order": REPORT_SORT_ORDER,
    "upto_month_backfill": UPTO_MONTH_BACKFILL,
    "upto_quarter_backfill": UPTO_QUARTER_BACKFILL,
    "report_as_loaded_at": REPORT_AS_LOADED_AT,
    "late_row_restatement": LATE_ROW_RESTATEMENT,
    "period_control_totals": PERIOD_CONTROL_TOTALS,
    "quarter_month_reconciliation": QUARTER_MONTH_RECONCILIATION,
    "ready_file_list": READY_FILE_LIST,
    "not_ready_files": NOT_READY_FILES,
    "ledger_csv_rows": LEDGER_CSV_ROWS,
    "csv_quarantine_lines": CSV_QUARANTINE_LINES,
    "ready_ledger_rows": READY_LEDGER_ROWS,
    "csv_header_check": CSV_HEADER_CHECK,
    "ready_file_reports": READY_FILE_REPORTS,
    "text_id_extract_reports": TEXT_ID_EXTRACT_REPORTS,
    "extract_intake_summary": EXTRACT_INTAKE_SUMMARY,
    "repeated_deliveries": REPEATED_DELIVERIES,
    "extracts_to_report_files": EXTRACTS_TO_REPORT_FILES,
    "report_csv_file": REPORT_CSV_FILE,
    "year_to_date_reports": YEAR_TO_DATE_REPORTS,
    "open_balance_origins": OPEN_BALANCE_ORIGINS,
    "ledger_extract_reconciliation": LEDGER_EXTRACT_RECONCILIATION,
    "inferred_extract_schema": INFERRED_EXTRACT_SCHEMA,
    "report_source_files": REPORT_SOURCE_FILES,
    "changed_period_refresh": CHANGED_PERIOD_REFRESH,
    "ledger_month_store": LEDGER_MONTH_STORE,
    "ledger_table_load": READY_LEDGER_ROWS,
    "ledger_stream_all_months": ALL_MONTHS_REPORT,
    "ready_files_stream_reports": READY_FILE_REPORTS,
    "report_rerun_after_stop": REPORT_RERUN_AFTER_STOP,
}
