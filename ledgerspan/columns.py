"""Column names of the balance ledger and of the reports built from it.

The ledger columns carry the upper-case names of the source system. Every
operator takes a DataFrame that has at least these columns; other columns are
carried or dropped as each operator documents.
"""

COUNTRY = "TRX_ISO_CNTRY_CD"
DIST = "DIST_ID"
BAL_TYPE = "BAL_TYPE_ID"
AMOUNT = "BAL_AMT"
TRX_DT = "TRX_DT"
TRX_ID = "TRX_ID"
LOAD_TS = "LOAD_TS"
TOTAL = "TOTAL"

# The three grouping keys of every balance report, in output column order.
GROUP_KEYS = (COUNTRY, DIST, BAL_TYPE)
# Report file order: country, then balance type, then distributor.
REPORT_ORDER = (COUNTRY, BAL_TYPE, DIST)

# Internal working columns added by the period operators.
MONTH_INDEX = "month_index"  # year * 12 + month - 1 of the transaction date
PERIOD = "period"
FREQ = "freq"

MONTH = "month"
QUARTER = "quarter"
UNKNOWN = "UNKNOWN"

# Ledger column types as read from typed tables and as produced by the CSV parser.
LEDGER_TYPES = {
    COUNTRY: "string",
    DIST: "bigint",
    BAL_TYPE: "int",
    AMOUNT: "decimal(28,6)",
    TRX_DT: "string",
}
