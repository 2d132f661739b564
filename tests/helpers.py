"""Small shared helpers for building test ledgers and reading results."""

from __future__ import annotations

import csv
import io
from decimal import Decimal

LEDGER_SCHEMA = (
    "TRX_ISO_CNTRY_CD string, DIST_ID bigint, BAL_TYPE_ID int, BAL_AMT decimal(28,6), TRX_DT string"
)


def ledger_from_csv(spark, text: str):
    """A typed ledger from CSV text with an optional NOTE column; empty fields are null."""
    rows = []
    for rec in csv.DictReader(io.StringIO(text.strip())):
        rows.append(
            (
                rec["TRX_ISO_CNTRY_CD"] or None,
                int(rec["DIST_ID"]) if rec["DIST_ID"] else None,
                int(rec["BAL_TYPE_ID"]) if rec["BAL_TYPE_ID"] else None,
                Decimal(rec["BAL_AMT"]) if rec["BAL_AMT"] else None,
                rec["TRX_DT"] or None,
            )
        )
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def rows(df, *cols):
    """Rows as sorted tuples of the given columns (all when none), None sorting first."""
    cols = cols or df.columns
    out = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is not None, str(v)) for v in t))
