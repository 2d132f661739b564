"""DataFrame-to-DataFrame operators: periods, filters, totals, calendars and reports."""
