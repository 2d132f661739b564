"""Periodic balance reports on Spark.

Reads a balance ledger (typed tables, or raw CSV extracts from a landing
directory), places each row in a calendar month or quarter, and totals the
amounts per country, distributor and balance type for the last closed period,
all history up to it, every period present, or any list of periods and spans.
All work is expressed with DataFrame operators and built-in expressions.
"""

__version__ = "0.1.0"
