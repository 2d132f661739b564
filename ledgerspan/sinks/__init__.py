"""Sinks: report folders with one headered CSV file each."""
