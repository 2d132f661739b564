"""Column expressions: dates and periods, money text, CSV text."""
