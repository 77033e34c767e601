"""Column expressions: parsing, years, summary text."""
