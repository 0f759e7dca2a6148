"""Column expressions for text cleaning, number parsing, timezone-naive timestamps and currency."""
