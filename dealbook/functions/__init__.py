"""Column expressions: text, numbers, dates and exact rounding."""
