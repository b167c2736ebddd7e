"""Column expressions: lenient exact parsing, recoding, bins and exact rounding."""
