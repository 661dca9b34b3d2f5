"""Column expressions for parsing, date arithmetic, rounding, aggregation and inventory formulas."""
