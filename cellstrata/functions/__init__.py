"""Column expressions for parsing dirty values, exact rounding, timestamps and distances."""
