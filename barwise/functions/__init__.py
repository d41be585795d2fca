"""Column expressions for parsing vendor text and rounding to stored types."""
