"""Column expressions for parsing raw request fields."""
