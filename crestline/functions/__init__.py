"""Column expressions for time arithmetic, field parsing, URLs and event predicates."""
