"""Column expressions for business rules, plus date/time, numeric and JSON helpers."""
