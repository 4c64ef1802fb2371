"""Data quality checks for each model, and reports on their results."""
