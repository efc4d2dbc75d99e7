"""Data quality checks for the source data and the model built from it."""
