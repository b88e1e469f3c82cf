"""Readers: Parquet tables, landing-file lines, CSV and JSON loads with error budgets."""
