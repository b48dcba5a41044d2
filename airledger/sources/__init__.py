"""Readers for source tables, dated deliveries, CSV files and raw CSV lines."""
