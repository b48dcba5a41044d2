"""Data quality checks on deliveries and derived tables. Each returns a DataFrame of findings."""
