"""Output storage: tables with atomic writes, CSV exports and shared scratch space."""
