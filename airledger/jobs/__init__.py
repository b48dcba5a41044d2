"""Scheduled batch jobs. Each job can be safely interrupted and rerun."""
