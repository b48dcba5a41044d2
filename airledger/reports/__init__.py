"""Spend, audience and response reports. Master-based ones accept the stored or weighted master."""
