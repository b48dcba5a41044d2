"""Core logical plans for the feed, master and conversions datasets."""
