"""Structured Streaming jobs that incrementally update the stored panel and datasets as filings arrive."""
