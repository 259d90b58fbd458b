"""Structured Streaming variants of order intake, recent totals and the change-to-mart refresh."""
