"""Readers of landed raw tables and writers of the versioned, date-partitioned tables."""
