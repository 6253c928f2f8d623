"""Profiling and audits of the legacy data for migration planning."""
