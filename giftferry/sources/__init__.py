"""Readers for the legacy snapshot and target extracts, and writers for tables and load files."""
