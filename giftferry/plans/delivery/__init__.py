"""Snapshot staging, migration orchestration and processing of the target's load results."""
