"""Prospect research: profiles and their associated wealth records, notes and assessments."""
