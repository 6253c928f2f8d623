"""Spark jobs that profile, cleanse and migrate a legacy donor database into a CRM."""

from giftferry.settings import RunOptions, Settings

__all__ = ["RunOptions", "Settings"]
