"""Postal addresses, phone numbers and email addresses."""
