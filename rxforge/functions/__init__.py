"""Shared column expressions for dates, exact arithmetic and CSV parsing."""
