"""Readers of the stored tables and of uploaded spreadsheet files."""
