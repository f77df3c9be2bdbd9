"""Auditing price lists: rule checks, duplicates, misspellings and changes between versions."""
