"""Readers and writers for tables, workbook and CSV directories, databases and persisted state."""
