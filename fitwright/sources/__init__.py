"""Readers for tables, files and records, and writers for results and restartable state."""
