"""Parsing raw text lines into typed tables and quarantining malformed lines."""
