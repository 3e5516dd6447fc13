"""Prices, quotes and decisions from business rules."""
