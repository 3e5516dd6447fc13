"""Nearest-neighbour search and classification."""
