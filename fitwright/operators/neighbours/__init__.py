"""Nearest-neighbour joins that avoid all-pairs comparisons."""
