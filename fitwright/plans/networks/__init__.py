"""Neural networks on the four laboratory datasets."""
