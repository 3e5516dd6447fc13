"""Models that are fitted in passes over one table and applied to every row of another."""
