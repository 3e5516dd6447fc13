"""Data profiling: summary statistics, missing values, outliers, distributions and correlations."""
