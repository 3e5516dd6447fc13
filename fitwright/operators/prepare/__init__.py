"""Data cleaning and feature preparation.

Each step is fitted by aggregating a DataFrame. The result is a lightweight object that can be
applied to the same data, to new data or to a stream. Quantile-based steps are built from the output
of `operators.quantiles.compute_quantiles`, so several steps can share one quantile computation.
"""
