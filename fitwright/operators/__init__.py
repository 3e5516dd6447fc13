"""DataFrame operators for profiling, preprocessing, evaluation and rule-based scoring."""
