"""Naive Bayes plans for the wine, used car and commute datasets."""
