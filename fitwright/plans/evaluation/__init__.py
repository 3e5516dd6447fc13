"""Classifier and score evaluation: confusion matrices, ROC curves and decision thresholds."""
