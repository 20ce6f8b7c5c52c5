"""Splits, encodings, classifiers, tuning and the end-to-end delay jobs."""
