"""Feature transformers, classifiers and model validation built on MLlib.

Everything is fitted on training data only and then applied unchanged to any dataset.
"""
