"""Evaluation jobs for logged forecasts and tuning experiments."""
