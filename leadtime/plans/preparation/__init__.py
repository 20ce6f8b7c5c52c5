"""Data preparation jobs that build the feature table from raw airports, flights and weather reports."""
