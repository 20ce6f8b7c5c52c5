"""Flight-delay prediction and link-graph analytics as Spark jobs."""

__version__ = "0.1.0"
