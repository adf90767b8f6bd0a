"""Sentiment analytics for discussion forums, as Spark jobs."""

__version__ = "0.1.0"
