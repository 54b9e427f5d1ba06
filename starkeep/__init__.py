"""Starkeep: an incrementally loaded customer churn warehouse on Apache Spark."""

__version__ = "0.1.0"
