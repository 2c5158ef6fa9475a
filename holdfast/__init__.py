"""Holdfast: customer-retention analytics on Apache Spark, from raw events to monitored churn scores."""

__version__ = "0.1.0"
