"""Measure the impact of ad campaigns on retail sales with Apache Spark."""

__version__ = "0.1.0"
