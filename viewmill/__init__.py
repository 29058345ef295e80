"""Streaming and batch reporting over advertising view logs on Apache Spark."""

__version__ = "0.2.0"
