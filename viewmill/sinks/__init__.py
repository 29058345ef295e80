"""Data sinks: the per-minute report store, atomically published tables and the topic."""
