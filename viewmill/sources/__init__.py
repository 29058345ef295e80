"""Data sources: the four input tables, the campaign file, the message topic and the synthetic data generator."""
