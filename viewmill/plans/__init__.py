"""Batch jobs. Each pairs a DataFrame transformation with an entry point that takes (spark, data_dir)."""
