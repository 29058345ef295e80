"""Models trained on archived data."""
