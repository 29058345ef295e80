"""Structured Streaming jobs for the view topic, and their replays against a recorded topic."""
