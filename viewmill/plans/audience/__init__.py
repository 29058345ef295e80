"""Audience metrics: view volume, timing and duration for campaigns and banners."""
