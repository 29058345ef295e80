"""Batch jobs for the campaign report: backfills, rollups, repairs and storage maintenance."""
