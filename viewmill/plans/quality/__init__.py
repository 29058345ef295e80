"""Data quality checks for messages and records that the report would drop or miscount."""
