"""Campaign list loading, validation, upserts and change history."""
