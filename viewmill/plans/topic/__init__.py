"""Topic metrics for sizing and tuning the consumer."""
