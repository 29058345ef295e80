"""Jobs that move view records between the topic, the archive and its derived tables."""
