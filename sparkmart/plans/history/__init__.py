"""Jobs that analyze the raw table's full version history, not only the latest records."""
