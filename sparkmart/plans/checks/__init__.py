"""Jobs that run data tests and profile the data."""
