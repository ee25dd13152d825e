"""Jobs that build, refresh and release the models."""
