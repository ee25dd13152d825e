"""Generic DataFrame operators. None of them collects a large group into a single task."""
