"""Structured Streaming jobs that update tables incrementally.

Each ``follow_*`` function builds a ready-to-start writer from any streaming DataFrame. Each
``stream_*`` job runs one on the files added to a table since its last run and returns the result.
"""
