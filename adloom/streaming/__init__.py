"""Structured Streaming jobs. Each one processes the files that have arrived since its last run and stops."""
