"""Structured Streaming jobs: pad counters kept current from the change feed,
and launch records loaded as they arrive."""
