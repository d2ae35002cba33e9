"""Structured Streaming jobs. Each takes its sources, sinks and a ``Run``, and returns the started query."""
