"""Structured Streaming jobs that update warehouse tables as rows arrive."""
