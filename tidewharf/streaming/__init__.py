"""Structured Streaming jobs that keep warehouse tables fresh between loads."""
