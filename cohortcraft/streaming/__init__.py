"""Streaming jobs: the same tables as the batch jobs, kept current as rows arrive."""
