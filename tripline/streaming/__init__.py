"""Structured Streaming jobs: the running daily rollup and streamed read requests."""
