"""Structured Streaming forms of the incremental jobs and table versioning."""
