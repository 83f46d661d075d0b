"""Incremental versions of the clean-model steps on Structured Streaming."""
