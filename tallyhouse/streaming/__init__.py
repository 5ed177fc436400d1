"""Structured Streaming jobs that keep the raw tables and datasets current as items land."""
