"""Readers of the landed sources and of stored tables."""
