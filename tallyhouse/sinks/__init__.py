"""Sinks: validated snapshot publishing and file exports."""
