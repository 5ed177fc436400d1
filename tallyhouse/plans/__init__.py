"""Builders, datasets and reports: compositions of the operators over whole tables."""
