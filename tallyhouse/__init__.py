"""tallyhouse: a Spark batch warehouse for demand and coverage-verification reporting.

Landed key-value items (demand documents, metadata, templates, audit events) and
id-keyed report exports are flattened into typed raw tables, cleaned, reduced to
their latest versions and combined into reporting datasets, which are published
as validated snapshots.  Every step is a DataFrame transformation.
"""

__version__ = "0.1.0"
