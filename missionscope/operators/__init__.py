"""Reusable DataFrame operators: dimension numbering, keyed lookups, statistics."""
