"""Reusable DataFrame operators: top-1 per key, version ranges, dense keys, lookups, checks."""
