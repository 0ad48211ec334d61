"""Operators for preparing training text: filtering, de-duplication, search and packing."""
