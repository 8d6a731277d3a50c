"""Operators that prepare web documents as training text, and the named queries that apply them."""
