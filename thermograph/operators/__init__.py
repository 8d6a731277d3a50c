"""Reusable DataFrame -> DataFrame operators: cleaning steps, key checks and profiles."""
