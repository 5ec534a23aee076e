"""Reusable DataFrame transformations composed by the jobs and queries."""
