"""Warehouse storage, constraint checks and validated loads."""
