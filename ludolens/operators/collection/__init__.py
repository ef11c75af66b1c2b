"""Operators that build catalogue rows from the store's app list and responses, or another environment's exports."""
