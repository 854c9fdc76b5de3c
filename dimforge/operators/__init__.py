"""Reusable DataFrame operators for warehouse loading."""
