"""Readers and writers for the brokerage feeds."""
