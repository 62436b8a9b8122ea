"""Typed scans of the domain tables, loads, layouts and landing jobs."""
