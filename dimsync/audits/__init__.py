"""Audit reports that detect lost, late, stale and misrouted data."""
