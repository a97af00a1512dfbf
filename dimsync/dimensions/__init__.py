"""Batch jobs that load, merge and reshape dimension tables."""
