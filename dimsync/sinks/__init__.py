"""Catalog table sinks with idempotent writes, so batches can be safely retried."""
