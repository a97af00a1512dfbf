"""Structured Streaming jobs: the dimension sync, derived feeds and feed monitors."""
