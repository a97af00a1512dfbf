"""Scalable query plan helpers: checked broadcasts, lineage truncation and skew-tolerant windows."""
