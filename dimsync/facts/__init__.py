"""Detail-layer fact tables, built from the change feed and the app log."""
