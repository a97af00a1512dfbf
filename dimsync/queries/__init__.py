"""Entry points for running each job against a shop's data directory.

Each function takes a session and that directory, runs its job to completion and returns the result.
Output tables are written to a new namespace under ``spark.checkpoint.dir``. For a long-running
deployment, call the underlying jobs with your own namespaces and feeds.
"""
