"""Pure-Python reference implementations that compute each query's expected output row by row.

The modules mirror those of ``dimsync.queries`` and share no code with the library.
"""
